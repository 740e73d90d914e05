"""Readers for the raw inputs and the record parser with its quarantine."""
