"""The film pipeline: keys, aliases, thresholds and the steps composed from
the generic operators."""
