"""Runnable jobs: each takes a session and the folder holding the input
tables (``wiki_records``, ``film_catalog``, ``film_ratings`` as Parquet) and
returns a DataFrame.  Jobs that write take their target from the shared
folder named by ``spark.checkpoint.dir`` unless one is given."""
