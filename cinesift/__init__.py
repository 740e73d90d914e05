"""cinesift: cleaning, profiling and reconciliation of messy film data on Spark.

The library reads scraped infobox records, a text-only film catalogue and a
ratings log, turns their free text into typed columns, matches the sources,
reconciles overlapping values and loads the results into tables.  Every
operator is a DataFrame-to-DataFrame (or Column-to-Column) function built from
Spark's own expressions, so plans stay inside Catalyst and whole-stage codegen.
"""

__version__ = "0.1.0"
