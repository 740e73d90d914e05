"""Column references that tolerate dots, spaces and brackets in names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Reference a column by its exact name, even "rating_0.5" or "No. of episodes"."""
    return F.col(quote(name))


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """The wanted names, with underscores appended until no column of ``df`` has them."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        out.append(name)
    return out
