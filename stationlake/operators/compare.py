"""Row-level comparison of two versions of a table, such as a month before and after a correction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row whose number of copies differs between ``old`` and ``new``.

    Rows are compared on all columns with nulls matching nulls. Both sides are tagged and
    grouped together, so the comparison is one aggregation with map-side combining rather than
    a join on every column.
    """
    cols = old.columns
    tagged = old.select(*cols, F.lit(1).alias("o"), F.lit(0).alias("n")).unionByName(
        new.select(*cols, F.lit(0).alias("o"), F.lit(1).alias("n"))
    )
    return (
        tagged.groupBy(*cols)
        .agg(F.sum("o").cast("long").alias("old_copies"), F.sum("n").cast("long").alias("new_copies"))
        .where(F.col("old_copies") != F.col("new_copies"))
    )
