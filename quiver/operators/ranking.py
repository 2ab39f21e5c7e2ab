"""Running sums and global ranks that do not funnel a group into one task.

A window with a partition key holds a whole group in one task, and one group
may hold a large share of all rows. Both helpers here first sort the rows into
ranges of (group, order) of about equal size, as many as the session has
shuffle partitions, total each range, and add the totals of the ranges before
it. A hot group simply covers many ranges.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quiver.session import shared_dir

# monotonically_increasing_id keeps the row's place in its partition in the low 33 bits.
_PLACE_BITS = 33


def sorted_ranges(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` in ``order``, with the number of each row's range (``_range``) and
    its place there (``_place``).

    The ranges are written to the checkpoint folder, so they stay as they are
    whatever is computed from them later, also after an executor is lost.
    """
    shared_dir(df.sparkSession)
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    at = F.monotonically_increasing_id()
    return ranges.select("*", F.shiftright(at, _PLACE_BITS).alias("_range"),
                         at.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).alias("_place"))


def sum_above(df: DataFrame, by: Sequence[str], order_col: str, value_cols: Sequence[str]) -> DataFrame:
    """For rows unique in (by, order_col), add ``above_<v>``: the sum of v over
    the rows of the same group whose ``order_col`` is strictly greater."""
    part = [*by, "_range"]
    rows = sorted_ranges(df, [*by, order_col])
    totals = rows.groupBy(*part).agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    later = Window.partitionBy(*by).orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, *[F.coalesce(F.sum(f"_t_{v}").over(later), F.lit(0)).alias(f"_o_{v}")
                                     for v in value_cols])
    greater = Window.partitionBy(*part).orderBy(F.col(order_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(offsets, part).select(
        *df.columns,
        *[(F.coalesce(F.sum(v).over(greater), F.lit(0)) + F.col(f"_o_{v}")).alias(f"above_{v}") for v in value_cols])


def dense_rank0(df: DataFrame, by: Sequence[str], order_cols: Sequence[str], out: str = "rank") -> DataFrame:
    """Add a 0-based row number within each group of ``by`` in ascending
    ``order_cols`` order. Rows must be unique in (by, order_cols)."""
    part = [*by, "_range"]
    rows = sorted_ranges(df, [*by, *order_cols])
    sizes = rows.groupBy(*part).agg(F.count("*").alias("_n"), F.min("_place").alias("_first"))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*part, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_start"))
    return rows.join(starts, part).select(*df.columns, (F.col("_place") + F.col("_start")).alias(out))
