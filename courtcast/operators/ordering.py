"""Total orders and dense positions without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task. Instead, rows are
grouped into ordered blocks of bounded size: ``(date, row_id div BLOCK_IDS)``. Because row ids are
unique, a block never holds more than ``BLOCK_IDS`` ids. A histogram of block sizes (an aggregate,
far smaller than the data) gives each block its offset: a running sum over per-date totals (one
row per calendar day) plus a running sum over the blocks of the same date. A window partitioned
by block gives the rank inside it. The position is offset plus rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.spec import DATE, ROW_ID

# Ids per ordering block: bounds the rows any one task ranks.
BLOCK_IDS = 1 << 20


def position_newest_first(
    df: DataFrame,
    date_col: str = DATE,
    id_col: str = ROW_ID,
    then_desc: Sequence[str] = (),
    start: int = 0,
    out: str = "pos",
    block_ids: int = BLOCK_IDS,
) -> DataFrame:
    """Add ``out``: the row's position in the order date desc, id desc, then ``then_desc`` desc.

    Positions run ``start``, ``start + 1``, ... with no gap and no repeat when the order is total.
    Rows without a date come last.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(id_col) / F.lit(block_ids)))
    hist = blocked.groupBy(date_col, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    # Offsets in two steps, so no window spans the whole histogram: a running sum over per-date
    # totals (one row per calendar day) and a running sum over the blocks within each date.
    days = hist.groupBy(date_col).agg(F.sum("_n").alias("_dn"))
    earlier_days = Window.orderBy(F.desc(date_col)).rowsBetween(Window.unboundedPreceding, -1)
    day_offsets = days.select(
        date_col, F.coalesce(F.sum("_dn").over(earlier_days), F.lit(0)).alias("_day_offset")
    )
    earlier_blocks = (
        Window.partitionBy(f"h.{date_col}").orderBy(F.desc("_blk")).rowsBetween(Window.unboundedPreceding, -1)
    )
    same_day = F.col(f"h.{date_col}").eqNullSafe(F.col(f"d.{date_col}"))
    offsets = hist.alias("h").join(day_offsets.alias("d"), same_day).select(
        f"h.{date_col}",
        "_blk",
        (F.col("_day_offset") + F.coalesce(F.sum("_n").over(earlier_blocks), F.lit(0))).alias("_offset"),
    )
    inner = Window.partitionBy(date_col, "_blk").orderBy(
        F.desc(id_col), *[F.desc(c) for c in then_desc]
    )
    same_block = F.col(f"b.{date_col}").eqNullSafe(F.col(f"o.{date_col}")) & F.col("b._blk").eqNullSafe(F.col("o._blk"))
    placed = blocked.alias("b").join(offsets.alias("o"), same_block).select("b.*", "o._offset")
    ranked = placed.withColumn(
        out, (F.col("_offset") + F.row_number().over(inner) - 1 + F.lit(start)).cast("long")
    )
    return ranked.drop("_blk", "_offset")


def sort_newest_first(df: DataFrame, date_col: str = DATE, id_col: str = ROW_ID) -> DataFrame:
    """Total sort by date descending, ties by id descending, with ``pos`` from 1.

    The returned frame is range-partitioned and sorted on ``pos`` (a distributed sort).
    """
    return position_newest_first(df, date_col, id_col, start=1).orderBy("pos")
