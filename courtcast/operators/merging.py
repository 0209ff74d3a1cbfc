"""Merging newly loaded game lines into a stored log that is partitioned by month.

Months of a batch are looked up first and named in the query as constants, so that Spark lists and reads
only their files; with a join in its place, it would read the whole table. There are no more of them than
the table has partitions, however many rows a batch holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtcast.operators.cleaning import latest_versions
from courtcast.sources import create_partitioned_table, replace_partitions
from courtcast.spec import DATE, GAME_IDENTITY

MONTH = "month"


def month_of(date_text: str = DATE) -> Column:
    """The month of a raw date text (``2014-03``), or ``other`` for text that doesn't begin with one."""
    month = F.regexp_extract(date_text, "^[0-9]{4}-[0-9]{2}", 0)
    return F.coalesce(F.nullif(month, F.lit("")), F.lit("other"))


def create_log_table(spark: SparkSession, name: str, schema: T.StructType, database: str) -> str:
    """Create an empty log partitioned by month, unless it exists; return its qualified name."""
    with_month = T.StructType([*schema.fields, T.StructField(MONTH, T.StringType())])
    return create_partitioned_table(spark, name, with_month, MONTH, database)


def merge_into_log(batch: DataFrame, log: str) -> list[str]:
    """Merge ``batch`` into the table ``log``, keeping the latest version of each game line; return the
    months it holds. Only these months are read and rewritten. Merging a batch again changes nothing,
    and older copies of a line never replace a newer one."""
    months = [row[0] for row in batch.select(month_of()).distinct().collect()]
    if not months:
        return months
    existing = batch.sparkSession.table(log).where(F.col(MONTH).isin(months)).select(*batch.columns)
    merged = latest_versions(existing.unionByName(batch), GAME_IDENTITY)
    replace_partitions(merged.withColumn(MONTH, month_of()), log, MONTH)
    return months
