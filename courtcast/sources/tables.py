"""Reading the raw tables and writing result tables.

Reads go through ``spark.read.parquet`` so Catalyst prunes columns and pushes filters into
the scan. A declared schema is checked against the stored footers first: a missing column or
a changed type fails fast instead of silently turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtcast.spec import SCHEMAS

DEFAULT_DATABASE = "courtcast"


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _check_schema(stored: T.StructType, declared: T.StructType, where: str) -> None:
    have = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{where}: missing column {field.name!r}")
        if have[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{where}: column {field.name!r} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema, failing on a missing or retyped column.

    Only the declared columns are read; other stored columns are ignored.
    """
    stored = spark.read.parquet(path).schema  # footer metadata only, no data scan
    _check_schema(stored, schema, path)
    return spark.read.schema(schema).parquet(path)


def check_every_file(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Raise ``SchemaMismatch``, naming the file, if any file at ``path`` lacks a declared column.

    A reader fills a missing column with NULLs, so only files where some column is NULL throughout
    can lack one. One aggregate over the table finds them; then their footers are read.
    """
    filled = [F.count(f.name).alias(f.name) for f in schema.fields]
    per_file = spark.read.schema(schema).parquet(path).groupBy(F.col("_metadata.file_path").alias("_file")).agg(*filled)
    suspects = per_file.where(F.least(*[F.col(f.name) for f in schema.fields]) == 0).select("_file")
    for row in suspects.toLocalIterator():
        _check_schema(spark.read.parquet(row["_file"]).schema, schema, row["_file"])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of the workload from ``base_dir``; known tables use their declared schema."""
    path = table_path(base_dir, name)
    if name in SCHEMAS:
        return read_declared(spark, path, SCHEMAS[name])
    return spark.read.parquet(path)


def scan_game_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row and column of the raw game log, unchanged: the source step of every job."""
    return read_table(spark, base_dir, "game_log")


def write_table(df: DataFrame, name: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Store ``df`` as a catalog table, replacing any earlier version, and return the stored table.

    The catalog owns the table's files, so a rerun replaces the rows instead of appending.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{name}`"
    df.write.mode("overwrite").format("parquet").saveAsTable(qualified)
    return spark.table(qualified)


def shared_work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory (``spark.checkpoint.dir``).

    Lineage cuts and streaming checkpoints live there so that every executor sees them and
    they survive the loss of any single machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return "/".join([base.rstrip("/"), "courtcast", *parts])


def create_partitioned_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    partition_by: str,
    database: str = DEFAULT_DATABASE,
    properties: dict[str, str] | None = None,
) -> str:
    """Create an empty Parquet catalog table partitioned by one column, unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{name}`"
    if not spark.catalog.tableExists(f"{database}.{name}"):
        empty = spark.createDataFrame([], schema)
        empty.write.format("parquet").partitionBy(partition_by).saveAsTable(qualified)
        if properties:
            props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
            spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ({props})")
    return qualified


def table_property(spark: SparkSession, qualified: str, key: str) -> str | None:
    rows = spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect()
    for r in rows:
        if r.key == key:
            return r.value
    return None


def replace_partitions(
    df: DataFrame, qualified: str, partition_by: str, touched: DataFrame | None = None
) -> None:
    """Overwrite exactly the partitions present in ``df``; other partitions stay untouched.

    ``touched`` may list further values of the partition column whose partitions become empty when
    ``df`` has no rows for them. Spark swaps partitions in when all new files are written, so a
    failed write leaves the table as it was. Each partition is written by few tasks; large ones
    are split.
    """
    spark = df.sparkSession
    columns = spark.table(qualified).columns
    emptied = []
    if touched is not None:
        emptied = touched.join(df.select(partition_by).distinct(), partition_by, "left_anti").collect()
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        df.select(*columns).hint("rebalance", partition_by).write.insertInto(qualified, overwrite=True)
        others = ", ".join(f"`{c}`" for c in columns if c != partition_by)
        nothing = spark.createDataFrame([], spark.table(qualified).schema)
        for row in emptied:
            spark.sql(
                f"INSERT OVERWRITE {qualified} PARTITION (`{partition_by}` = {row[0]!r}) SELECT {others} FROM {{nothing}}",
                nothing=nothing,
            )
    finally:
        spark.conf.set(key, before)
