"""Helpers the corpus operators share: reading tables and storing intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from courtcast.sources import read_table

__all__ = ["read_table", "shared_folder", "checkpointed", "stored", "text_groups"]


def _checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder. A local session without one gets its own; on a cluster,
    where executors couldn't reach it, that is an error."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        path = tempfile.mkdtemp(prefix="courtcast-checkpoints-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the checkpoint folder, which every executor can reach."""
    return f"{_checkpoint_dir(spark).rstrip('/')}/courtcast/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the checkpoint folder; later steps survive lost executors."""
    _checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back, so that later steps can
    read single columns or partitions of it."""
    path = shared_folder(df.sparkSession, name)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_groups(texts: Iterable[str | None], chars: int = 1 << 21) -> Iterator[list[str]]:
    """Whole texts in lists of about ``chars`` characters, so that the work on a batch of very long
    texts stays small in memory. NULL becomes the empty text."""
    group, size = [], 0
    for text in texts:
        text = text or ""
        if group and size + len(text) > chars:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group
