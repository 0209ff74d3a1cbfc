"""Categorical encoding: vocabulary fitting, slot names, sparse and dense indicator encodings.

Encoding is split into *fit* (a vocabulary: the sorted distinct values of each categorical column)
and *transform* (indicator slots per row). Rows are encoded by joining with the vocabulary, so only
the size of each block reaches the driver. ``vector_encoder`` is the exception: a model that is
stored with its encoder carries the vocabulary inside.

Slots of a feature vector: 0 is ``ranker``; then one block per categorical column in the order
player, team_id, game_location, opp_id, each holding that column's levels in code-point order.
A NULL value, or a value missing from the vocabulary, sets no slot in its block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, OneHotEncoderModel, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.spec import CATEGORICAL, RANKER, ROW_ID

NUMERIC = (RANKER,)
# Tasks over which the rows of one frequent level are spread when levels are looked up.
SPREAD = 32


def long_form(df: DataFrame, cols: Sequence[str] = CATEGORICAL, keep: Sequence[str] = (ROW_ID,)) -> DataFrame:
    """One row per input row and categorical column with a non-NULL value: (keep..., source_col, level)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("source_col"), F.col(c).alias("level")) for c in cols])
    return (
        df.select(*keep, F.explode(pairs).alias("_p"))
        .select(*keep, "_p.source_col", "_p.level")
        .where(F.col("level").isNotNull())
    )


def category_vocabulary(df: DataFrame, cols: Sequence[str] = CATEGORICAL) -> DataFrame:
    """(source_col, level, level_idx): each column's distinct non-NULL values numbered from 0.

    Levels are ordered by code point (Spark compares strings by their UTF-8 bytes, which orders
    them by code point). They are sorted in ranges of about equal size, whatever they have in common;
    each task numbers its own range, and the sizes of the ranges before are added to that. The sorted
    levels are stored in the checkpoint folder.
    """
    levels = long_form(df, cols, keep=()).distinct()
    ordered = levels.repartitionByRange("source_col", "level").sortWithinPartitions("source_col", "level")
    # An id holds the number of the range and, in its lower 33 bits, the place within.
    ordered = ordered.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    part, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = ordered.groupBy(part.alias("_part"), "source_col").agg(F.count(F.lit(1)).alias("_n"), F.min(place).alias("_first"))
    earlier = Window.partitionBy("source_col").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")
    offsets = sizes.select("_part", "source_col", before.alias("_before"))  # a row for each range and column
    return ordered.withColumn("_part", part).join(F.broadcast(offsets), ["_part", "source_col"]).select(
        "source_col", "level", (F.col("_before") + place).cast("long").alias("level_idx")
    )


def block_offsets(vocabulary: DataFrame, cols: Sequence[str] = CATEGORICAL, numeric: Sequence[str] = NUMERIC) -> DataFrame:
    """(source_col, offset): the first slot of each categorical block."""
    sizes = vocabulary.groupBy("source_col").agg(F.count(F.lit(1)).alias("_k"))
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    ranked = sizes.withColumn("_order", order[F.col("source_col")])
    # One row per categorical column: a four-row table.
    earlier = Window.orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    return ranked.select(
        "source_col",
        (F.lit(len(numeric)) + F.coalesce(F.sum("_k").over(earlier), F.lit(0))).cast("long").alias("offset"),
    )


def slot_vocabulary(
    vocabulary: DataFrame, cols: Sequence[str] = CATEGORICAL, numeric: Sequence[str] = NUMERIC
) -> DataFrame:
    """(source_col, level, feature_idx) for every categorical slot."""
    offsets = block_offsets(vocabulary, cols, numeric)
    return vocabulary.join(offsets, "source_col").select(
        "source_col", "level", (F.col("offset") + F.col("level_idx")).alias("feature_idx")
    )


def feature_names(vocabulary: DataFrame, cols: Sequence[str] = CATEGORICAL, numeric: Sequence[str] = NUMERIC) -> DataFrame:
    """(feature_idx, source_col, level, name): numeric slots first, then ``<column>_<level>``."""
    spark = vocabulary.sparkSession
    numeric_names = spark.createDataFrame(
        [(i, c, None, c) for i, c in enumerate(numeric)],
        "feature_idx long, source_col string, level string, name string",
    )
    slots = slot_vocabulary(vocabulary, cols, numeric).select(
        "feature_idx", "source_col", "level", F.concat_ws("_", "source_col", "level").alias("name")
    )
    return numeric_names.unionByName(slots)


def look_up_levels(long: DataFrame, levels: DataFrame, keep: Sequence[str] = (ROW_ID,)) -> DataFrame:
    """Join ``long_form`` rows with ``levels`` on source_col and level.

    Half of all games may share a level. So each level is repeated ``SPREAD`` times, and every row meets
    one copy, chosen by its ``keep`` columns.
    """
    copies = levels.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    spread = long.withColumn("_copy", F.pmod(F.xxhash64(*keep), F.lit(SPREAD)).cast("int"))
    return spread.join(copies, ["source_col", "level", "_copy"]).drop("_copy")


def one_hot_sparse(df: DataFrame, vocabulary: DataFrame, cols: Sequence[str] = CATEGORICAL) -> DataFrame:
    """(row_id, source_col, level_idx) for every row and column whose value is in the vocabulary."""
    return look_up_levels(long_form(df, cols), vocabulary).select(
        ROW_ID, "source_col", "level_idx"
    )


def assemble_relational(
    df: DataFrame,
    vocabulary: DataFrame,
    cols: Sequence[str] = CATEGORICAL,
    numeric: Sequence[str] = NUMERIC,
    keep: Sequence[str] = (ROW_ID,),
) -> DataFrame:
    """The feature vectors in relational form: (keep..., feature_idx, value), non-zero slots only.

    Numeric slots are always present (even when zero), categorical slots carry 1.0.
    """
    nums = df.select(
        *keep,
        F.explode(
            F.array(*[F.struct(F.lit(i).cast("long").alias("feature_idx"), F.col(c).cast("double").alias("value")) for i, c in enumerate(numeric)])
        ).alias("_s"),
    ).select(*keep, "_s.feature_idx", "_s.value")
    slots = slot_vocabulary(vocabulary, cols, numeric)
    cats = look_up_levels(long_form(df, cols, keep), slots, keep).select(
        *keep, "feature_idx", F.lit(1.0).alias("value")
    )
    return nums.unionByName(cats)


def reduce_features(
    df: DataFrame,
    slots: DataFrame,
    cols: Sequence[str] = CATEGORICAL,
    numeric: Sequence[str] = NUMERIC,
) -> DataFrame:
    """``df`` with its feature vectors reduced to ``slots``: ``feature_idx`` (ascending) and
    ``feature_value`` hold the entries that each row has among them.

    ``slots`` are rows of ``feature_names``. They are joined as a table, so there may be any number;
    a row without any of them gets two empty lists.
    """
    numbers = {r.source_col: r.feature_idx for r in slots.where(F.col("source_col").isin(list(numeric))).collect()}
    levels = slots.where(F.col("source_col").isin(list(cols)) & F.col("level").isNotNull())
    indexed = with_level_index(df, levels.select("source_col", "level", F.col("feature_idx").alias("level_idx")), cols)
    entries = [(F.lit(numbers.get(c)).cast("long"), F.col(c).cast("double")) for c in numeric]
    entries += [(F.col(f"_{c}_idx"), F.lit(1.0)) for c in cols]
    entries = F.array(*[F.struct(slot.alias("slot"), value.alias("value")) for slot, value in entries])
    found = indexed.withColumn("_found", F.filter(entries, lambda x: x["slot"].isNotNull()))
    return found.select(
        *df.columns, F.col("_found.slot").alias("feature_idx"), F.col("_found.value").alias("feature_value")
    )


def vocabulary_labels(vocabulary: DataFrame, cols: Sequence[str] = CATEGORICAL) -> dict[str, list[str]]:
    """The fitted vocabulary as ordered label lists per column (small: distinct values only)."""
    rows = vocabulary.select("source_col", "level", "level_idx").collect()
    labels: dict[str, list[str]] = {c: [] for c in cols}
    for r in sorted(rows, key=lambda r: (r.source_col, r.level_idx)):
        labels[r.source_col].append(r.level)
    return labels


def vector_encoder(
    labels: dict[str, list[str]],
    like: DataFrame,
    cols: Sequence[str] = CATEGORICAL,
    numeric: Sequence[str] = NUMERIC,
    output: str = "features",
) -> PipelineModel:
    """An MLlib ``PipelineModel`` producing the feature vector from a fitted vocabulary.

    Each column is indexed with its own label list; NULL and unseen values go to an extra index
    that the one-hot stage drops (``dropLast``), so they set no slot. Slot order equals
    ``feature_names``. ``like`` only supplies the input schema: the one-hot stage is fitted on
    zero rows, reading category counts from the indexers' column metadata.
    """
    indexers = [
        StringIndexerModel.from_labels(
            labels[c], inputCol=c, outputCol=f"_{c}_idx", handleInvalid="keep"
        )
        for c in cols
    ]
    indexed = PipelineModel(indexers).transform(like.limit(0))
    onehot = OneHotEncoder(
        inputCols=[f"_{c}_idx" for c in cols], outputCols=[f"_{c}_vec" for c in cols], dropLast=True
    ).fit(indexed)
    assembler = VectorAssembler(
        inputCols=[*numeric, *[f"_{c}_vec" for c in cols]], outputCol=output, handleInvalid="error"
    )
    return PipelineModel([*indexers, onehot, assembler])


def block_sizes(vocabulary: DataFrame, cols: Sequence[str] = CATEGORICAL) -> dict[str, int]:
    """Number of levels of each categorical column."""
    counts = {r.source_col: r["count"] for r in vocabulary.groupBy("source_col").count().collect()}
    return {c: counts.get(c, 0) for c in cols}


def with_level_index(df: DataFrame, vocabulary: DataFrame, cols: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Add ``_<column>_idx``: the index of each row's level, NULL for NULL and unseen values."""
    for c in cols:
        levels = vocabulary.where(F.col("source_col") == c).select(
            F.col("level").alias(f"_{c}_level"), F.col("level_idx").alias(f"_{c}_idx")
        )
        df = df.join(levels, F.col(c) == F.col(f"_{c}_level"), "left").drop(f"_{c}_level")
    return df


def with_indicator_vectors(df: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """Add ``_<column>_vec`` for the columns in ``sizes``: a vector with one 0/1 slot per level.

    ``df`` comes from ``with_level_index``. A row without a level gets a vector of zeros.
    """
    indexes = {c: F.coalesce(F.col(f"_{c}_idx"), F.lit(k)).cast("double") for c, k in sizes.items()}
    known = df.select(
        "*",
        *[
            x.alias(f"_{c}_place", metadata={"ml_attr": {"type": "nominal", "num_vals": sizes[c] + 1}})
            for c, x in indexes.items()
        ],
    )
    encoder: OneHotEncoderModel = OneHotEncoder(
        inputCols=[f"_{c}_place" for c in sizes], outputCols=[f"_{c}_vec" for c in sizes], dropLast=True
    ).fit(known.limit(0))
    return encoder.transform(known).drop(*[f"_{c}_place" for c in sizes])


def one_hot_dense(
    df: DataFrame,
    vocabulary: DataFrame,
    cols: Sequence[str] = CATEGORICAL,
    keep: Sequence[str] = (ROW_ID,),
) -> DataFrame:
    """One vector column per categorical column, named like it, with one 0/1 slot per level.

    Slot ``i`` belongs to the level with index ``i`` in ``vocabulary``, so the number of levels has
    no limit. NULL and unseen values set no slot.
    """
    encoded = with_indicator_vectors(with_level_index(df, vocabulary, cols), block_sizes(vocabulary, cols))
    return encoded.select(*keep, *[F.col(f"_{c}_vec").alias(c) for c in cols])


def join_feature_blocks(base: DataFrame, blocks: Sequence[DataFrame], key: str = ROW_ID) -> DataFrame:
    """Attach indicator blocks (each keyed by ``key``) to the base rows with 1:1 inner joins."""
    out = base
    for block in blocks:
        out = out.join(block, key, "inner")
    return out


def slot_columns(
    sizes: dict[str, int], cols: Sequence[str] = CATEGORICAL, numeric: Sequence[str] = NUMERIC
) -> list:
    """Per block, the active slot of each row (NULL when none), from ``with_level_index`` output."""
    out, offset = [], len(numeric)
    for c in cols:
        out.append((F.col(f"_{c}_idx") + F.lit(offset)).cast("long").alias(f"_slot_{c}"))
        offset += sizes[c]
    return out
