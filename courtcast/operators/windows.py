"""Row-frame windows per entity that stay balanced when one entity holds a large share of rows.

``Window.partitionBy(entity)`` sends every row of an entity to one task. When one player (for
example a "Team Totals" line scraped as if it were a player) holds a third of the log, that task
holds a third of the data. ``entity_window`` evaluates the same window expressions, provided
their frames reach at most ``back`` rows before and ``ahead`` rows after the current row:

1. Count rows per entity (a map-side combined aggregate). Entities above ``hot_rows`` are hot;
   without any, a plain window per entity is the whole plan.
2. Split each hot entity into chunks that are contiguous in the window order and hold about
   ``hot_rows`` rows. Chunk boundaries come from a histogram over (order key, id block), an
   aggregate far smaller than the data, through a running sum per entity.
3. One window pass over ``(entity, chunk)``. A row whose frame stays inside its chunk is final.
4. Rows within ``back + ahead`` of a chunk edge (a few per chunk) are evaluated again together
   with halo rows: the ``back`` rows that precede the chunk and the ``ahead`` rows that follow it,
   fetched by position among the edge rows of neighbouring chunks.

The result equals a plain ``partitionBy(entity)`` window: the chunking only changes which task
computes which row. Rows with a NULL entity get NULL results (they belong to no history).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Largest number of rows a single entity may place in one task before it is split into chunks.
HOT_ROWS = 2_000_000
# Fraction of all rows above which an entity is hot even when the table is small.
HOT_SHARE = 0.01
# Smallest threshold: tiny tables are never chunked into fragments.
HOT_FLOOR = 1_000
# Ids per histogram block when placing chunk boundaries (bounds rows per block, ids being unique).
BLOCK_IDS = 1 << 20

ColumnsFn = Callable[[WindowSpec], dict[str, Column]]


def _threshold(total: int, hot_rows: int | None) -> int:
    if hot_rows is not None:
        return max(1, hot_rows)
    return int(min(HOT_ROWS, max(HOT_FLOOR, HOT_SHARE * total)))


def entity_window(
    df: DataFrame,
    entity: str,
    order: Sequence[str],
    id_col: str,
    columns: ColumnsFn,
    back: int,
    ahead: int,
    hot_rows: int | None = None,
) -> DataFrame:
    """Add the columns built by ``columns(w)`` for ``w = partitionBy(entity).orderBy(order)``.

    ``order`` must end with the unique ``id_col`` so the order is total. The frames used by
    ``columns`` must lie within ``back`` rows before and ``ahead`` rows after the current row.
    ``hot_rows`` overrides the per-entity threshold (see module docstring).

    One aggregate over ``entity`` runs at once, to tell whether any entity is hot. The result itself is
    lazy and nothing is stored. Rows with a NULL order key count as an entity's first rows.
    """
    keyed = df.where(F.col(entity).isNotNull())
    counts = keyed.groupBy(entity).agg(F.count(F.lit(1)).alias("_n"))
    largest, total = counts.agg(F.coalesce(F.max("_n"), F.lit(0)), F.coalesce(F.sum("_n"), F.lit(0))).first()
    limit = _threshold(total, hot_rows)

    whole = columns(Window.partitionBy(entity).orderBy(*order))
    plain = keyed.select("*", *[c.alias(n) for n, c in whole.items()])
    names = list(whole)
    orphans = df.where(F.col(entity).isNull()).select(
        "*", *[F.lit(None).cast(t).alias(n) for n, t in _types(plain, names)]
    )
    if largest <= limit:
        return plain.unionByName(orphans)

    hot = counts.where(F.col("_n") > limit).select(entity, F.lit(True).alias("_hot"))
    flagged = keyed.join(hot, entity, "left").withColumn("_hot", F.coalesce("_hot", F.lit(False)))
    chunked = _assign_chunks(flagged, entity, order[0], id_col, limit)
    w = Window.partitionBy(entity, "_chunk").orderBy(*order)
    first_pass = _with_positions(chunked, w, entity).select("*", *[c.alias(n) for n, c in columns(w).items()])
    interior = (~F.col("_hot")) | ((F.col("_rn") > back) & (F.col("_rd") > ahead))
    settled = first_pass.where(interior).select(*df.columns, *names)

    edge_span = max(back + ahead, 1)
    edges = first_pass.where(
        F.col("_hot") & ((F.col("_rn") <= edge_span) | (F.col("_rd") <= edge_span))
    ).select(*df.columns, "_chunk", "_rn", "_rd")
    redone = _edge_pass(edges, entity, order, df.columns, columns, back, ahead)
    return settled.unionByName(redone).unionByName(orphans)


def in_stretches(df: DataFrame, entity: str, date: str, id_col: str, hot_rows: int | None = None) -> DataFrame:
    """``df`` with ``_chunk``: 0, or for entities above the threshold the number of the stretch of about
    that many rows, in the order of ``date`` and ``id_col``. No row may lack its entity."""
    counts = df.groupBy(entity).agg(F.count(F.lit(1)).alias("_n"))
    largest, total = counts.agg(F.coalesce(F.max("_n"), F.lit(0)), F.coalesce(F.sum("_n"), F.lit(0))).first()
    limit = _threshold(total, hot_rows)
    if largest <= limit:
        return df.withColumn("_chunk", F.lit(0).cast("long"))
    hot = counts.where(F.col("_n") > limit).select(entity, F.lit(True).alias("_hot"))
    flagged = df.join(hot, entity, "left").withColumn("_hot", F.coalesce("_hot", F.lit(False)))
    return _assign_chunks(flagged, entity, date, id_col, limit).drop("_hot")


def _types(df: DataFrame, names: Sequence[str]):
    kinds = {f.name: f.dataType for f in df.schema.fields}
    return [(n, kinds[n]) for n in names]


def _with_positions(df: DataFrame, w: WindowSpec, entity: str) -> DataFrame:
    whole = Window.partitionBy(entity, "_chunk")
    return df.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_rd", F.count(F.lit(1)).over(whole) - F.col("_rn") + 1
    )


def _assign_chunks(
    df: DataFrame, entity: str, order_key: str, id_col: str, limit: int
) -> DataFrame:
    """Chunk 0 for ordinary entities; ordered chunks of about ``limit`` rows for hot ones."""
    block = F.floor(F.col(id_col) / F.lit(BLOCK_IDS))
    hot_rows = df.where("_hot").withColumn("_blk", block)
    hist = hot_rows.groupBy(entity, order_key, "_blk").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(entity).orderBy(order_key, "_blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = hist.select(
        entity,
        order_key,
        "_blk",
        F.floor(F.coalesce(F.sum("_bn").over(before), F.lit(0)) / F.lit(limit)).alias("_chunk"),
    )
    rows, first = hot_rows.alias("r"), starts.alias("s")
    same = F.col(f"r.{entity}") == F.col(f"s.{entity}")
    for key in (order_key, "_blk"):
        same &= F.col(f"r.{key}").eqNullSafe(F.col(f"s.{key}"))
    hot_part = rows.join(first, same).select("r.*", "s._chunk").drop("_blk")
    cold_part = df.where(~F.col("_hot")).withColumn("_chunk", F.lit(0).cast("long"))
    return cold_part.unionByName(hot_part.withColumn("_chunk", F.col("_chunk").cast("long")))


def _edge_pass(
    edges: DataFrame,
    entity: str,
    order: Sequence[str],
    base_cols: Sequence[str],
    columns: ColumnsFn,
    back: int,
    ahead: int,
) -> DataFrame:
    """Recompute rows near chunk edges with halo rows from the neighbouring chunks."""
    # Edge rows of one entity number a few per chunk, so ordering them per entity is cheap.
    indexed = edges.withColumn(
        "_idx", F.row_number().over(Window.partitionBy(entity).orderBy(*order))
    )
    bounds = indexed.groupBy(entity, "_chunk").agg(
        F.min("_idx").alias("_first"), F.max("_idx").alias("_last")
    )
    wanted = []
    if back > 0:
        wanted.append(F.sequence(F.col("_first") - back, F.col("_first") - 1))
    if ahead > 0:
        wanted.append(F.sequence(F.col("_last") + 1, F.col("_last") + ahead))
    own = indexed.select(*base_cols, "_chunk", "_rn", "_rd", F.lit(True).alias("_own"))
    if wanted:
        requests = bounds.select(
            entity, F.col("_chunk").alias("_for"), F.explode(F.concat(*wanted)).alias("_idx")
        )
        halo = indexed.join(requests, [entity, "_idx"]).select(
            *base_cols,
            F.col("_for").alias("_chunk"),
            F.lit(0).cast("int").alias("_rn"),
            F.lit(0).cast("long").alias("_rd"),
            F.lit(False).alias("_own"),
        )
        own = own.unionByName(halo)
    w = Window.partitionBy(entity, "_chunk").orderBy(*order)
    built = columns(w)
    redone = own.select("*", *[c.alias(n) for n, c in built.items()])
    needs_halo = (F.col("_rn") <= back) | (F.col("_rd") <= ahead)
    return redone.where(F.col("_own") & needs_halo).select(*base_cols, *built.keys())
