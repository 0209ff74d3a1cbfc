"""Exact least squares with indicators of one column of any size, for many fits in two passes.

Scores depend on a few numbers and small categories (teams, opponents, places) and on the player, of
whom there may be millions. Players' coefficients are eliminated: for given other coefficients, a
player's best one is the mean of what is left of that player's scores. What remains is a linear system
with a column for each number and small category only, whose entries are sums over rows and over
players. The driver solves it; the players' coefficients are then worked out where their sums are.

Rows carry a block number, and all sums are kept by block. A fit names the blocks that it trains on, so
refitting on more data, on less, or on other features adds up the same sums again instead of reading
the rows. Where many fits are equally good, the one with the smallest coefficients is chosen (the
intercept aside), whatever the size of the data.

Values that are NULL, or that a fit's blocks don't hold, have no coefficient and add nothing.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.operators.encoding import long_form
from courtcast.spec import PLAYER, TARGET

SMALLEST = 1e-10  # share of a column's squares below which it counts as a mixture of other columns
AT_ONCE = 256  # players whose sums are spread out together


def _added(parts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of the arrays in a binary column, added up in a tree."""
    arrays = parts.rdd.map(lambda row: np.frombuffer(row[0]))
    return arrays.treeAggregate(np.zeros(int(np.prod(shape))), np.add, np.add, depth=3).reshape(shape)


@dataclass(frozen=True)
class Layout:
    """How rows are encoded: the columns of their numbers, those holding the places of their small
    categories among the features, and the (column, value) of each feature, with value None for
    numbers."""

    numeric: list[str]
    places: list[str]
    features: list[tuple[str, str | None]]
    blocks: int

    @property
    def width(self) -> int:
        """Columns of a full row: 1, the features, the label."""
        return len(self.features) + 2

    def full(self, batch: pd.DataFrame) -> np.ndarray:
        out = np.zeros((len(batch), self.width))
        out[:, 0] = 1
        out[:, 1 : len(self.numeric) + 1] = batch[self.numeric].to_numpy(np.float64)
        places = batch[self.places].fillna(-1).to_numpy(np.int64)
        row, column = np.nonzero(places >= 0)
        out[row, places[row, column] + 1] = 1
        out[:, -1] = batch["label"]
        return out

    def by_fit(self, batch: pd.DataFrame, uses: np.ndarray) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
        """Some groups at a time, with their column sums over the blocks of each fit."""
        for at in range(0, len(batch), AT_ONCE):
            part = batch.iloc[at : at + AT_ONCE]
            spread = np.zeros((len(part), self.blocks, self.width))
            for i, sums in enumerate(part["sums"]):
                block, place, total = zip(*((s["block"], s["place"], s["total"]) for s in sums))
                spread[i, block, place] = total
            yield part, np.einsum("kb,gbw->gkw", uses, spread, optimize=True)


@dataclass
class GroupedRows:
    """Encoded rows: ``block``, ``group`` (the player), ``label`` and the columns of ``layout``."""

    rows: DataFrame
    layout: Layout

    @functools.cached_property
    def products(self) -> np.ndarray:
        """By block, the sums of the products of each two columns."""
        layout = self.layout
        shape = (layout.blocks, layout.width, layout.width)

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(shape)
            for batch in batches:
                for block, part in batch.groupby("block"):
                    full = layout.full(part)
                    total[block] += full.T @ full
            yield pd.DataFrame({"sums": [total.tobytes()]})

        return _added(self.rows.drop("group").mapInPandas(add, "sums binary"), shape)

    @functools.cached_property
    def sums(self) -> DataFrame:
        """(group, sums): each group's column sums (block, place, total), without zeros."""
        layout = self.layout
        columns = [(F.lit(0), F.lit(1.0)), (F.lit(layout.width - 1), F.col("label"))]
        columns += [(F.lit(i + 1), F.col(c)) for i, c in enumerate(layout.numeric)]
        columns += [(F.col(c) + 1, F.lit(1.0)) for c in layout.places]
        entries = F.inline(F.array(*[F.struct(place.alias("place"), value.alias("value")) for place, value in columns]))
        totals = (
            self.rows.where("group IS NOT NULL")
            .select("group", "block", entries)
            .where("place IS NOT NULL")
            .groupBy("group", "block", "place")  # adds up before the shuffle, however many games a player has
            .agg(F.sum("value").alias("total"))
        )
        return totals.groupBy("group").agg(F.collect_list(F.struct("block", "place", "total")).alias("sums")).checkpoint()


def grouped_rows(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    blocks: int,
    group: str = PLAYER,
    label: str = TARGET,
) -> GroupedRows:
    """Encode ``df``, whose column ``block`` holds numbers from 0 to ``blocks`` - 1.

    Every value of the ``categorical`` columns gets a column of a matrix that each task holds, so they
    should have thousands of values at most; ``group`` may have any number.
    """
    found = long_form(df, categorical, keep=()).distinct().collect()
    levels = sorted((categorical.index(r.source_col), r.level) for r in found)
    features = [(c, None) for c in numeric] + [(categorical[c], level) for c, level in levels]
    places: dict[str, dict[str, int]] = {c: {} for c in categorical}
    for place, (column, level) in enumerate(features):
        if level is not None:
            places[column][level] = place

    def place_of(column: str):
        known = F.from_json(F.lit(json.dumps(places[column])), "map<string, int>")
        return F.element_at(known, F.col(column)).alias(f"place_{column}")

    rows = df.select(
        F.col("block").cast("int").alias("block"),
        F.col(group).alias("group"),
        F.col(label).cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in numeric],
        *[place_of(c) for c in categorical],
    )
    return GroupedRows(rows.checkpoint(), Layout(list(numeric), [f"place_{c}" for c in categorical], features, blocks))


def predicted(rows: DataFrame, terms: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """``rows`` with the ``prediction`` of a model given by its ``terms`` (see ``Fits.terms``), which are
    joined to the rows. Values that the model doesn't know add nothing."""
    numbers = terms.where("level IS NULL").select("source_col", "coefficient").collect()
    total = sum((F.col(c) * x if c else F.lit(x) for c, x in numbers), F.lit(0.0))
    for i, column in enumerate(categorical):
        mine = terms.where((F.col("source_col") == column) & F.col("level").isNotNull())
        rows = rows.join(mine.select(F.col("level").alias(column), F.col("coefficient").alias(f"_term{i}")), column, "left")
        total += F.coalesce(f"_term{i}", F.lit(0.0))
    return rows.withColumn("prediction", total).drop(*[f"_term{i}" for i in range(len(categorical))])


@dataclass
class Fits:
    """Fitted models. ``coefficients`` has the intercept and the features' coefficients for each fit,
    ``n_train`` and ``train_rmse`` its training rows and their error."""

    data: GroupedRows
    uses: np.ndarray
    penalty: float
    coefficients: np.ndarray
    n_train: np.ndarray
    train_rmse: np.ndarray

    def group_effects(self) -> DataFrame:
        """(group, effects): each group's coefficient in every fit; 0 in fits without rows of it."""
        layout, uses, coefficients, penalty = self.data.layout, self.uses, self.coefficients, self.penalty

        def effects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for part, sums in layout.by_fit(batch, uses):
                    left = sums[:, :, -1] - np.einsum("gkw,kw->gk", sums[:, :, :-1], coefficients)
                    rows = sums[:, :, 0] + penalty
                    yield pd.DataFrame({"group": part["group"], "effects": list(left / np.where(rows > 0, rows, 1))})

        return self.data.sums.mapInPandas(effects, "group string, effects array<double>")

    def terms(self, fit: int = 0, group: str = PLAYER) -> DataFrame:
        """One fitted model as a table that can be stored: (source_col, level, coefficient).

        ``level`` is NULL for numbers and for the intercept, which has no ``source_col`` either.
        """
        named = [(None, None), *self.data.layout.features]
        rows = [(column, level, float(x)) for (column, level), x in zip(named, self.coefficients[fit])]
        schema = "source_col string, level string, coefficient double"
        effect = F.get("effects", F.lit(fit)).alias("coefficient")
        groups = self.group_effects().select(F.lit(group).alias("source_col"), F.col("group").alias("level"), effect)
        return self.data.rows.sparkSession.createDataFrame(rows, schema).unionByName(groups)

    def errors(self, blocks: Sequence[int]) -> np.ndarray:
        """For each fit and block: the rows of the block, the sum of their absolute errors and that of
        their squared errors. Blocks that ``blocks`` doesn't name have zeros."""
        layout, coefficients = self.data.layout, self.coefficients
        shape = (len(coefficients), layout.blocks, 3)

        def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, nothing = np.zeros(shape), np.zeros(len(coefficients))
            for batch in batches:
                full = layout.full(batch)
                known = np.array([nothing if e is None else e for e in batch["effects"]])
                error = full[:, :-1] @ coefficients.T + known.reshape(len(batch), -1) - full[:, -1:]
                for block in np.unique(batch["block"]):
                    mine = error[batch["block"].to_numpy() == block]
                    total[:, block] += np.stack([np.full(len(nothing), len(mine)), np.abs(mine).sum(0), (mine**2).sum(0)], 1)
            yield pd.DataFrame({"sums": [total.tobytes()]})

        tested = self.data.rows.where(F.col("block").isin(list(blocks)))
        scored = tested.join(self.group_effects(), "group", "left").drop("group")
        return _added(scored.mapInPandas(measure, "sums binary"), shape)

    def mean_errors(self) -> np.ndarray:
        """For each fit and block, the root mean squared error of predicting the fit's mean label."""
        products = self.data.products
        n, first, second = products[:, 0, 0], products[:, 0, -1], products[:, -1, -1]
        mean = (self.uses @ first / np.maximum(self.n_train, 1))[:, None]
        squares = second - 2 * mean * first + mean**2 * n
        return np.sqrt(np.maximum(squares, 0) / np.maximum(n, 1))


def fit_grouped(
    data: GroupedRows,
    trains: Sequence[Sequence[int]],
    columns: Sequence[Sequence[str]] | None = None,
    penalty: float = 0.0,
) -> Fits:
    """Fit one model for each list of blocks in ``trains``.

    ``columns`` names the columns that each fit uses besides the group; all, if not given. With a
    ``penalty``, it times the sum of all squared coefficients is added to the sum of squared errors,
    and the intercept is the mean label.
    """
    layout = data.layout
    uses = np.zeros((len(trains), layout.blocks))
    for fit, blocks in enumerate(trains):
        uses[fit, list(blocks)] = 1
    shape = (2, len(uses), layout.width, layout.width)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape)
        for batch in batches:
            for _, sums in layout.by_fit(batch, uses):
                rows = sums[:, :, :1] + penalty
                means = sums / np.where(rows > 0, rows, 1)
                total[0] += np.einsum("gkv,gkw->kvw", sums, means, optimize=True)
                total[1] += np.einsum("gkv,gkw->kvw", means, means, optimize=True)
        yield pd.DataFrame({"sums": [total.tobytes()]})

    products = np.einsum("kb,bvw->kvw", uses, data.products)
    eliminated, means = _added(data.sums.mapInPandas(add, "sums binary"), shape)
    coefficients, squares = np.zeros((len(uses), layout.width - 1)), np.zeros(len(uses))
    for k in range(len(uses)):
        used = [0] + [i + 1 for i, (c, _) in enumerate(layout.features) if columns is None or c in columns[k]]
        at = np.ix_(used + [layout.width - 1], used + [layout.width - 1])
        if penalty:
            coefficients[k, used], squares[k] = _penalised(products[k][at], eliminated[k][at], penalty), np.nan
        else:
            coefficients[k, used], squares[k] = _smallest(products[k][at], eliminated[k][at], means[k][at])
    n = products[:, 0, 0]
    return Fits(data, uses, penalty, coefficients, n, np.sqrt(np.maximum(squares, 0) / np.maximum(n, 1)))


def _smallest(products: np.ndarray, eliminated: np.ndarray, means: np.ndarray) -> tuple[np.ndarray, float]:
    """The least-squares solution with the smallest coefficients, and its sum of squared errors."""
    rest = products - eliminated
    system, right = rest[:-1, :-1], rest[:-1, -1]
    scale = np.sqrt(np.diag(products)[:-1])
    scale[scale == 0] = 1
    values, vectors = np.linalg.eigh(system / scale / scale[:, None])
    firm = values > SMALLEST
    found = vectors[:, firm] @ (vectors[:, firm].T @ (right / scale) / values[firm]) / scale
    # Moving along these directions changes no prediction of a training row. Groups' coefficients
    # move with the others: each one is the group's mean label less what the others explain of it.
    free = vectors[:, ~firm] / scale[:, None]
    size = means[:-1, :-1] + np.diag([0.0] + [1.0] * (len(found) - 1))
    step, *_ = np.linalg.lstsq(free.T @ size @ free, free.T @ (means[:-1, -1] - size @ found), rcond=1e-12)
    found = found + free @ step
    return found, rest[-1, -1] - 2 * right @ found + found @ system @ found


def _penalised(products: np.ndarray, eliminated: np.ndarray, penalty: float) -> np.ndarray:
    """The mean label as the intercept, and the coefficients that minimise squared errors and penalty."""
    rest = products - eliminated
    mean = products[0, -1] / max(products[0, 0], 1)
    right = rest[1:-1, -1] - mean * rest[1:-1, 0]
    return np.append(mean, np.linalg.solve(rest[1:-1, 1:-1] + penalty * np.eye(len(right)), right))
