"""Forecast each game from the player's own score series by exponential smoothing.

With weight w, a player's level after the first game is its score; after each later game it is w times
that score plus 1 - w times the level before. A game's forecast is the level after the game before it.

A level depends on all earlier games, so a series can't be cut into windows. But whatever the level
before a stretch of games, the level after it is that level times a factor, plus a number. Players who
hold a large share of all rows are therefore cut into stretches: each one is summed up by itself, the
levels between stretches follow from these sums, and then all stretches are worked out side by side.

A task gets the series of many players together and takes one step of all of them at a time: most players
have few games, and handing each one over by itself would take far longer than its levels.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.operators.windows import in_stretches
from courtcast.spec import DATE, PLAYER, ROW_ID, TARGET

WEIGHTS = tuple(i / 10 for i in range(1, 10))
# Games that a task works on together, and the games of one player above which a series is cut.
TOGETHER = 200_000
STRETCH = 10_000


def _levels(scores: np.ndarray, first: np.ndarray, start: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Levels before each game, and after the last one of each series, with a column for each weight.

    Series begin at the places ``first`` and have the levels ``start`` before; NaN means that no game came
    before."""
    before = np.empty((len(scores), len(weights)))
    size = np.diff(np.r_[first, len(scores)])
    order = np.argsort(-size, kind="stable")
    place, level, ends = first[order], start[order], np.searchsorted(np.sort(size), np.arange(size.max()), "right")
    for step, ended in enumerate(ends):
        at = place[: len(size) - ended] + step  # series that have so many games
        now, score = level[: len(at)], scores[at, None]
        before[at] = now
        now[:] = np.where(np.isnan(now), score, now + weights * (score - now))
    after = np.empty_like(level)
    after[order] = level
    return before, after


def smoothed_forecasts(
    df: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    entity: str = PLAYER,
    date: str = DATE,
    row_id: str = ROW_ID,
    value: str = TARGET,
    hot_rows: int | None = None,
) -> DataFrame:
    """(entity, date, row_id, value, forecasts): each row's forecast with every weight, NULL for an
    entity's first row. Rows without an entity are left out; row ids have to be unique. The series, cut into
    stretches, are stored in the checkpoint folder."""
    w = np.array(weights)
    names, levels = [entity, date, row_id, value], [f"level{i}" for i in range(len(w))]
    known = df.where(F.col(entity).isNotNull()).select(*names)
    games = in_stretches(known, entity, date, row_id, hot_rows or STRETCH).withColumnRenamed("_chunk", "stretch").checkpoint()
    series = [entity, "stretch"]
    tasks = math.ceil(games.count() / TOGETHER) or 1
    shared = F.pmod(F.xxhash64(*series), F.lit(tasks)).alias("task")
    key_type, *others = [f.dataType.simpleString() for f in games.select(*names).schema.fields]

    def in_order(rows: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
        """The rows by series, date and id, and where each series begins."""
        rows = rows.assign(series=rows.groupby(series, sort=False).ngroup()).sort_values(["series", date, row_id])
        return rows, np.flatnonzero(np.diff(rows["series"], prepend=-1))

    def sum_up(rows: pd.DataFrame) -> pd.DataFrame:
        rows, first = in_order(rows)
        scores = rows[value].to_numpy(np.float64)
        _, added = _levels(scores, first, np.zeros((len(first), len(w))), w)
        sizes = np.diff(np.r_[first, len(rows)])
        return rows.iloc[first][series].assign(first=scores[first], n=sizes, added=list(added))

    def connect(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows, level, starts = rows.sort_values("stretch"), None, []
        for first, n, added in zip(rows["first"], rows["n"], rows["added"]):
            starts.append(level)
            # The first level of all is the first score itself, as if it had been there before.
            level = added + (first if level is None else level) * (1 - w) ** n
        return pd.DataFrame({entity: key[0], "stretch": rows["stretch"], "start": starts})

    def forecast(rows: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame(columns=[*names, *levels])
        rows, first = in_order(rows)
        start = np.full((len(first), len(w)), np.nan)
        given = rows.iloc[first][series].merge(starts, "left", series)["start"]
        for i in np.flatnonzero(given.notna()):
            start[i] = given.iloc[i]
        before, _ = _levels(rows[value].to_numpy(np.float64), first, start, w)
        return pd.concat([rows[names].reset_index(drop=True), pd.DataFrame(before, columns=levels)], axis=1)

    # Only entities that were cut have starts; one row for each stretch.
    cut = games.join(games.where("stretch > 0").select(entity).distinct(), entity, "left_semi")
    sums = cut.groupBy(shared).applyInPandas(
        sum_up, f"`{entity}` {key_type}, stretch long, first double, n long, added array<double>"
    )
    starts = sums.groupBy(entity).applyInPandas(connect, f"`{entity}` {key_type}, stretch long, start array<double>")
    schema = ", ".join(f"`{n}` {t}" for n, t in zip([*names, *levels], [key_type, *others, *["double"] * len(w)]))
    found = games.groupBy(shared).cogroup(starts.groupBy(shared)).applyInPandas(forecast, schema)
    missing = F.col(levels[0]).isNull() | F.isnan(levels[0])
    return found.select(*names, F.when(~missing, F.array(*levels)).alias("forecasts"))


def best_weights(
    forecasts: DataFrame, weights: Sequence[float] = WEIGHTS, entity: str = PLAYER, value: str = TARGET
) -> DataFrame:
    """(entity, alpha): the weight with the smallest sum of squared errors, rounded to six decimals; of
    equally good ones the smallest."""
    errors = [F.sum((F.get("forecasts", F.lit(i)) - F.col(value)) ** 2) for i in range(len(weights))]
    tried = [F.struct(F.round(e, 6).alias("error"), F.lit(w).alias("alpha")) for e, w in zip(errors, weights)]
    known = forecasts.where("forecasts IS NOT NULL").groupBy(entity)
    return known.agg(F.array_min(F.array(*tried))["alpha"].alias("alpha"))
