"""Per-player score history: previous game, trailing means and the forward means as first written.

Games of a player are ordered by date, then row_id; history crosses seasons and team changes,
and player text is compared exactly. All windows run through ``entity_window``, which keeps a
player holding a large share of rows from landing in a single task.

With games numbered oldest first and scores y:

* ``prev``   = y[t-1]                                    NULL for the first game
* ``lastN``  = mean(y[t-N] .. y[t-1])                    NULL while fewer than N earlier games
* ``fwdN``   = mean(prev[t] .. prev[t+N-1])              NULL unless all N exist and are non-NULL,
           = mean(y[t-1] .. y[t+N-2])                    so NULL at the first and last N-1 games
                                                         (it includes the current score and later
                                                         ones: it leaks the target and must not feed
                                                         a model)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtcast.operators.windows import entity_window
from courtcast.spec import DATE, HISTORY_SIZES, PLAYER, ROW_ID, TARGET


def _full_mean(value: str, w: WindowSpec, start: int, end: int, size: int) -> Column:
    frame = w.rowsBetween(start, end)
    return F.when(F.count(value).over(frame) >= size, F.avg(value).over(frame))


def _forward_mean(value: str, w: WindowSpec, n: int) -> Column:
    # prev[t] .. prev[t+n-1] all exist exactly when rows t-1 .. t+n-1 do (n + 1 rows).
    reach = w.rowsBetween(-1, n - 1)
    frame = w.rowsBetween(-1, n - 2)
    return F.when(F.count(value).over(reach) == n + 1, F.avg(value).over(frame))


def player_history(
    df: DataFrame,
    sizes: Sequence[int] = HISTORY_SIZES,
    previous: bool = True,
    trailing: bool = True,
    forward: bool = False,
    partial: bool = False,
    entity: str = PLAYER,
    date: str = DATE,
    row_id: str = ROW_ID,
    value: str = TARGET,
    hot_rows: int | None = None,
) -> DataFrame:
    """Add ``prev``, ``last{N}`` and/or ``fwd{N}`` columns over each entity's ordered games.

    ``value`` must be non-NULL on every row (clean rows guarantee it). With ``partial``, ``last{N}``
    is the mean of the earlier games also where there are fewer than N.
    """

    def build(w: WindowSpec) -> dict[str, Column]:
        cols: dict[str, Column] = {}
        if previous:
            cols["prev"] = F.lag(value, 1).over(w)
        if trailing:
            for n in sizes:
                cols[f"last{n}"] = _full_mean(value, w, -n, -1, 1 if partial else n)
        if forward:
            for n in sizes:
                cols[f"fwd{n}"] = _forward_mean(value, w, n)
        return cols

    back = max([1 if previous or forward else 0] + ([max(sizes)] if trailing else []))
    ahead = max(sizes) - 1 if forward else 0
    return entity_window(df, entity, (date, row_id), row_id, build, back, max(ahead, 0), hot_rows)


def previous_game(df: DataFrame, **kw) -> DataFrame:
    """Add ``prev``: the player's score in the game before this one."""
    return player_history(df, previous=True, trailing=False, **kw)


def rolling_mean_trailing(df: DataFrame, sizes: Sequence[int] = HISTORY_SIZES, **kw) -> DataFrame:
    """Add ``last{N}``: the mean score of the N games before this one (no look-ahead)."""
    return player_history(df, sizes, previous=False, trailing=True, **kw)


def rolling_mean_forward(df: DataFrame, sizes: Sequence[int] = HISTORY_SIZES, **kw) -> DataFrame:
    """Add ``fwd{N}``: the mean of the lagged score over this game and the N-1 later ones."""
    return player_history(df, sizes, previous=False, trailing=False, forward=True, **kw)


def season_history(
    df: DataFrame,
    sizes: Sequence[int] = HISTORY_SIZES,
    season: str = "season",
    player: str = PLAYER,
    **kw,
) -> DataFrame:
    """Add ``prev`` and ``last{N}`` over each player's games within one season only.

    The first game of a season has no ``prev``, and ``last{N}`` waits for N earlier games of the
    same season. The window runs over the (player, season) pair, so a player's history is split
    into seasons that chunk and spread like separate entities.
    """
    key = "_player_season"
    keyed = df.withColumn(
        key, F.when(F.col(player).isNotNull(), F.struct(F.col(player), F.col(season)))
    )
    out = player_history(keyed, sizes, previous=True, trailing=True, entity=key, **kw)
    return out.drop(key)


def history_features(df: DataFrame, sizes: Sequence[int] = HISTORY_SIZES, **kw) -> DataFrame:
    """Add ``prev`` and ``last{N}`` and keep only rows where all are present (warm-up dropped)."""
    out = player_history(df, sizes, previous=True, trailing=True, **kw)
    ready = F.col("prev").isNotNull()
    for n in sizes:
        ready = ready & F.col(f"last{n}").isNotNull()
    return out.where(ready)


def trailing_days(
    df: DataFrame, days: Sequence[int], entity: str = PLAYER, date: str = DATE, value: str = TARGET
) -> DataFrame:
    """Add ``days{N}``: the entity's mean value in the N calendar days before the row's date, which
    doesn't count itself. NULL without games in these days, and for a NULL entity.

    Games are added up by day first, so the windows see one row for each day, also for an entity that
    holds a large share of all rows.
    """
    daily = df.where(F.col(entity).isNotNull()).groupBy(entity, date)
    daily = daily.agg(F.sum(value).alias("_sum"), F.count(value).alias("_n"))
    order = Window.partitionBy(entity).orderBy(F.unix_date(F.col(date).cast("date")))
    means = [
        (F.sum("_sum").over(order.rangeBetween(-n, -1)) / F.sum("_n").over(order.rangeBetween(-n, -1))).alias(f"days{n}")
        for n in days
    ]
    return df.join(daily.select(entity, date, *means), [entity, date], "left")
