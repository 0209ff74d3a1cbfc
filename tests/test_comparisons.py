"""Grouped least squares against numpy's on a full matrix, and the comparisons built on it."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from courtcast.ml.grouped import  predicted
from courtcast.operators import history
from courtcast.plans.cleaning import clean_rows
from courtcast.spec import GAME_IDENTITY


def full_matrix(rows: pd.DataFrame, numeric: list[str], categorical: list[str], known: pd.DataFrame) -> np.ndarray:
    """Numbers and an indicator for each value that ``known`` holds."""
    blocks = [rows[numeric].to_numpy(float)]
    for column in categorical:
        levels = sorted(known[column].dropna().unique())
        blocks.append((rows[column].to_numpy()[:, None] == np.array(levels, dtype=object)).astype(float))
    return np.hstack(blocks)


def fitted(train: pd.DataFrame, test: pd.DataFrame, numeric: list[str], categorical: list[str]):
    """Training error and test predictions of the smallest least-squares solution."""
    x, y = full_matrix(train, numeric, categorical, train), train["FanDuelPts"].to_numpy()
    coefficients = np.linalg.pinv(x - x.mean(0), rcond=1e-9) @ (y - y.mean())

    def predict(rows):
        return (full_matrix(rows, numeric, categorical, train) - x.mean(0)) @ coefficients + y.mean()

    return np.sqrt(np.mean((predict(train) - y) ** 2)), predict(test)


def errors(prediction: np.ndarray, test: pd.DataFrame) -> tuple[float, float]:
    off = prediction - test["FanDuelPts"].to_numpy()
    return np.abs(off).mean(), np.sqrt((off**2).mean())


@pytest.fixture(scope="module", params=["small", "odd"])
def clean(spark, request, small_dir):
    base = small_dir if request.param == "small" else request.getfixturevalue("odd_dir")
    return clean_rows(spark, base)


def test_trailing_days_match_brute_force(clean):
    rows = clean.toPandas()
    found = history.trailing_days(clean, (1, 10)).select("row_id", "days1", "days10").toPandas().set_index("row_id")
    assert len(found) == len(rows)
    for r in rows.sample(200, random_state=1).itertuples():
        for days in (1, 10):
            near = (rows["player"] == r.player) & (rows["date"] < r.date) & (rows["date"] >= r.date - pd.Timedelta(days=days))
            want = rows.loc[near, "FanDuelPts"].mean()
            got = found.loc[[r.row_id], f"days{days}"].iloc[0]
            assert got == pytest.approx(want, nan_ok=True)


def test_partial_means_use_what_there_is(spark):
    """Made-up scores of one player."""
    rows = [(i, "a", dt.datetime(2014, 1, i + 1), float(i)) for i in range(6)]
    games = spark.createDataFrame(rows, "row_id long, player string, date timestamp_ntz, FanDuelPts double")
    found = history.player_history(games, (3,), partial=True).orderBy("row_id").collect()
    assert [r.last3 for r in found] == [None, 0, 0.5, 1, 2, 3]
