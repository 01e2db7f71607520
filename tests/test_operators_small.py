"""Operators on small tables built in the test, including odd rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from txnguard.operators import ordering
from txnguard.operators.features import fit_std_scaler, fit_zscore_scaler
from txnguard.operators.scoring import LinearRiskModel, score_with_models


def test_threshold_is_strict(spark):
    model = LinearRiskModel(features=("a",), weights=(1.0,), centers=(0.0,), scales=(1.0,), intercept=0.0)
    df = spark.createDataFrame([(0.0,), (1e-9,), (-1.0,)], "a double")
    got = sorted((r["a"], r["prediction"]) for r in model.score(df).collect())
    assert got == [(-1.0, 0.0), (0.0, 0.0), (1e-9, 1.0)]


def test_zero_scale_term_contributes_nothing(spark):
    model = LinearRiskModel(features=("a", "b"), weights=(2.0, 5.0), centers=(1.0, 0.0), scales=(0.5, 0.0),
                            intercept=-1.0)
    df = spark.createDataFrame([(2.0, 100.0)], "a double, b double")
    assert model.score(df).first()["margin"] == pytest.approx(-1.0 + 2.0 * (2.0 - 1.0) / 0.5)


def test_copies_are_dropped_after_scoring(spark):
    model = LinearRiskModel(features=("a",), weights=(2.0,), centers=(0.0,), scales=(1.0,), intercept=0.0)
    df = spark.createDataFrame([(1, 1.0, 3.0), (1, 1.0, 3.0), (2, 0.0, -1.0)], "txn_id long, Class double, a double")
    scored = score_with_models(df, [model], keep=["Class"], distinct="txn_id")
    assert sorted((r["Class"], r["margin"]) for r in scored.collect()) == [(0.0, -2.0), (1.0, 6.0)]
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan and "first(a#" not in plan


def _brute_auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    total = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return total / (len(pos) * len(neg))


def test_exact_percentile_matches_numpy(spark):
    values = [3.0, 1.0, 1.0, 7.5, -2.0, 10.0, 4.0, 4.0, 4.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = ordering.exact_percentiles(df, "x", [0.25, 0.5, 0.95])
    for p, v in got.items():
        assert v == pytest.approx(float(np.percentile(values, p * 100)))


def test_percentiles_of_many_values_and_of_one_hot_value(spark):
    rng = np.random.default_rng(3)
    spread = rng.normal(size=60_000)
    for values in (spread, np.where(spread > -1, 2.5, spread), np.where(spread > 1.6, np.inf, -np.inf)):
        df = spark.createDataFrame(pd.DataFrame({"x": values}))
        got = ordering.exact_percentiles(df, "x", [0.0, 0.31, 0.9, 1.0])
        ordered = np.sort(values)
        for p, v in got.items():
            position = p * (len(values) - 1)
            low, high = ordered[math.floor(position)], ordered[math.ceil(position)]
            assert v == (low if low == high else pytest.approx(low + (high - low) * (position % 1), abs=1e-12))


def test_scalers_on_small_columns(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, c double")
    std = fit_std_scaler(df, ["a", "c"])
    z = fit_zscore_scaler(df, ["a", "c"])
    got_std = [r["scaled"] for r in std.transform(df, keep=["a"]).orderBy("a").collect()]
    got_z = [r["scaled"] for r in z.transform(df, keep=["a"]).orderBy("a").collect()]
    assert [v[0] for v in got_std] == pytest.approx([1.0, 2.0, 3.0])
    assert [v[1] for v in got_std] == [0.0, 0.0, 0.0]
    assert [v[0] for v in got_z] == pytest.approx([-1.2247449, 0.0, 1.2247449], abs=1e-6)
    assert [v[1] for v in got_z] == [0.0, 0.0, 0.0]
