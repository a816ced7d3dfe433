import datetime as dt

import numpy as np
import pytest

from safetrace.operators.quantiles import column_quantiles, exact_quantiles
from safetrace.plans.quality import audit_ranges

WANTED = {"least": 0.0, "q1": 0.25, "median": 0.5, "high": 0.937, "most": 1.0}


def test_groups_match_numpy(spark):
    rng = np.random.default_rng(5)
    groups = {"many": rng.normal(size=900).tolist(), "ties": [1.0] * 500 + [2.0, 3.0] * 3, "one": [7.5], None: [-1.0, 4.0], "none": []}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("none", None), ("ties", None)]
    got = {r.g: r for r in exact_quantiles(spark.createDataFrame(rows, "g string, x double"), "g", "x", WANTED).collect()}
    assert set(got) == {"many", "ties", "one", None}
    for g, r in got.items():
        assert [r[name] for name in WANTED] == pytest.approx(np.quantile(groups[g], list(WANTED.values())).tolist(), rel=1e-12)


def test_columns_without_values_are_null(spark):
    df = spark.createDataFrame([(1, None), (4, None), (None, None)], "`a b` int, c double")
    assert sorted(map(tuple, column_quantiles(df, ["a b", "c"], {"q": 0.5}).collect())) == [("a b", 2.5), ("c", None)]


def test_range_audit_by_hand(spark):
    day = dt.date
    df = spark.createDataFrame([(0, day(2001, 1, 1)), (5, day(2030, 1, 1)), (-2, None), (9, day(2025, 1, 1)), (None, None)], "n int, d date")
    got = {r["column"]: tuple(r)[1:] for r in audit_ranges(df, ["n"], ["d"], day(2025, 1, 1)).collect()}
    assert got == {"n": (-2.0, 9.0, 2.5, 2, None, None, None), "d": (None, None, None, None, day(2001, 1, 1), day(2030, 1, 1), 1)}
