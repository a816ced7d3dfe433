import math

import numpy as np
import pandas as pd
import pytest

from safetrace.operators import profile as P


def test_iqr_fences(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 100.0, None]], "x double")
    r = P.iqr_outliers(df, ["x"]).first()
    assert (r["q1"], r["q3"], r["lower"], r["upper"]) == (2.0, 4.0, -1.0, 7.0)
    assert r["n_outliers"] == 1 and r["pct"] == pytest.approx(100 / 6)


def test_constant_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, float(i)) for i in range(5)], "a double, b double")
    r = P.pearson_pairs(df, ["a", "b"]).first()
    assert r["r"] is None and r["n"] == 5


def test_shape_matches_pandas(spark):
    rng = np.random.default_rng(3)
    vals = rng.exponential(size=200)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    r = P.distribution_shape(df, ["x"]).first()
    s = pd.Series(vals)
    assert r["skewness"] == pytest.approx(s.skew(), rel=1e-9)
    assert r["kurtosis"] == pytest.approx(s.kurt(), rel=1e-9)


def test_histogram_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 10, 10]] + [(None,)], "x double")
    rows = P.histogram(df, ["x"], bins=5).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 1, 0, 0, 2]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    crow = P.histogram(const, ["x"], bins=2).orderBy("bin").collect()
    assert crow[0]["lower"] == 2.5 and sum(r["count"] for r in crow) == 2


def test_cardinality_mode_ties(spark):
    df = spark.createDataFrame([(2, "b"), (1, "a"), (2, "a"), (1, "b"), (None, None)], "n int, s string")
    rows = {r["column"]: r for r in P.cardinality_profile(df).collect()}
    assert rows["n"]["mode"] == "1" and rows["s"]["mode"] == "a" and rows["n"]["n_distinct"] == 2
    assert rows["n"]["ratio"] == pytest.approx(0.4) and rows["n"]["level"] == "medium"


def test_missing_profile(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "a int, b string")
    rows = {r["column"]: r for r in P.missing_profile(df).collect()}
    assert rows["b"]["n_null"] == 1 and rows["b"]["pct_null"] == 50.0
    assert rows["a"]["complete_rows"] == 1 and rows["a"]["full_columns"] == 1 and rows["a"]["empty_columns"] == 0


def test_box_stats(spark):
    df = spark.createDataFrame([(None, float(v)) for v in [1, 2, 3, 4, 100]], "g string, v double")
    r = P.box_stats(df, "v", "g").first()
    assert (r["q1"], r["median"], r["q3"], r["lower_whisker"], r["upper_whisker"]) == (2.0, 3.0, 4.0, 1.0, 4.0)
    assert not math.isnan(r["n"])


def test_category_code_modes(spark):
    from safetrace.plans.quality import category_codes
    rows = [(f"v{i % 150:03d}", "b" if i % 3 else None) for i in range(600)]
    df = spark.createDataFrame(rows, "wide string, narrow string")
    codes = {(r["column"], r["value"]): (r["code"], r["mode"]) for r in category_codes(df, ["wide", "narrow"]).collect()}
    assert codes[("narrow", "b")] == (0, "sorted") and codes[("narrow", "nan")] == (1, "sorted")
    assert codes[("wide", "v000")] == (0, "top20") and codes[("wide", "v019")] == (19, "top20")
    assert codes[("wide", "v020")] == (-1, "top20")


def test_histogram_values_on_an_edge_go_to_the_bin_they_open(spark):
    from safetrace.operators import profile
    df = spark.createDataFrame([(float(v),) for v in range(35)], "v double")
    for r in profile.histogram(df, ["v"]).collect():
        inside = sum(r["lower"] <= v < r["upper"] or (r["bin"] == 49 and v == 34) for v in range(35))
        assert r["count"] == inside


def test_profiles_of_an_empty_table(spark):
    from safetrace.operators import profile
    empty = spark.createDataFrame([], "a string, b double")
    assert [r["pct_null"] for r in profile.missing_profile(empty).collect()] == [None, None]


def test_codes_of_nan_text_beside_nulls(spark):
    from safetrace.plans.quality import category_codes
    df = spark.createDataFrame([("nan",), (None,), ("x",)], "c string")
    assert [(r["value"], r["code"]) for r in category_codes(df, ["c"]).orderBy("code").collect()] == [("nan", 0), ("x", 1)]
