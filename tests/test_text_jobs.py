"""Text statistics, exact duplicates and text vectors on small tables made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from safetrace.operators import profile
from safetrace.operators.embedding import HashingEncoder, embed_texts, embed_unique, unique_share
from safetrace.plans.passages import dedup_exact


def test_exact_duplicates_keep_the_least_id(spark):
    rows = [("3", "brake fails"), ("1", "brake fails"), ("2", "Brake fails"), ("4", "brake fails ")]
    got = dedup_exact(spark.createDataFrame(rows, "id string, text string").withColumn("metadata", F.create_map(F.lit("id"), "id"))).collect()
    assert {(r.id, r.text, r.metadata["id"], r.copies) for r in got} == {("1", "brake fails", "1", 2), ("2", "Brake fails", "2", 1), ("4", "brake fails ", "4", 1)}


def test_top_values_break_ties_by_value(spark):
    df = spark.createDataFrame([("b", 1), ("a", 1), ("a", 2), ("b", None), ("c", None), (None, None)], "make string, n int")
    got = [(r.column, r.value, r.n, r["rank"]) for r in profile.top_values(df, ["make", "n"], 2).orderBy("column", "rank").collect()]
    assert got == [("make", "a", 2, 1), ("make", "b", 2, 2), ("n", "1", 2, 1), ("n", "2", 1, 2)]


def test_text_statistics_leave_out_blank_texts(spark):
    df = spark.createDataFrame([("one two",), ("three",), (" ",), (None,)], "t string")
    r = profile.text_stats_row(df, F.col("t")).first()
    assert (r.completeness, r.mean_chars, r.median_chars, r.min_chars, r.max_chars) == (0.5, 6.0, 6.0, 5, 7)
    assert (r.mean_words, r.min_words, r.max_words) == (1.5, 1, 2)


def test_text_vectors_have_unit_length_and_heed_prefix_and_limit(spark):
    df = spark.createDataFrame([(0, "engine stalls on the road"), (1, "engine stalls"), (2, None)], "k int, t string")

    def vectors(*args):
        return [r.embedding for r in embed_texts(df, "t", HashingEncoder(64), *args).orderBy("k").collect()]
    plain, limited, prefixed = vectors(), vectors("", 2), vectors("query: ")
    assert plain[2] is None and np.linalg.norm(plain[0]) == pytest.approx(1, abs=1e-6)
    assert limited[0] == pytest.approx(plain[1]) and plain[0] != pytest.approx(plain[1])
    assert prefixed[1] != pytest.approx(plain[1])


def test_equal_texts_are_encoded_once(spark):
    encoded = spark.sparkContext.accumulator(0)

    class Counting(HashingEncoder):
        def encode(self, texts):
            encoded.add(len(texts))
            return super().encode(texts)
    df = spark.createDataFrame([(i, f"text {i % 3}") for i in range(12)], "k int, t string").repartition(4)
    got = embed_unique(df, "t", Counting(16)).collect()
    assert len(got) == 12 and encoded.value == 3 and len({tuple(r.embedding) for r in got}) == 3
    assert unique_share(df, "t").first().unique_share == 0.25
