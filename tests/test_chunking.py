import random
import textwrap

from safetrace.plans.passages import adaptive_windows, char_windows, wrapped_pieces, word_windows


def counts(spark, texts, fn):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    out = fn(df, "text").groupBy("i").count().collect()
    got = {r["i"]: r["count"] for r in out}
    return [got.get(i, 0) for i in range(len(texts))]


def test_word_windows(spark):
    texts = [" ".join(["w"] * n) for n in (0, 250, 251, 460, 461)]
    assert counts(spark, texts, word_windows) == [0, 1, 2, 2, 3]


def test_word_window_content(spark):
    df = spark.createDataFrame([(0, " ".join(f"w{i}" for i in range(461)))], "i int, text string")
    rows = sorted(word_windows(df, "text").collect(), key=lambda r: r["chunk_idx"])
    assert rows[1]["chunk_text"].split()[0] == "w210" and rows[2]["n_words"] == 41


def test_char_windows(spark):
    assert counts(spark, ["x" * n for n in (900, 901, 1560, 1561)], char_windows) == [1, 2, 2, 3]


def test_adaptive_windows(spark):
    assert counts(spark, ["x" * n for n in (1200, 1600, 1601, 2900, 2901)], adaptive_windows) == [1, 1, 2, 2, 3]


def test_wrap_matches_textwrap(spark):
    rng = random.Random(7)
    texts = []
    for _ in range(60):
        words = ["".join(rng.choice("abc-") for _ in range(rng.randint(1, 30))) for _ in range(rng.randint(1, 80))]
        texts.append(" ".join(words))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {}
    for r in wrapped_pieces(df, "text", 40).collect():
        got.setdefault(r["i"], []).append((r["chunk_idx"], r["chunk_text"]))
    for i, t in enumerate(texts):
        expect = textwrap.wrap(t, 40, break_long_words=False, break_on_hyphens=False)
        assert [c for _, c in sorted(got[i])] == expect
        assert " ".join(expect) == t
