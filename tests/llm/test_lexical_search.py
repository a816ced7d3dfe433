"""Ranked search against scores worked out document by document."""

import math
import random
import re
from collections import Counter

from safetrace.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall("".join(c.lower() if c.isascii() else c for c in text or "")))


def ranked(docs, items, k):
    counted = [(i, terms(t)) for i, t in docs]
    n_docs, n_all = sum(c.total() > 0 for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item_id, text in items:
        found = []
        for doc_id, c in counted:
            m = 100 - 25 + 25 * c.total() * n_docs // n_all
            score = sum(q * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t, q in terms(text).items() if c[t])
            found.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, r + 1, None if no_id else i, -s) for r, (s, no_id, i) in enumerate(sorted(found)[:k]) if s < 0]
    return sorted(map(str, out))


def rows(n, rng):
    word = lambda: rng.choice(["a", "B", "b", "É", "é", "x1", "ß", "日本", "rare" + str(rng.randrange(40))])
    return ["".join(word() + rng.choice(" ,\t-_\n") for _ in range(rng.randrange(30))) for _ in range(n)]


def test_results_equal_scores_worked_out_one_by_one(spark):
    rng = random.Random(7)
    texts = [None, "", " .. ", "a " * 4000, *rows(150, rng)]
    docs = [(k, t) for k, t in enumerate(texts)] + [(3, texts[3]), (3, texts[3]), (None, texts[9]), (None, texts[9])]
    items = [(1, None), (2, "..."), (3, "a b é"), (3, "a b é"), (None, "rare1 rare2 RARE2"), *enumerate(rows(12, rng), 10)]
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(*i, 0) for i in items], "item_id int, text string, term int")
    want = ranked(docs, items, 5)
    for block in (1 << 20, 20):
        assert sorted(str(tuple(r)) for r in lexical_search.search(df, asked, 5, block).collect()) == want


def test_nothing_to_search_or_to_ask(spark):
    some, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    as_items = lambda df: df.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.search(some, as_items(none)).count() == lexical_search.search(none, as_items(some)).count() == 0


def test_long_texts_are_read_in_slices(monkeypatch):
    monkeypatch.setattr(lexical_search, "SLICE_BYTES", 10)
    text = ("Word-one " * 30 + "z" * 50).encode()
    parts = list(lexical_search.terms_of(text))
    assert len(parts) > 5 and sum(parts, []) == [b"word", b"one"] * 30 + [b"z" * 50]
