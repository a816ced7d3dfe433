import hashlib
import random
from collections import Counter

import pytest

from safetrace.llm import repeated_text


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out.append(bytes(x for x, g in zip(d, gone) if not g))
    return out


@pytest.mark.parametrize("grouped", [0, 2000])
def test_matches_brute_force(spark, monkeypatch, grouped):
    """Shared passages, edited copies, periodic texts, nulls, short texts and repeated rows, with and without grouping."""
    monkeypatch.setattr(repeated_text, "GROUPED_RUNS", grouped)
    rng = random.Random(5)
    prose = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    passage = prose(260)
    texts = [prose(900), None, "", "short", "a" * 700, "ab" * 300, passage, passage]
    texts += [prose(rng.randrange(300)) + passage[rng.randrange(40):] + prose(rng.randrange(300)) for _ in range(12)]
    base = prose(1500)
    texts += [base[:k] + "X" + base[k + 1:] for k in (100, 350, 700, 705, 1400)]
    df = spark.createDataFrame([(k if k % 5 else None, t) for k, t in enumerate(texts)], "doc_id long, text string")
    got = Counter((r.doc_id, bytes(r.kept)) for r in repeated_text.remove_repeated(df).collect())
    want = Counter((k if k % 5 else None, x) for k, x in enumerate(brute(texts, 200)))
    assert got == want


def test_empty_table(spark):
    assert repeated_text.remove_repeated(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_document_query_hashes_what_is_left(spark, data_root):
    row = repeated_text.document_repeats(spark, f"{data_root}/sf0.001").filter("n_removed = n_bytes AND n_bytes > 0").first()
    assert row is None or row.kept_sha256 == hashlib.sha256(b"").hexdigest()
