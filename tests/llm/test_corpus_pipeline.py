"""Stages of the corpus pipeline on small made-up documents."""

import random

import corpus_pipeline
from safetrace.llm.packing import packed_documents


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 9))) for _ in range(n))


def test_sequences_follow_the_stored_order(spark):
    rows = [(k * 7919 % 101, prose(k, 60)) for k in range(40)]
    got = packed_documents(spark.createDataFrame(rows, "doc_id long, text string"), 64).orderBy("sequence_id", "offset").collect()
    assert [r.doc_id for r in got if r.piece == 0 and r.length == 64] == [k for k, _ in rows]


def test_one_document_of_each_group_stays(spark):
    a, b, c, d, e = (prose(k, 40) for k in range(5))
    rows = [(None, a), (None, b), (None, b), (3, c), (3, d), (5, e), (4, e), (None, e), (4, e)]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(str, kept)) == sorted(f"Row(doc_id={k}, text={t!r})" for k, t in [(None, a), (None, b), (3, c), (3, d), (4, e)])


def test_failing_lines_leave_the_text(spark):
    first, last = "The river rose by two metres overnight and flooded the lower fields.", "Nobody was hurt."
    rows = [(1, f"{first}\nAll rights reserved.\n{last}", 0), (2, "Home | News | About", 19), (3, None, None)]
    kept = corpus_pipeline.quality_rules(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), "").collect()
    assert [tuple(r) for r in kept] == [(1, f"{first}\n{last}", len(first) + 1 + len(last))]
