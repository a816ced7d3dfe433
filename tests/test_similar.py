"""Counts, neighbours and first pairs of similar recalls against the full list of pairs."""

import random
from collections import Counter

from safetrace.plans.graphs import similar_pairs
from safetrace.plans.similar import SimilarRecalls


def test_index_agrees_with_all_pairs(spark):
    rng = random.Random(6)
    pick = lambda values: rng.choice([*values, None])
    # One vehicle holds a third of the campaigns.
    rows = [(f"C{i:03d}", *(("BIG", "X") if i % 3 == 0 else (pick("AB"), pick("XY"))), pick(range(2000, 2008)), pick("PQRSTU")) for i in range(120)]
    valid = spark.createDataFrame(rows, "campaign_no string, make string, model string, year int, component string")
    pairs = {(r.a, r.b): r.reason for r in similar_pairs(valid).collect()}
    index = SimilarRecalls(valid)
    assert {r.campaign_no: r.degree for r in index.degrees().collect()} == Counter(x for p in pairs for x in p)
    for chosen in ({"C000", "C003", "C007"}, {r[0] for r in rows if r[1] == "BIG"}, {"C999"}):
        asked = spark.createDataFrame([(c,) for c in sorted(chosen)], "campaign_no string")
        touching = {p: reason for p, reason in pairs.items() if chosen & set(p)}
        assert {(r.a, r.b): r.reason for r in index.pairs_of(asked).collect()} == touching
        got = index.first_pairs_touching(asked, 10).collect()
        assert [(r.a, r.b) for r in got] == sorted(touching)[:10] and {r.n_edges for r in got} <= {len(touching)}
