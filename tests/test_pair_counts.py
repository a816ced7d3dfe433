"""Pair counting without forming pairs, checked against brute-force pair lists."""

import datetime as dt
import itertools

from safetrace.operators.band_join import YearBandJoin
from safetrace.plans.evidence import matched_recalls
from safetrace.plans.search import candidate_pairs, candidates, complaint_matches, hit_families

REC = "campaign_no string, make string, model string, year int, recall_date date"
INV = "action_no string, make string, model string"
CUR = "CMPLID string, MAKETXT string, MODELTXT string, YEARTXT int"
FAMILIES = "query_id string, make string, model string"


def _recalls(spark):
    # one hot make (most campaigns), a model name shared by two makes, a null year with a date
    rows = [(f"C{i:02d}", "BIG", f"M{i % 3}", 2010 + i % 4, None) for i in range(12)]
    rows += [("D01", "SMALL", "M1", 2011, None), ("D02", "SMALL", "Z", None, dt.date(2012, 5, 1)),
             ("D03", "OTHER", "Q", 2015, None)]
    return spark.createDataFrame(rows, REC), rows


def _brute_candidates(inv_rows, rec_rows):
    makes = {(a, m) for a, m, _ in inv_rows if m is not None}
    models = {(a, d) for a, _, d in inv_rows if d is not None}
    out = {}
    for a in sorted({r[0] for r in inv_rows}):
        for c, mk, md, _, _ in rec_rows:
            by_make, by_model = (a, mk) in makes, (a, md) in models
            if by_make or by_model:
                out[(a, c)] = "both" if by_make and by_model else ("make" if by_make else "model")
    return out


def test_candidates_count_and_prefix(spark):
    rec, rec_rows = _recalls(spark)
    inv_rows = [("A1", "BIG", "M1"), ("A1", "SMALL", None), ("A2", None, "M1"), ("A2", "OTHER", "Z"),
                ("A3", "NONE-SUCH", None), ("A4", "BIG", "Q"), ("A4", None, None)]
    inv = spark.createDataFrame(inv_rows, INV)
    truth = _brute_candidates(inv_rows, rec_rows)
    for limit in (1, 5, 13, 14, 100):
        got = candidates(inv, rec, limit).collect()
        assert {r["n_pairs"] for r in got} == {len(truth)}
        want = sorted(truth)[:limit]
        assert [(r["action_no"], r["campaign_no"]) for r in sorted(got, key=lambda r: (r[0], r[1]))] == want
        assert all(truth[(r["action_no"], r["campaign_no"])] == r["by"] for r in got)


def _brute_matches(families, rec_rows, com_rows, t):
    out = {}
    for (q, mk, md), (c, rmk, rmd, ry, rd), (cid, cmk, cmd, cy) in itertools.product(families, rec_rows, com_rows):
        ry = ry if ry is not None else (rd.year if rd else None)
        if (mk, md) == (rmk, rmd) == (cmk, cmd) and ry is not None and cy is not None and abs(cy - ry) <= t:
            out.setdefault(q, []).append((c, cid, mk, md, ry - cy))
    return sorted((q, *p, len(pairs)) for q, pairs in out.items() for p in pairs)


def _complaints(spark):
    """One family holds half of the rows."""
    rows = [(f"K{i:03d}", "BIG", f"M{i % 3 * (i % 2)}", 2009 + i % 7) for i in range(60)]
    rows += [("S1", "SMALL", "Z", 2012), ("S2", "SMALL", "Z", 2013), ("S3", "SMALL", "Z", None), ("S4", "SMALL", "M1", 2011)]
    return spark.createDataFrame(rows, CUR), rows


def test_all_complaint_matches_with_their_count(spark):
    (rec, rec_rows), (cur, com_rows) = _recalls(spark), _complaints(spark)
    families = [("q1", "BIG", "M1"), ("q1", "SMALL", "Z"), ("q2", "BIG", "M0"), ("q3", "OTHER", "Q")]
    df = spark.createDataFrame(families, FAMILIES)
    for t in (0, 1, 2):
        got = complaint_matches(df, rec, cur, t).select("query_id", "campaign_no", "cmplid", "make", "model", "gap", "n_pairs").collect()
        assert sorted(map(tuple, got)) == _brute_matches(families, rec_rows, com_rows, t)


def test_frequent_keys_are_dealt_to_several_tasks(spark):
    left = spark.createDataFrame([("a", 1, 2000), ("b", 2, 2000), ("b", 3, None)], "k string, x int, year int")
    right = spark.createDataFrame([("a", i, 2001) for i in range(500)] + [("b", i, 2000) for i in range(500, 520)], "k string, y int, year int")
    join = YearBandJoin(left, right, ["k"], 1, "y", tasks=8)
    pairs = join.pairs()
    assert sorted((r.k, r.x, r.y) for r in pairs.collect()) == [("a", 1, i) for i in range(500)] + [("b", 2, i) for i in range(500, 520)]
    assert {r.k: r.n_pairs for r in join.counts(["k"]).collect()} == {"a": 500, "b": 20}


def test_families_are_those_of_the_hit_complaints(spark):
    cur = spark.createDataFrame([("1", "Acme", "X-1/b", 2000), ("2", "ACME", "x 1_B ", 2001), ("3", None, "Z", 2000), ("4", "Other", "Z", 2000)], CUR)
    hits = spark.createDataFrame([("q", "1"), ("q", "2"), ("q", "3"), ("q", "none"), ("p", "4")], "query_id string, CMPLID string")
    assert sorted(map(tuple, hit_families(hits, cur).collect())) == [("p", "OTHER", "Z"), ("q", "ACME", "X 1 B")]
    rec = spark.createDataFrame([("R1", "acme", "x 1 b", 2002, None), ("R2", "acme", "x 1 b", 2004, None), ("R3", "other", "z", None, dt.date(2001, 2, 3))], REC)
    # R1 matches both complaints within two years; complaint 4 is a hit of the other question only.
    assert sorted(map(tuple, matched_recalls(hits, rec, cur, 2).collect())) == [("p", "R3", "4"), ("q", "R1", "1"), ("q", "R1", "2")]


def test_candidates_are_formed_within_each_question(spark):
    inv = spark.createDataFrame([("p", "A1", "M", "X"), ("p", "A1", "N", "Y"), ("p", "A1", "M", "X"), ("q", "A1", "M", None), ("q", "A2", None, "Z")],
                                "query_id string, action_no string, make string, model string")
    rec = spark.createDataFrame([("p", "R1", "M", "Y"), ("p", "R2", "O", "Y"), ("p", "R3", "N", "Z"), ("q", "R1", "M", "Y"), ("q", "R4", None, "Z"), ("q", "R5", "O", "Y")],
                                "query_id string, campaign_no string, make string, model string")
    found = candidate_pairs(inv, rec, ["query_id"])
    assert sorted(map(tuple, found.collect())) == [("p", "A1", "R1", "both"), ("p", "A1", "R2", "model"), ("p", "A1", "R3", "make"),
                                                   ("q", "A1", "R1", "make"), ("q", "A2", "R4", "model")]
