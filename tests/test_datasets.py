import datetime as dt

from pyspark.sql import functions as F

from safetrace.plans.complaints import complaint_current, current_table, current_versions, type_complaints
from safetrace.plans.recalls import prepare_recalls
from safetrace.plans.schemas import COMPLAINT_FIELDS, RECALL_FIELDS


def recall_rows(spark, rows):
    full = []
    for r in rows:
        d = {f: "" for f in RECALL_FIELDS}
        d.update(r)
        full.append(tuple(d[f] for f in RECALL_FIELDS))
    return spark.createDataFrame(full, ", ".join(f"{f} string" for f in RECALL_FIELDS))


def test_undated_row_wins(spark):
    base = {"CAMPNO": "20V1", "MAKETXT": "m", "MODELTXT": "x", "COMPNAME": "AIR BAGS"}
    raw = recall_rows(spark, [dict(base, RECORD_ID="1", RCDATE="20200101", DESC_DEFECT="a"),
                              dict(base, RECORD_ID="2", RCDATE="20210101", DESC_DEFECT="b"),
                              dict(base, RECORD_ID="3", RCDATE="", DESC_DEFECT="c"),
                              {"RECORD_ID": "4", "CAMPNO": "20V2", "MAKETXT": "", "MODELTXT": "y", "COMPNAME": "SEATS"}])
    valid, rejected = prepare_recalls(raw)
    v = valid.collect()
    assert len(v) == 1 and v[0]["subject"] == "C" and v[0]["recall_date"] is None and v[0]["make"] == "M"
    assert [r["missing"] for r in rejected.collect()] == [["make"]]


def complaint_rows(spark, rows):
    out = []
    for r in rows:
        d = {f: "" for f in COMPLAINT_FIELDS}
        d.update(r)
        out.append(tuple(d[f] for f in COMPLAINT_FIELDS) + (r.get("source_file", "f"), r["ingested_at"]))
    schema = ", ".join(f"{f} string" for f in COMPLAINT_FIELDS) + ", source_file string, ingested_at timestamp"
    return spark.createDataFrame(out, schema)


def test_current_version_and_replay(spark, scratch):
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    old = type_complaints(complaint_rows(spark, [{"CMPLID": "1", "MILES": "10", "CDESCR": "old", "ingested_at": t1}]))
    new = type_complaints(complaint_rows(spark, [{"CMPLID": " 1 ", "MILES": "20", "CDESCR": "new", "ingested_at": t2},
                                                 {"CMPLID": "2", "MILES": "5d", "CDESCR": "x<br>y", "ingested_at": t1}]))
    table = current_table(spark, scratch)
    assert table.read() is None and table.merge(old, {"first"}) and table.merge(new, {"second"})
    rows = {r["CMPLID"]: r for r in table.read().collect()}
    assert rows["1"]["MILES"] == 20.0 and rows["1"]["CDESCR"] == "new" and rows["2"]["MILES"] is None
    assert rows["2"]["CDESCR"] == "x y" and rows["2"]["cdescr_len"] == 3
    for replayed in (new, old):
        table.merge(replayed)
        assert {r["CMPLID"]: r for r in table.read().collect()} == rows
    assert current_table(spark, scratch).deliveries() == {"first", "second"}


def test_a_delivery_rewrites_only_its_buckets_and_other_applications_see_it(spark, scratch):
    made = lambda ids, day: complaint_rows(spark, [{"CMPLID": str(i), "CDESCR": f"on day {day}", "ingested_at": dt.datetime(2020, 1, day)} for i in ids])
    raw, root = f"{scratch}/complaint_records.parquet", f"{scratch}/current"
    made(range(200), 1).write.parquet(raw)
    first = complaint_current(spark, scratch, root)
    assert first.count() == 200 and complaint_current(spark, scratch, root).inputFiles() == first.inputFiles()
    made([5, 300], 2).write.mode("append").parquet(raw)
    second = complaint_current(spark, scratch, root)
    assert len(set(first.inputFiles()) - set(second.inputFiles())) in (1, 2)
    want = current_versions(type_complaints(spark.read.parquet(raw)))
    assert second.columns == want.columns and second.exceptAll(want).isEmpty() and want.exceptAll(second).isEmpty()
    # Where delivered files are replaced, rows of the old ones must go.
    made([7], 3).write.mode("overwrite").parquet(raw)
    assert [(r.CMPLID, r.CDESCR) for r in complaint_current(spark, scratch, root).collect()] == [("7", "on day 3")]
