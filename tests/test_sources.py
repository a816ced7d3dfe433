import os

import pytest
from pyspark.sql import functions as F

from safetrace.operators.embedding import HashingEncoder
from safetrace.plans.passages import embed_incremental, stored_passages
from safetrace.sources.collection import upsert_collection
from safetrace.sources.corpus import corpus_records, read_corpus, write_corpus
from safetrace.sources.flat_archives import parse_members, records

LINES = "line_id long, archive string, member string, line_no long, line string"


def test_flat_lines_modes_padding_and_rejects(spark):
    inv_short = "\t".join(["PE1", "M", "X"])
    inv_long = "\t".join(["PE2"] + ["v"] * 11)
    inv_quoted = "\t".join(['"PE3"', "M", '"X"'] + [""] * 8) + "\r"
    # made-up recall line with a stray inner quote, which makes its member literal
    rcl_bad = "\t".join(["1", 'C"1', "M"] + [""] * 21 + ["extra"])
    rows = [(1, "a.zip", "inv.txt", 1, inv_short), (2, "a.zip", "inv.txt", 2, inv_long),
            (3, "a.zip", "inv.txt", 3, ""), (4, "a.zip", "INV2.CSV", 1, inv_quoted),
            (5, "b.zip", "rcl.tsv", 1, rcl_bad), (6, "b.zip", "rcl.csv", 1, "ignored"),
            (7, "b.zip", "readme.pdf", 1, "junk")]
    parsed, rejected, modes = parse_members(spark.createDataFrame(rows, LINES))
    got = {(r["member"], r["line_no"]): r for r in parsed.collect()}
    assert set(got) == {("inv.txt", 1), ("INV2.CSV", 1), ("rcl.tsv", 1)}
    assert got[("inv.txt", 1)]["fields"][:4] == ["PE1", "M", "X", None] and len(got[("inv.txt", 1)]["fields"]) == 11
    assert got[("INV2.CSV", 1)]["quoted"] and got[("INV2.CSV", 1)]["fields"][:3] == ["PE3", "M", "X"]
    assert not got[("rcl.tsv", 1)]["quoted"] and len(got[("rcl.tsv", 1)]["fields"]) == 25
    assert [(r["member"], r["line_no"]) for r in rejected.collect()] == [("inv.txt", 2)]
    rec = records(parsed, "recall").first()
    assert rec["CAMPNO"] == 'C"1' and rec["extra_fields"] == ["extra"]


def test_collection_upsert_is_idempotent(spark, scratch):
    pts = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, None), (4, [1.0, 1.0, 1.0])],
                                "id long, vector array<float>")
    root = os.path.join(scratch, "coll")
    first, rep = upsert_collection(spark, root, pts, dim=2)
    assert rep.points == 2 and rep.rejected_dimension == 2
    second, rep2 = upsert_collection(spark, root, pts, dim=2)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect())) and rep2.version == 2
    upd = spark.createDataFrame([(2, [0.5, 0.5]), (5, [0.1, 0.2])], "id long, vector array<float>")
    third, _ = upsert_collection(spark, root, upd)
    assert {r["id"]: r["vector"] for r in third.collect()}[2] == [0.5, 0.5] and third.count() == 3
    with pytest.raises(ValueError):
        upsert_collection(spark, root, upd, dim=3)
    fresh, _ = upsert_collection(spark, root, pts.filter(F.col("id") == 4), mode="replace", dim=3)
    assert fresh.count() == 1


def test_incremental_store_resumes_by_id(spark, scratch):
    chunks = spark.createDataFrame([(f"d{i}::ch0", f"d{i}", 0, f"text number {i}") for i in range(30)],
                                   "chunk_id string, id string, chunk_idx int, text string")
    root = os.path.join(scratch, "store")
    enc = HashingEncoder(16)
    assert embed_incremental(spark, chunks.limit(10), root, enc) == 10
    assert embed_incremental(spark, chunks, root, enc, parts_per_commit=2) == 20
    assert embed_incremental(spark, chunks, root, enc) == 0
    store = stored_passages(spark, root, shard_rows=8)
    assert store.count() == 30 and store.select("chunk_id").distinct().count() == 30
    pos = {r["id"]: (r["position"], r["shard_idx"], r["row_in_shard"]) for r in store.collect()}
    assert pos["d0"] == (0, 0, 0) and pos["d9"] == (29, 3, 5)


def test_a_stopped_run_keeps_its_commits_and_resumes(spark, scratch):
    class Failing(HashingEncoder):
        def encode(self, texts):
            if any("last" in t for t in texts):
                raise RuntimeError("stopped")
            return super().encode(texts)
    # The last of the parts, in order of their names, holds a text that stops the run.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = spark.range(60).selectExpr("concat('c', id) chunk_id", "concat('d', id) id", "0 chunk_idx", "'text' text")
    chunks = ids.withColumn("text", F.when(F.pmod(F.hash("chunk_id"), F.lit(n)) == n - 1, "last").otherwise("text"))
    root = os.path.join(scratch, "store")
    with pytest.raises(Exception, match="stopped"):
        embed_incremental(spark, chunks, root, Failing(16), parts_per_commit=1)
    kept = chunks.filter("text = 'text'").count()
    assert stored_passages(spark, root).count() == kept and 0 < kept < 60
    assert embed_incremental(spark, chunks, root, HashingEncoder(16)) == 60 - kept
    assert stored_passages(spark, root).select("chunk_id").distinct().count() == 60


def test_incremental_store_reads_its_chunks_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            read.add(b.num_rows)
            yield b
    chunks = spark.range(40).selectExpr("concat('c', id) chunk_id", "concat('d', id) id", "0 chunk_idx", "concat('text ', id) text")
    chunks = chunks.mapInArrow(counted, chunks.schema)
    assert embed_incremental(spark, chunks, os.path.join(scratch, "store"), HashingEncoder(16), parts_per_commit=1) == 40
    assert read.value == 40


def test_recall_records_keep_every_extra_field(spark):
    fields = [f"f{i}" for i in range(31)]
    rows = spark.createDataFrame([("recall", "RCL.txt", fields), ("recall", "RCL.txt", fields[:24])], "dataset string, member string, fields array<string>")
    assert [r.extra_fields for r in records(rows, "recall").collect()] == [fields[24:], []]


def test_corpus_round_trip(spark, scratch):
    docs = spark.createDataFrame([("a", "text one", 2020, None), ("b", "  ", 2021, "x"), ("c", "three", None, "y")],
                                 "id string, text string, year int, comp string")
    corpus = corpus_records(docs, "id", "text", ["year", "comp"])
    write_corpus(corpus, scratch)
    back = read_corpus(spark, jsonl_path=f"{scratch}/jsonl")
    got = {r["id"]: dict(r["metadata"]) for r in back.collect()}
    assert got == {"a": {"year": "2020", "comp": None}, "c": {"year": None, "comp": "y"}}
    text = "".join(open(os.path.join(f"{scratch}/jsonl", f)).read()
                   for f in os.listdir(f"{scratch}/jsonl") if f.endswith(".json"))
    assert '"comp":null' in text


def test_vector_shard_import_skips_bad_shards(spark, scratch):
    import numpy as np
    import pyarrow as pa
    import pyarrow.parquet as pq

    from safetrace.sources.vector_shards import import_shards

    def shard(number, rows, matrix=None, kind="f32"):
        if rows is not None:
            ids = pa.table({"doc_id": [f"d{number}_{i}" for i in range(rows)], "shard_idx": [99] * rows})
            pq.write_table(ids, f"{scratch}/emb_meta_{number:04d}.parquet", row_group_size=7)
        if matrix is not None:
            with open(f"{scratch}/emb_{number:04d}.{kind}", "wb") as f:
                f.write(matrix.tobytes())
    shard(0, 30, np.arange(120, dtype="<f4"))
    shard(1, 2, np.zeros(5, "<f4"))  # made up: five values can't be two rows of equal length
    shard(2, 4, np.arange(16, dtype="<f2") / 2, "f16")
    shard(3, 3, np.zeros(0, "<f4"))
    shard(4, 3)
    shard(5, None, np.zeros(4, "<f4"))
    shard(6, 2, np.zeros(6, "<f4"))
    table, report = import_shards(spark, scratch, dim=4, part_bytes=100)
    rows = sorted(table.collect(), key=lambda r: (r.shard_idx, r.row_in_shard))
    assert [(r.doc_id, r.embedding[0]) for r in rows] == [(f"d0_{i}", 4.0 * i) for i in range(30)] + [(f"d2_{i}", 2.0 * i) for i in range(4)]
    assert table.rdd.getNumPartitions() > 7
    assert {r.shard_idx: (r.dim, r.status) for r in report.collect()} == {
        0: (4, "ok"), 1: (None, "size mismatch"), 2: (4, "ok"), 3: (None, "empty"), 4: (None, "no matrix"), 5: (None, "no metadata"), 6: (3, "other dimension")}


def test_zip_members_feed_the_parser(spark, scratch):
    import zipfile

    from safetrace.sources.zip_lines import read_zip_lines
    inv = "\t".join(["PE9", "ACME", "X1", "2020", "AIR BAGS"] + [""] * 6)
    with zipfile.ZipFile(f"{scratch}/inv.zip", "w") as zf:
        zf.writestr("INV_NEW.TXT", inv + "\r\n" + inv.replace("PE9", "PE10") + "\n")
        zf.writestr("notes.pdf", "binary junk")  # made-up member that the parser must ignore
        zf.writestr("empty.txt", "")
        zf.mkdir("folder")
    with zipfile.ZipFile(f"{scratch}/more.ZIP", "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("folder/long.dat", "é\n\n".encode("latin-1") * 3_000_000)
    lines = read_zip_lines(spark, scratch)
    assert lines.rdd.getNumPartitions() == 4
    long = lines.filter("archive = 'more.ZIP'").selectExpr("count(*)", "max(line_no)", "count(distinct line_no)", "count_if(line = 'é')").first()
    assert tuple(long) == (6_000_000, 6_000_000, 6_000_000, 3_000_000)
    lines = read_zip_lines(spark, f"{scratch}/inv.zip")
    assert [(r.member, r.line_no) for r in lines.collect()] == [("INV_NEW.TXT", 1), ("INV_NEW.TXT", 2), ("notes.pdf", 1)]
    parsed, _, modes = parse_members(lines)
    assert sorted(r["fields"][0] for r in parsed.collect()) == ["PE10", "PE9"]
    assert [r["member"] for r in modes.collect()] == ["INV_NEW.TXT"]


def test_conform_columns(spark):
    from safetrace.plans.schemas import conform_columns
    df = spark.createDataFrame([(1, 2, 3, 4)], "` year ` int, make int, MODEL_TXT int, extra int")
    out = conform_columns(df, aliases={"MODEL_TXT": "MODEL", "EXTRA": "MAKE", "MAKETXT": "MAKE"},
                          order=["MAKE", "MODEL", "YEAR"])
    assert out.columns == ["MAKE", "MODEL", "YEAR", "EXTRA"]
    squashed = conform_columns(df, squash=True)
    assert squashed.columns == ["YEAR", "MAKE", "MODELTXT", "EXTRA"]


def test_csv_files_come_back_unchanged(spark, scratch):
    import datetime as dt

    from safetrace.sources.tables import read_header_csv, write_header_csv
    texts = ['a, "b"', "back\\slash\\", ' "', "é 天", " outer ", "", None, "NULL", "two\nlines"]
    rows = spark.createDataFrame([(i, t, dt.date(2020, 1, 2 + i)) for i, t in enumerate(texts)], "n int, text string, day date")
    write_header_csv(rows, f"{scratch}/csv")
    got = {r.n: (r.text, r.day) for r in read_header_csv(spark, f"{scratch}/csv", line_breaks=True).collect()}
    assert got == {str(i): (t or "", f"2020-01-{2 + i:02d}") for i, t in enumerate(texts)}
    assert read_header_csv(spark, f"{scratch}/csv", null_tokens=["NULL"], line_breaks=True).filter("text IS NULL").count() == 1
    assert dict(read_header_csv(spark, f"{scratch}/csv", infer=True, line_breaks=True).dtypes) == {"n": "int", "text": "string", "day": "date"}


def test_graph_files_hold_every_valid_row(spark, sf001):
    from safetrace.plans.graph_files import graph_load_files
    from safetrace.plans.investigations import valid_investigations
    from safetrace.plans.recalls import valid_recalls
    got = graph_load_files(spark, sf001).collect()
    recalls = {r.campaign_no: r for r in valid_recalls(spark, sf001).collect()}
    read = {r.id: r.fields for r in got if r.dataset == "recalls"}
    assert len(got) == len(recalls) + valid_investigations(spark, sf001).count() and read.keys() == recalls.keys()
    assert all({c: "" if v is None else str(v) for c, v in recalls[i].asDict().items()} == f for i, f in read.items())
