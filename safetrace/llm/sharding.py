"""Balanced shards by way of a fixed number of virtual slots.

Records are hashed into thousands of slots. A small table maps slots to shards;
balancing and growing edit that table alone, and each edit is a new version of
it, so a reader can always say where a record was and where it went.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safetrace.llm.tables import documents, whole
from safetrace.session import new_work_dir
from safetrace.sources.versioned import read_latest, write_next

SLOTS = 16384


def slot_of(*key: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record. Null keys hash like any other value."""
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, size: str, slot: str = "virtual_slot") -> DataFrame:
    """Rows and bytes of each slot that holds a record: at most one row per slot."""
    return records.groupBy(slot).agg(F.count(F.lit(1)).alias("n_rows"), F.sum(size).alias("n_bytes"))


def spread(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Slot to shard, each slot going to the shard with the fewest bytes so far, the largest slots first."""
    heap = [(0, k) for k in range(shards)]
    out = {}
    for slot, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        held, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (held + size, shard))
    return out


def rebalance(sizes: list[tuple[int, int]], old: dict[int, int], shards: int) -> dict[int, int]:
    """Edit a map so that ``shards`` shards are near equal, moving slots only out of shards above the mean.

    Slots that the old map lacks, and those of shards that no longer exist, are placed as well.
    """
    size = dict(sizes)
    mean = sum(size.values()) / shards
    held = dict.fromkeys(range(shards), 0)
    out, loose = {}, []
    for slot in sorted(size, key=lambda s: (-size[s], s)):
        shard = old.get(slot)
        if shard in held and held[shard] + size[slot] <= mean:
            out[slot] = shard
            held[shard] += size[slot]
        else:
            loose.append(slot)
    heap = [(b, k) for k, b in held.items()]
    heapq.heapify(heap)
    for slot in loose:
        b, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (b + size[slot], shard))
    return out


def save_map(spark: SparkSession, root: str, mapping: dict[int, int]) -> int:
    """Store the map as the next version under ``root``; earlier versions stay readable."""
    return write_next(spark.createDataFrame(sorted(mapping.items()), "virtual_slot int, shard int").coalesce(1), root)


def load_map(spark: SparkSession, root: str) -> dict[int, int]:
    """The newest stored map, empty if there is none. It has one row per slot at most."""
    df = read_latest(spark, root)
    return {} if df is None else {r.virtual_slot: r.shard for r in df.collect()}


def shard_records(records: DataFrame, key: list[str], size: str, shards: int, root: str, slots: int = SLOTS) -> DataFrame:
    """Add ``shard`` and a gapless ``slot`` (the place within the shard) to each record.

    The slot map under ``root`` is read, edited for the present sizes and stored
    as a new version. Records with equal keys share a virtual slot, so ``key``
    should tell rows apart; a place is found within a virtual slot, never within
    a whole shard. An empty table gives an empty result and no new version.
    """
    spark = records.sparkSession
    held = records.withColumn("virtual_slot", slot_of(*[F.col(c) for c in key], slots=slots))
    rows = slot_sizes(held, size).collect()  # at most `slots` rows
    sizes = [(r.virtual_slot, r.n_bytes or 0) for r in rows]
    old = load_map(spark, root)
    mapping = rebalance(sizes, old, shards) if old else spread(sizes, shards)
    if mapping:
        save_map(spark, root, mapping)
    first, run = {}, dict.fromkeys(range(shards), 0)
    for r in sorted(rows, key=lambda r: r.virtual_slot):
        first[r.virtual_slot] = run[mapping[r.virtual_slot]]
        run[mapping[r.virtual_slot]] += r.n_rows
    table = spark.createDataFrame([(s, mapping[s], first[s]) for s in first], "virtual_slot int, shard int, first long")
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*key)) - 1
    return (held.withColumn("place", place).join(F.broadcast(table), "virtual_slot")
            .withColumn("slot", F.col("first") + F.col("place")).drop("first", "place"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24, root: str | None = None) -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal bytes.

    A document counts as the UTF-8 bytes of its text plus 8 for its id. Null
    texts count 8, null ids are spread by their text, and repeated rows each
    get a place of their own.
    """
    text = F.col("text")
    docs = documents(spark, tables_dir).select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.encode(whole(text), "UTF-8")).alias("text_crc32"))
    out = shard_records(docs, ["doc_id", "text_crc32", "size"], "size", shards, root or new_work_dir(spark, "shard_map"))
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
