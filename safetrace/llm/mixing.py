"""Mix sources to target weights by proportionate-fair scheduling.

Each source is cut into blocks of equal bytes. Block i of a source with weight
w may not run before slot floor(i / w) and must run by slot ceil((i + 1) / w);
the released block with the earliest deadline runs next. At every moment each
source is then less than one block away from its share.

The schedule repeats, so one period of it is worked out and every block's slot
follows by arithmetic. When a source runs out, the others share its weight.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safetrace.llm.tables import partitions, whole
from safetrace.sources.tables import read_table

PERIOD = 1024
BLOCK_BYTES = 1 << 20
BROADCAST_BLOCKS = 1_000_000
OTHER = "(other)"


@dataclass
class Phase:
    """Blocks ``first`` to ``last`` - 1 of a source run at base + (i // share) * PERIOD + slots[i % share], i counted from ``first``."""
    source: str
    first: int
    last: int
    base: int
    slots: list[int]


def shares(weights: dict[str, float], period: int = PERIOD) -> dict[str, int]:
    """Whole slots of a period for each source, one at least, by largest remainder."""
    total = sum(weights.values())
    exact = {s: w / total * (period - len(weights)) for s, w in weights.items()}
    out = {s: 1 + int(x) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s))[:period - sum(out.values())]:
        out[s] += 1
    return out


def one_period(share: dict[str, int], period: int = PERIOD) -> dict[str, list[int]]:
    """The slots of each source's blocks within a period: earliest deadline first among released blocks."""
    slots: dict[str, list[int]] = {s: [] for s in share}
    released: list[list[str]] = [[] for _ in range(period)]
    released[0] = [s for s, q in share.items() if q]
    ready: list[tuple[int, str]] = []
    for t in range(period):
        for s in released[t]:
            heapq.heappush(ready, (-(-(len(slots[s]) + 1) * period // share[s]), s))
        if ready:
            s = heapq.heappop(ready)[1]
            slots[s].append(t)
            if len(slots[s]) < share[s]:
                released[max(t + 1, len(slots[s]) * period // share[s])].append(s)
    return slots


def schedule(blocks: dict[str, int], weights: dict[str, float], period: int = PERIOD) -> list[Phase]:
    """Phases that place every block; there are at most as many per source as there are sources."""
    left = {s: n for s, n in blocks.items() if n > 0}
    done, base, out = dict.fromkeys(blocks, 0), 0, []
    while left:
        share = shares({s: weights[s] for s in left}, period)
        slots = one_period(share, period)
        periods = min(-(-n // share[s]) for s, n in left.items())
        for s, n in list(left.items()):
            run = min(n, periods * share[s])
            out.append(Phase(s, done[s], done[s] + run, base, slots[s]))
            done[s] += run
            left[s] -= run
            if not left[s]:
                del left[s]
        base += periods * period
    return out


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, source: str = "source", text: str = "text",
                key: str = "doc_id", block_bytes: int = BLOCK_BYTES, power: float = 0.5, period: int = PERIOD) -> DataFrame:
    """Add ``slot`` and ``source_byte``: read in the order of the two, documents follow the target weights.

    ``weights`` are positive and may leave sources out; those, and null, share the weight of
    ``(other)``, 1 unless given. Without weights each source weighs its bytes to the power of
    ``power``, and sources under 1/256 of the bytes are mixed as one. The period grows with the number of weights, so that each
    has slots of its own. A source may hold any part of
    the rows: it is cut in hashed ranges, and only the sizes of those are gathered. No row is
    dropped or repeated; a document counts its bytes plus one, so empty ones have a place too.
    """
    spark = docs.sparkSession
    n_ranges = partitions(spark)
    value = whole(F.col(text))
    sized = (docs.withColumn("mix_bytes", F.octet_length(value) + F.lit(1)).withColumn("mix_hash", F.xxhash64(key, value))
             .withColumn("mix_range", F.pmod("mix_hash", F.lit(n_ranges)).cast("int")))
    if weights is None:
        per_source = sized.groupBy(source).agg(F.sum("mix_bytes").alias("n"))
        total = per_source.agg(F.sum("n")).first()[0] or 0
        large = per_source.filter(F.col("n") * 256 >= total).filter(F.col(source).isNotNull()).collect()  # at most 256 rows
        weights = {r[0]: r.n ** power for r in large}
        weights[OTHER] = max(1, total - sum(r.n for r in large)) ** power
    weights = {OTHER: 1.0, **weights}
    period = max(period, 4 * len(weights))
    named = F.when(F.col(source).isin([s for s in weights if s != OTHER]), F.col(source)).otherwise(F.lit(OTHER))
    sized = sized.withColumn("mix_source", named)
    sizes = sized.groupBy("mix_source", "mix_range").agg(F.sum("mix_bytes").alias("n")).collect()
    before, run = [], {}
    for r in sorted(sizes, key=lambda r: (r.mix_source, r.mix_range)):
        before.append((r.mix_source, r.mix_range, run.get(r.mix_source, 0)))
        run[r.mix_source] = run.get(r.mix_source, 0) + r.n
    blocks = {s: -(-n // block_bytes) for s, n in run.items()}
    phases = schedule(blocks, weights, period)
    offsets = spark.createDataFrame(before, "mix_source string, mix_range int, mix_before long")
    held = spark.createDataFrame([(p.source, p.first, p.last, p.base, p.slots) for p in phases],
                                 "mix_source string, first long, last long, base long, slots array<int>")
    i, q = F.col("mix_block") - F.col("first"), F.size("slots")
    slots = (held.withColumn("mix_block", F.explode(F.sequence("first", F.col("last") - 1)))
             .select("mix_source", "mix_block", (F.col("base") + F.floor(i / q) * period + F.element_at("slots", (i % q + 1).cast("int"))).alias("slot")))
    if sum(blocks.values()) <= BROADCAST_BLOCKS:
        slots = F.broadcast(slots)
    if len(before) <= BROADCAST_BLOCKS:
        offsets = F.broadcast(offsets)
    reach = Window.partitionBy("mix_source", "mix_range").orderBy("mix_hash", key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (sized.withColumn("mix_reach", F.sum("mix_bytes").over(reach)).join(offsets, ["mix_source", "mix_range"])
              .withColumn("source_byte", F.col("mix_before") + F.col("mix_reach") - F.col("mix_bytes"))
              .withColumn("mix_block", F.floor(F.col("source_byte") / block_bytes)))
    return placed.join(slots, ["mix_source", "mix_block"]).select(*[F.col(f"`{c}`") for c in docs.columns], "slot", "source_byte")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document when its sources are mixed by the square root of their bytes."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "source", "text"])
    return mix_sources(docs).select("doc_id", "source", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "slot", "source_byte")
