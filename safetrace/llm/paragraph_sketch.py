"""Document fingerprints as invertible Bloom lookup sketches of paragraphs.

Every distinct paragraph digest goes into three of 24 cells; a cell holds how
many it got, the XOR of them and the XOR of their checks. Subtracting the
sketches of two versions cancels what they share. A cell left with one digest
reveals it; taking that digest out of its other cells reveals more, until all
differing digests are known. Where that gets stuck, the comparison is retried
on a larger sketch: the digests are dealt to several tables of 24 cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safetrace.llm.tables import cut_lineage, whole

ROW = 8  # cells for each of the three hashes
CELLS = 3 * ROW
MOST_TABLES = 16
PER_TABLE = 10
LONG_CHARS, WORDS_PER_CUT = 200, 16
_CLOSING = "\"'”’»)\\]」』）"
SPACED_END = rf"([.!?#$%&*…؟۔।॥։።][{_CLOSING}]{{0,2}})\s+"  # marks that a space follows
OPEN_END = rf"([。！？｡][{_CLOSING}]{{0,2}})"  # and those that need none


def paragraph_digests(text: Column | str) -> Column:
    """The distinct 64-bit digests of a text's paragraphs; none for a null or empty text.

    Lines are also cut after sentences and table cells, and what is still long is cut after words
    that a hash picks. A text of one line so has several parts, and an edit moves no boundary but its own.
    """
    def cut(part: Column) -> Column:
        words = F.transform(F.split(part, " "), lambda w: F.when(F.pmod(F.xxhash64(w), F.lit(WORDS_PER_CUT)) == 0, F.concat(w, F.lit("\n"))).otherwise(w))
        return F.when(F.length(part) > LONG_CHARS, F.split(F.array_join(words, " "), "\n ?")).otherwise(F.array(part))
    lines = F.regexp_replace(F.regexp_replace(F.replace(whole(text), F.lit(" | "), F.lit("\n")), SPACED_END, "$1\n"), OPEN_END, "$1\n")
    parts = F.filter(F.flatten(F.transform(F.split(lines, "\n"), cut)), lambda p: p != "")
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def _cell(digest: Column, row: int, level: int) -> Column:
    """The cell of a digest in one third of the table; each level takes other bits of the digest."""
    return F.shiftrightunsigned(digest, 9 * (level % 6) + 3 * row).bitwiseAND(F.lit(ROW - 1).cast("long"))


def _xor(values: Column, first: Column) -> Column:
    return F.aggregate(values, first, lambda a, x: a.bitwiseXOR(x))


def sketch(digests: Column, level: int = 0) -> Column:
    """The 24 cells (n, digest, check) of an array of distinct digests."""
    def cells(row: int) -> Column:
        def cell(at: Column) -> Column:
            held = F.filter(digests, lambda d: _cell(d, row, level) == at)
            return F.aggregate(held, F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("digest"), F.lit(0).alias("check")),
                               lambda a, d: F.struct((a["n"] + 1).alias("n"), a["digest"].bitwiseXOR(d).alias("digest"),
                                                     a["check"].bitwiseXOR(F.hash(d)).alias("check")))
        return F.transform(F.sequence(F.lit(0).cast("long"), F.lit(ROW - 1).cast("long")), cell)
    return F.concat(cells(0), cells(1), cells(2))


def fingerprint(cells: Column) -> Column:
    """The sketch as text: count, digest and check of each cell in hexadecimal, empty cells as nothing."""
    return F.array_join(F.transform(cells, lambda c: F.when(c["n"] == 0, F.lit("")).otherwise(F.concat_ws(
        ".", F.hex(c["n"]), F.hex(c["digest"]), F.hex(c["check"].cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))))), "-")


def subtract(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: F.struct((a["n"] - b["n"]).alias("n"), a["digest"].bitwiseXOR(b["digest"]).alias("digest"),
                                                         a["check"].bitwiseXOR(b["check"]).alias("check")))


def peel(cells: Column, level: int = 0) -> Column:
    """(cells, left, right, stuck): the digests found on either side of a subtracted sketch, and what is left of it."""
    none = F.array().cast("array<bigint>")
    start = F.struct(cells.alias("cells"), none.alias("left"), none.alias("right"), F.lit(False).alias("stuck"))

    def placed(c: Column) -> Column:
        """The found cell with the positions of its digest, so that they are worked out once."""
        at = [(_cell(c["digest"], row, level) + row * ROW).cast("int").alias(f"at{row}") for row in range(3)]
        return F.struct(c["n"].alias("n"), c["digest"].alias("digest"), c["check"].alias("check"), *at)

    def step(state: Column, _: Column) -> Column:
        alone = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (F.hash(c["digest"]) == c["check"]))

        def without(found: Column) -> Column:
            """Take the digest of ``found`` out of its three cells."""
            d = found["digest"]

            def less(c: Column, at: Column) -> Column:
                return F.when((at == found["at0"]) | (at == found["at1"]) | (at == found["at2"]),
                              F.struct((c["n"] - found["n"]).alias("n"), c["digest"].bitwiseXOR(d).alias("digest"),
                                       c["check"].bitwiseXOR(found["check"]).alias("check"))).otherwise(c)
            return F.struct(F.transform(state["cells"], less).alias("cells"),
                            F.when(found["n"] == 1, F.array_append(state["left"], d)).otherwise(state["left"]).alias("left"),
                            F.when(found["n"] == -1, F.array_append(state["right"], d)).otherwise(state["right"]).alias("right"),
                            F.lit(False).alias("stuck"))
        # A single-element transform gives the found cell a name, so it is looked for once.
        ended = F.struct(state["cells"].alias("cells"), state["left"].alias("left"), state["right"].alias("right"), F.lit(True).alias("stuck"))
        return F.when(state["stuck"], state).otherwise(F.coalesce(F.get(F.transform(F.transform(F.slice(alone, 1, 1), placed), without), F.lit(0)), ended))
    return F.aggregate(F.sequence(F.lit(1), F.lit(CELLS)), start, step)


def differing_paragraphs(pairs: DataFrame, key: str, left: str, right: str, sketches: tuple[str, str] | None = None) -> DataFrame:
    """(key, only_left, only_right): digests that one side of each pair has and the other lacks.

    ``left`` and ``right`` are arrays from :func:`paragraph_digests`; null is
    empty. Keys are unique. ``sketches`` names the columns with both sides'
    sketches, where they are at hand. Pairs whose sketch does not peel go on to more
    tables, dealt anew at each try, until none is left; tries are written to
    the shared checkpoint folder.
    """
    empty = F.array().cast("array<bigint>")
    a, b = F.coalesce(left, empty), F.coalesce(right, empty)
    cells = [F.col(c) for c in sketches] if sketches else [sketch(a), sketch(b)]
    todo = pairs.select(F.col(key).alias("key"), a.alias("a"), b.alias("b"), subtract(*cells).alias("cells"))
    found, level = None, 0
    while True:
        tried = todo.withColumn("peeled", peel(F.col("cells"), level))
        solved = ~F.exists("peeled.cells", lambda c: (c["n"] != 0) | (c["digest"] != 0) | (c["check"] != 0))
        tried = cut_lineage(tried.select("key", solved.alias("solved"), F.when(solved, F.col("peeled.left")).alias("only_left"),
                                         F.when(solved, F.col("peeled.right")).alias("only_right"),
                                         F.when(~solved, F.col("a")).alias("a"), F.when(~solved, F.col("b")).alias("b")))
        done = tried.filter("solved").select("key", "only_left", "only_right")
        found = done if found is None else found.union(done)
        rest = tried.filter("NOT solved")
        if rest.isEmpty():
            break
        level += 1
        tables = F.least(F.lit(MOST_TABLES), F.greatest(F.lit(2), F.ceil((F.size("a") + F.size("b")) / PER_TABLE))).cast("long")
        dealt = rest.withColumn("tables", tables).withColumn("table", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tables") - 1)))

        def share(side: str) -> Column:
            return F.filter(side, lambda d: F.pmod(F.xxhash64(d, F.lit(level)), F.col("tables")) == F.col("table")).alias(side)
        todo = dealt.select("key", share("a"), share("b")).withColumn("cells", subtract(sketch(F.col("a"), level), sketch(F.col("b"), level)))
    return found.groupBy("key").agg(F.flatten(F.collect_list("only_left")).alias("only_left"),
                                    F.flatten(F.collect_list("only_right")).alias("only_right")).withColumnRenamed("key", key)


def likeness(n_left: Column, n_right: Column, n_differing: Column) -> Column:
    """Share of both sides' paragraphs that the other side has too, 1 for two empty sides."""
    return F.when(n_left + n_right == 0, F.lit(1.0)).otherwise(1 - n_differing / (n_left + n_right))
