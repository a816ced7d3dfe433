"""String cleaning expressions.

Java's ``\\s`` misses no-break and other Unicode spaces, so one explicit
whitespace class is used everywhere text is trimmed or collapsed.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Unicode white space: ASCII \s, file/group/record/unit separators, NEL,
# no-break space, Ogham space, en quad..hair space, line/paragraph separators,
# narrow no-break, medium mathematical space and ideographic space.
WS_CLASS = "[\\s\u001c-\u001f\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
WS_RUN = WS_CLASS + "+"
# The same characters listed one by one (Java's \s is space, tab, LF, VT, FF and CR), for btrim.
WS_CHARS = (" \t\n\u000b\u000c\r\u001c\u001d\u001e\u001f\u0085\u00a0\u1680"
            + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000")
NON_WS_RUN = "[^" + WS_CLASS[1:] + "+"

TAG = "<[^>]+>"
BR_TAG = "(?i)<br\\s*/?>"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim Unicode white space at both ends (a character-set trim, no regular expression)."""
    return F.btrim(col_(c), F.lit(WS_CHARS))


def squish(c: Column | str) -> Column:
    """Collapse white-space runs to one space and trim.

    Every white-space character is first mapped to a plain space (a character
    translation), so the only pattern left to match is a run of spaces.
    """
    spaced = F.translate(col_(c), WS_CHARS, " " * len(WS_CHARS))
    return F.btrim(F.regexp_replace(spaced, " {2,}", " "), F.lit(" "))


def blank_null(c: Column | str) -> Column:
    """Empty string becomes null."""
    c = col_(c)
    return F.when(c != "", c)


def clean_str(c: Column | str) -> Column:
    """Trimmed text, blank as null."""
    return blank_null(strip_ws(c))


def tags_to_space(c: Column | str) -> Column:
    return F.regexp_replace(col_(c), TAG, " ")


def compact_separators(c: Column | str) -> Column:
    """Remove the spaces around ':' and '/' (applied after collapsing)."""
    return F.regexp_replace(col_(c), " ?([:/]) ?", "$1")


def norm_key(c: Column | str, strip_tags: bool = False) -> Column:
    """Key normalization: optional tags to space, upper, collapse, compact ':' '/', blank null."""
    c = col_(c)
    if strip_tags:
        c = tags_to_space(c)
    return blank_null(compact_separators(squish(F.upper(c))))


NULL_WORDS = ["NAN", "NONE", "NULL"]


def norm_plain(c: Column | str) -> Column:
    """Upper, collapse white space; blank and NAN/NONE/NULL become null."""
    v = squish(F.upper(col_(c)))
    return F.when((v != "") & ~v.isin(NULL_WORDS), v)


@pandas_udf(StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode NFKC normalization (no JVM built-in exists)."""
    return s.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else v)


def clean_narrative(c: Column | str) -> Column:
    """Complaint narrative: <br> to space, other tags deleted, NFKC, collapse, blank null."""
    return finish_narrative(nfkc(strip_narrative_tags(c)))


def strip_narrative_tags(c: Column | str) -> Column:
    return F.regexp_replace(F.regexp_replace(col_(c), BR_TAG, " "), TAG, "")


def finish_narrative(c: Column | str) -> Column:
    return blank_null(squish(c))


NON_ASCII = "[^\\x00-\\x7F]"


def with_clean_narrative(df, name: str):
    """Replace column ``name`` by its cleaned narrative, sending only non-ASCII rows through NFKC.

    NFKC leaves ASCII text unchanged, so ASCII rows stay in the JVM and only
    the rest cross to Python; the two row sets are disjoint and unioned back.
    """
    pre = df.withColumn(name, strip_narrative_tags(name))
    needs = F.coalesce(F.col(name).rlike(NON_ASCII), F.lit(False))
    ascii_rows = pre.filter(~needs).withColumn(name, finish_narrative(name))
    other_rows = pre.filter(needs).withColumn(name, finish_narrative(nfkc(F.col(name))))
    return ascii_rows.unionByName(other_rows)


def clean_document_text(c: Column | str) -> Column:
    """Recall and investigation text: tags to space, collapse, trim (may be empty)."""
    return squish(tags_to_space(c))


def char_len(c: Column | str) -> Column:
    """Characters of a possibly null text, null counting 0."""
    return F.coalesce(F.length(col_(c)), F.lit(0)).cast("int")


def word_count(c: Column | str) -> Column:
    """Runs of non-white-space characters."""
    return F.size(F.regexp_extract_all(col_(c), F.lit(f"({NON_WS_RUN})"), 1))
