"""Line-first cleaning: judge each line, drop the failing ones, then reject documents that lost too much.

Lines fail one of three rules:

* punctuation: over half as many loud or repeated marks as words, as in ``BUY!! NOW!!`` or ``a$$$ b###``;
* navigation: short items between separators such as ``|``, as in menus and link lists;
* boilerplate: notices about cookies, scripts, accounts and sharing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safetrace.llm.tables import documents, per_document

MIN_WORDS = 50
MIN_KEPT_SHARE = 0.6
MAX_MARKED_SHARE = 0.5
MAX_SEPARATOR_SHARE = 0.2

_MARKED = re.compile(r"[!?;:](?=\s|$)|([^\w\s])\1+")
_SEPARATORS = frozenset(("|", "•", "·", "»", "›", ">", "::", "/", "-"))
_BOILERPLATE = re.compile(
    r"accept (?:all )?cookies|cookie (?:policy|settings)|uses cookies|enable javascript|javascript is disabled|terms of (?:use|service)"
    r"|privacy policy|all rights reserved|(?:sign|log) in to|subscribe to our|share (?:this )?on|click here|skip to (?:main )?content"
    r"|back to top|read more", re.I)
_SYMBOLS = "#*$%&|<>"


def failed_rule(line: str) -> str | None:
    """The first rule that a line fails: punctuation, navigation, boilerplate, or none. A blank line fails none."""
    words = line.split()
    if not words:
        return None
    if len(words) > 2 and sum(w in _SEPARATORS for w in words) > MAX_SEPARATOR_SHARE * len(words):
        return "navigation"
    if len(words) > 2 and len(_MARKED.findall(line)) > MAX_MARKED_SHARE * len(words):
        return "punctuation"
    if len(words) < 40 and _BOILERPLATE.search(line):
        return "boilerplate"
    return None


def clean_lines(text: str | None) -> tuple[int, int, str]:
    """Words in the text, words in the lines that pass, and those lines. Null is empty."""
    total = kept = 0
    lines = []
    for line in (text or "").split("\n"):
        n = len(line.split())
        total += n
        if failed_rule(line) is None:
            kept += n
            lines.append(line)
    return total, kept, "\n".join(lines)


def repeated_words(words: list) -> int:
    """Words covered by windows of three words that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen, twice = set(), set()
    for w in windows:
        (twice if w in seen else seen).add(w)
    covered = end = 0
    for i, w in enumerate(windows):
        if w in twice:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in them, symbols, repeated lines and repeated words; words lie between ASCII white space."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    joined = b"".join(words)
    chars = len(joined) if joined.isascii() else len(joined.decode("utf-8", "surrogatepass"))
    symbols = sum(map((text or "").count, _SYMBOLS))
    lines = [x for x in data.split(b"\n") if x.strip()] if b"\n" in data else []
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words)


def clean_documents(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS, min_kept_share: float = MIN_KEPT_SHARE) -> DataFrame:
    """Add the counts of each text, ``kept_text`` (the lines that pass), and the verdict ``kept``.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with over
    half their words in repeated windows. A document is kept if that
    is false and its passing lines hold at least ``min_kept_share`` of its
    words. Null and empty texts fail. Every row stays, so callers filter.
    """
    def judge(value: str | None) -> tuple:
        n, chars, symbols, lines, repeats = text_counts(value)
        failed = n < min_words or 100 * repeats > 50 * n
        total, passing, rest = clean_lines(value)
        return n, chars, symbols, lines, repeats, failed, not failed and passing >= min_kept_share * total, rest
    return per_document(docs, text, judge, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                                           "base_failed boolean, kept boolean, kept_text string")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return clean_documents(documents(spark, tables_dir)).drop("text", "kept_text")
