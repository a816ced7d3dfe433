"""Typed parsing of raw text fields: years, dates, numbers and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from safetrace.functions.text import col_, strip_ws

YEAR_TEXT = "^[0-9]+(\\.0)?$"
PLAIN_NUMBER = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$"
# Flag spellings: true values, then false values (compared after trim + upper).
FLAG_TRUE = ["Y", "YES", "T", "TRUE", "1"]
FLAG_FALSE = ["N", "NO", "F", "FALSE", "0"]


def parse_year(c: Column | str, lo: int = 1950, hi: int = 2035) -> Column:
    """Digits with an optional '.0'; kept only inside [lo, hi]."""
    s = strip_ws(c)
    y = F.when(s.rlike(YEAR_TEXT), F.regexp_extract(s, "^([0-9]+)", 1).try_cast("int"))
    return F.when(y.between(lo, hi), y).cast("int")


def parse_ymd(c: Column | str) -> Column:
    """Trimmed 8-digit calendar YYYYMMDD, anything else null."""
    s = strip_ws(c)
    return F.when(s.rlike("^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd"))


def parse_date_lenient(c: Column | str) -> Column:
    """First 8-digit run as YYYYMMDD, else the whole value as MM/DD/YYYY or YYYY-MM-DD."""
    s = strip_ws(c)
    digits = F.regexp_extract(s, "([0-9]{8})", 1)
    return F.coalesce(
        F.when(digits != "", F.try_to_date(digits, "yyyyMMdd")),
        F.when(s.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(s, "MM/dd/yyyy")),
        F.when(s.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd")),
    )


def parse_number(c: Column | str) -> Column:
    """A trimmed plain decimal number (optional sign), else null."""
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def parse_flag(c: Column | str) -> Column:
    """Y/YES/T/TRUE/1 give 1, N/NO/F/FALSE/0 give 0, anything else null."""
    s = F.upper(strip_ws(c))
    return (F.when(s.isin(FLAG_TRUE), F.lit(1))
            .when(s.isin(FLAG_FALSE), F.lit(0))).cast("int")


def col_or_null(df_columns: list[str], name: str, dtype: str = "string") -> Column:
    """A column if present, else a typed null (steps skip absent optional columns)."""
    return F.col(name) if name in df_columns else F.lit(None).cast(dtype)


__all__ = ["parse_year", "parse_ymd", "parse_date_lenient", "parse_number", "parse_flag",
           "col_or_null", "col_"]
