"""DuckDB SQL spellings of the cleaning rules, used to state reference SQL for the jobs.

They mirror ``safetrace.functions.text`` and ``safetrace.functions.parse``:
the same explicit white-space class, and 'ß' upper-cased to 'SS' as the JVM does.
"""

WS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip(e: str) -> str:
    return f"regexp_replace({e}, '^{WS}+|{WS}+$', '', 'g')"


def squish(e: str) -> str:
    return strip(f"regexp_replace({e}, '{WS}+', ' ', 'g')")


def upper(e: str) -> str:
    return f"upper(replace({e}, 'ß', 'SS'))"


def blank_null(e: str) -> str:
    return f"nullif({e}, '')"


def norm_key(e: str, tags: bool = False) -> str:
    if tags:
        e = f"regexp_replace({e}, '<[^>]+>', ' ', 'g')"
    return blank_null(f"regexp_replace({squish(upper(e))}, ' ?([:/]) ?', '\\1', 'g')")


def year(e: str, lo: int) -> str:
    t = strip(e)
    y = f"(CASE WHEN regexp_matches({t}, '^[0-9]+(\\.0)?$') THEN TRY_CAST(regexp_extract({t}, '^([0-9]+)', 1) AS INTEGER) END)"
    return f"(CASE WHEN {y} BETWEEN {lo} AND 2035 THEN {y} END)"


def ymd(e: str) -> str:
    t = strip(e)
    return f"(CASE WHEN regexp_matches({t}, '^[0-9]{{8}}$') THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) END)"


def compact_levels(e: str) -> str:
    parts = f"list_transform(string_split({e}, ':'), lambda p: {norm_key('p')})"
    return f"list_filter({parts}, lambda p: p IS NOT NULL AND p <> 'NONE')[1:5]"


def norm_plain(e: str) -> str:
    v = squish(upper(e))
    return f"(CASE WHEN {v} <> '' AND {v} NOT IN ('NAN', 'NONE', 'NULL') THEN {v} END)"


def lenient_date(e: str) -> str:
    t = strip(e)
    d8 = f"regexp_extract({t}, '([0-9]{{8}})', 1)"
    return (f"coalesce(CASE WHEN {d8} <> '' THEN CAST(try_strptime({d8}, '%Y%m%d') AS DATE) END, "
            f"CASE WHEN regexp_matches({t}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END, "
            f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)")
