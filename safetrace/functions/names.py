"""Canonical forms of company names, model names, VINs, safety standards and components."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from safetrace.functions.text import WS_RUN, blank_null, col_, norm_key, squish

# Legal suffixes removed from manufacturer names, longest first.
COMPANY_SUFFIXES = ["S.A. DE C.V.", "CORPORATION", "COMPANY", "GMBH", "S.R.L.", "L.P.",
                    "CORP", "INC", "LLC", "LTD", "S.A.", "CO"]
_WORD = "[\\p{L}\\p{N}_]"
_SUFFIX_RE = ("(?<!" + _WORD + ")(" + "|".join(s.replace(".", "\\.") for s in COMPANY_SUFFIXES)
              + ")(?!" + _WORD + ")")

# Component groups by path prefix, tested in this order: (prefixes, group).
COMPONENT_GROUPS = [
    (["EQUIPMENT"], "EQUIPMENT"),
    (["AIR BAGS"], "AIR BAGS"),
    (["ELECTRICAL SYSTEM"], "ELECTRICAL SYSTEM"),
    (["SEAT BELTS"], "SEAT BELTS"),
    (["SEATS"], "SEATS"),
    (["STEERING"], "STEERING"),
    (["STRUCTURE"], "STRUCTURE"),
    (["EXTERIOR LIGHTING"], "EXTERIOR LIGHTING"),
    (["TIRES", "TIRE"], "TIRES"),
    (["POWER TRAIN"], "POWER TRAIN"),
    (["SUSPENSION"], "SUSPENSION"),
    (["COMMUNICATION"], "COMMUNICATION"),
    (["FUEL SYSTEM"], "FUEL SYSTEM"),
    (["SERVICE BRAKES", "BRAKES"], "SERVICE BRAKES"),
]


def canonical_company(c: Column | str) -> Column:
    """Upper, collapse, compact ':' '/', drop whole-word legal suffixes, punctuation to space."""
    s = norm_key(c)
    s = F.regexp_replace(s, _SUFFIX_RE, "")
    s = F.regexp_replace(s, "[.,;:/\\-]+", " ")
    return blank_null(squish(s))


def canonical_model(c: Column | str) -> Column:
    """Upper, parenthesized notes removed, hyphen/space runs to one space, blank null."""
    s = F.regexp_replace(F.upper(col_(c)), "\\([^)]*\\)", "")
    s = F.regexp_replace(s, "(-|" + WS_RUN + ")+", " ")
    return blank_null(squish(s))


def family_key(c: Column | str) -> Column:
    """Make/model matching form: upper, runs of hyphens, underscores, slashes and white space to one space, trimmed."""
    return blank_null(squish(F.translate(F.upper(col_(c)), "-_/", "   ")))


def clean_vin(c: Column | str) -> Column:
    return blank_null(F.regexp_replace(F.upper(col_(c)), "[^A-Z0-9]", ""))


def main_standard(c: Column | str) -> Column:
    """First 2-3 digit run not inside a longer run, after removing any '571.' prefix."""
    s = F.regexp_replace(col_(c), "(?<![0-9])571\\.(?=[0-9])", "")
    return blank_null(F.regexp_extract(s, "(?<![0-9])([0-9]{2,3})(?![0-9])", 1))


def component_group(c: Column | str) -> Column:
    c = col_(c)
    expr = None
    for prefixes, group in COMPONENT_GROUPS:
        cond = None
        for p in prefixes:
            t = c.startswith(p)
            cond = t if cond is None else (cond | t)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(F.substring_index(c, ":", 1))
