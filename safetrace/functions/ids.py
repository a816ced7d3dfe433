"""Content hashes and name-based UUIDs as SQL expressions."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from safetrace.functions.text import col_


def md5_text(c: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 text."""
    return F.md5(F.encode(col_(c), "UTF-8"))


def namespace_for_url(url: str) -> str:
    """The version-5 UUID of a URL under the standard URL namespace."""
    return str(uuid.uuid5(uuid.NAMESPACE_URL, url))


def uuid5(name: Column | str, namespace: str) -> Column:
    """RFC 4122 version-5 UUID of ``name`` under ``namespace`` (JVM-side SHA-1)."""
    ns = F.unhex(F.lit(uuid.UUID(namespace).hex))
    h = F.substring(F.sha1(F.concat(ns, F.encode(col_(name), "UTF-8"))), 1, 32)
    variant = F.translate(F.substring(h, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def locator_name(shard: Column | str, row: Column | str) -> Column:
    """'rep_SSSS_RRRRRR': zero-padded shard and row (wider numbers are kept whole)."""
    return F.format_string("rep_%04d_%06d", col_(shard).cast("long"), col_(row).cast("long"))
