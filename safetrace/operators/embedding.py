"""Text encoders run inside Arrow-batched pandas UDFs.

An encoder is any picklable object with ``name``, ``dim`` and
``encode(texts: list[str]) -> numpy.ndarray`` returning unit-length rows. It is
loaded once per Python worker and fed whole Arrow batches. The built-in
``HashingEncoder`` is a lexical stand-in (signed feature hashing of word
tokens); a production deployment plugs in a transformer model the same way.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, FloatType

from safetrace.functions.ids import md5_text

_TOKEN = re.compile(r"\w+", re.UNICODE)


class HashingEncoder:
    """Signed feature hashing of lower-cased word tokens, L2-normalized."""

    def __init__(self, dim: int = 256, max_tokens: int = 256, seed: int = 0, name: str | None = None):
        self.dim = dim
        self.max_tokens = max_tokens
        self.seed = seed
        self.name = name or f"hashing-{dim}"

    def encode(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for i, t in enumerate(texts):
            if not t:
                continue
            for tok in _TOKEN.findall(t.lower())[: self.max_tokens]:
                h = xxhash.xxh64_intdigest(tok, seed=self.seed)
                out[i, h % self.dim] += 1.0 if (h >> 63) & 1 else -1.0
        norms = np.linalg.norm(out, axis=1)
        nz = norms > 0
        out[nz] /= norms[nz][:, None]
        return out


def encoder_udf(encoder, prefix: str = "", max_tokens: int | None = None):
    """A pandas UDF mapping text to the encoder's vector (null text gives null)."""
    if max_tokens is not None and hasattr(encoder, "max_tokens"):
        encoder.max_tokens = max_tokens

    @pandas_udf(ArrayType(FloatType()))
    def encode(texts: pd.Series) -> pd.Series:
        values = texts.tolist()
        present = [i for i, t in enumerate(values) if isinstance(t, str)]
        out: list = [None] * len(values)
        if present:
            vecs = encoder.encode([prefix + values[i] for i in present])
            for i, v in zip(present, vecs):
                out[i] = v
        return pd.Series(out, index=texts.index, dtype=object)

    return encode


def embed_texts(df: DataFrame, text: str, encoder, prefix: str = "", max_tokens: int | None = None,
                out: str = "embedding") -> DataFrame:
    """Add ``out``: the encoder's unit vector of ``prefix + text``."""
    return df.withColumn(out, encoder_udf(encoder, prefix, max_tokens)(F.col(text)))


def embed_unique(df: DataFrame, text: str, encoder, prefix: str = "", max_tokens: int | None = None,
                 out: str = "embedding") -> DataFrame:
    """Encode each distinct text once (keyed by MD5) and join the vectors back to every row."""
    keyed = df.withColumn("__h", md5_text(text))
    uniq = keyed.groupBy("__h").agg(F.min(text).alias("__t"))
    vecs = embed_texts(uniq, "__t", encoder, prefix, max_tokens, out).drop("__t")
    return keyed.join(vecs, "__h", "left").drop("__h")


def unique_share(df: DataFrame, text: str) -> DataFrame:
    """Distinct texts over all rows (the share of encoder calls saved by ``embed_unique``)."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(md5_text(text)).alias("unique_texts")) \
        .withColumn("unique_share", F.col("unique_texts") / F.col("rows"))
