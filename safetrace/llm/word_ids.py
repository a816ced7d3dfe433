"""Token ids of whole texts under a vocabulary of words.

The tokenizer drops white space and marks the end of each word. A space after
each word stands for that mark here, which lets a fast byte-pair encoder that knows
no ends of words give the same ids.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKENIZER_FILE = "word_bpe_49k.json"
LONG_WORD = 2000
#: Short forms, single digits and runs of marks are words too; letters between them are what remains.
MARKS = r"'(?:s|t|re|ve|m|ll|d)|\p{N}|[^\p{L}\p{N}\s]+"
#: Letters whose lower case depends on more than themselves, and controls that not all rules count as white space.
RARE = re.compile("[\x1c-\x1f\u0130\u03a3]")


def tokenizer_text(folder: str | None = None) -> str:
    """The tokenizer's description, read where the job is planned and sent to tasks, so executors need no file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: its own if it is printable, else the next from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def word_encoder(description: str):
    """A function from a text to its ids as little-endian 32-bit integers."""
    import numpy as np
    import regex
    import tiktoken
    import tokenizers

    letters, ranks = byte_letters(), {}
    for token, i in json.loads(description)["model"]["vocab"].items():
        if not token.startswith("<|"):
            word = token.removesuffix("</w>")
            ranks[bytes(letters[c] for c in word) + b" " * (word != token)] = i
    words = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
    marks, rules = regex.compile(MARKS), []

    def encode(text: str | None) -> bytes:
        text = text or ""
        found = marks.sub(r" \g<0> ", unicodedata.normalize("NFC", text).lower()).split()
        # The quick encoder's time grows with the square of a word's length.
        if "<|" in text or RARE.search(text) or (len(text) > LONG_WORD and max(map(len, found), default=0) > LONG_WORD):
            if not rules:
                rules.append(tokenizers.Tokenizer.from_str(description))
            return np.array(rules[0].encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return words.encode_to_numpy(" ".join(found) + " ", disallowed_special=()).astype("<u4", copy=False).tobytes()
    return encode


def cut_documents(docs: DataFrame, most: int, end_id: int = 0, description: str | None = None, text: str = "text") -> DataFrame:
    """One row per piece: every column but the text, then piece, start, length and ids.

    A document's ids are followed by ``end_id``. Only documents of more than
    ``most`` ids are cut; a null or empty text is one piece that holds the end alone.
    ``ids`` are little-endian unsigned 32-bit integers.
    """
    from safetrace.llm.tables import per_document

    description = description or tokenizer_text()

    def setup():
        encode, end = word_encoder(description), end_id.to_bytes(4, "little")

        def pieces(text: str | None) -> tuple:
            ids = encode(text) + end
            return ([ids[i:i + 4 * most] for i in range(0, len(ids), 4 * most)],)
        return pieces
    kept = [c for c in docs.columns if c != text]
    made = per_document(docs, text, None, "pieces array<binary>", setup)
    made = made.select(*[F.col(f"`{c}`") for c in kept], F.posexplode("pieces").alias("piece", "ids"))
    return made.withColumn("start", F.col("piece").cast("long") * most).withColumn("length", (F.octet_length("ids") / 4).cast("long"))
