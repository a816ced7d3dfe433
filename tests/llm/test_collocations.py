"""Collocations against phrases counted in a dictionary."""

import random
import re
from collections import Counter

from safetrace.llm import collocations


def counted(docs, k, least):
    f, n = Counter(), Counter()
    for text, lang in docs:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 4, len(words)) + 1))
    inner = lambda p: [(p[0], *p[i:j]) for i in range(1, len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) - 1]
    phrases = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    gone = {q for p, a in phrases.items() for q in inner(p) if 100 * a >= 80 * f[q]}
    out = []
    for lang in n:
        found = []
        for p, a in phrases.items():
            if p[0] == lang and p not in gone:
                cuts = [(2_000_000 * a // (f[p[:c]] + f[(lang, *p[c:])]), c) for c in range(2, len(p))]
                score, c = min(cuts)
                found.append((-score, -a, " ".join(p[1:]).encode(), f[p[:c]], f[(lang, *p[c:])]))
        out += [(lang, r + 1, p.decode(), -a, left, right, n[lang], -s) for r, (s, a, p, left, right) in enumerate(sorted(found)[:k])]
    return sorted(out)


def test_results_equal_phrases_counted_in_a_dictionary(spark, monkeypatch):
    monkeypatch.setattr(collocations, "HELD_WINDOWS", 50)
    rng = random.Random(8)
    words = ["a", "A", "b", "c\x01", "c", "c\x00d", "é", "É", "new york city", "of the", " "]
    texts = [None, "", " ,.; ", "one\ttwo\vone two", *(" ".join(rng.choices(words, k=rng.randrange(25))) + rng.choice(",.\n ") for _ in range(200))]
    docs = [(t, rng.choice(["en", "de", None, "und", "x\x00y"])) for t in texts] + [("same words again and again", "en")] * 9
    df = spark.createDataFrame([(*d, 5) for d in docs], "text string, lang string, phrase int").repartition(3)
    for k, least in ((2000, 5), (7, 3)):
        assert sorted(map(tuple, collocations.collocations(df, k, least).collect())) == counted(docs, k, least)


def test_an_empty_table_has_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
