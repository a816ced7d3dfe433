"""Packing by falling length: every id once, at its place, with the ids of the tokenizer's own library."""

import random

import numpy as np
import tokenizers

from safetrace.llm.window_packing import OpenWindows, best_fit_decreasing, fill_room, in_powers_of_two, Piece, packed_windows, tokenizer_files

TEXTS = [None, "", " \n ", "One short line.", "Don't  stop <|endoftext|> at 12!\r\n", "ünï 天地 \U0001f600" * 40, "x" * 5000, " " * 3000 + "end"]


def test_pieces_hold_every_id_once(spark):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choices("ab cd,é\n", k=n)) for n in rng.choices(range(400), k=150)]
    rows = [(k if k % 9 else None, t, 1) for k, t in enumerate(texts)] + [(5, "again", 1), (5, "again", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, offset int").repartition(3)
    got = packed_windows(df, 64, end_id=7).toPandas()
    model = tokenizers.Tokenizer.from_str(tokenizer_files()[1])
    model.encode_special_tokens = True
    want = sorted(str((None if i is None else float(i), [*model.encode(t or "", add_special_tokens=False).ids, 7])) for i, t, _ in rows if i != 5 and i is not None)
    found = []
    for i, g in got[got.doc_id.notna() & (got.doc_id != 5)].sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(map(bytes, g.ids)), "<u4")
        assert g.start.tolist() == [0, *np.cumsum(g.length)[:-1]] and (g.doc_tokens == len(ids)).all()
        found.append(str((float(i), ids.tolist())))
    assert sorted(found) == want
    assert got.length.sum() == sum(len(model.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, _ in rows)
    held = got.sort_values("offset").groupby("sequence_id")
    assert all(g.offset.tolist() == [0, *np.cumsum(g.length)[:-1]] for _, g in held)
    sizes = held.length.sum()
    assert sizes.max() == 64 and all(n & (n - 1) == 0 for n in sizes) and (sizes < 64).sum() <= 3 * 6


def test_an_empty_table_has_no_windows(spark):
    assert packed_windows(spark.createDataFrame([], "doc_id string, text string")).count() == 0


def test_the_tightest_window_is_found():
    rng, tree, held = random.Random(1), OpenWindows(100), []
    for k in range(3000):
        if rng.random() < 0.5:
            held.append(rng.randrange(1, 101))
            tree.put(held[-1], [k])
        else:
            n = rng.randrange(1, 101)
            fits = [x for x in held if x >= n]
            found = tree.take_tightest(n)
            assert (found[0] if found else None) == (min(fits) if fits else None)
            if found:
                held.remove(found[0])


def test_windows_are_filled_by_cutting_few_pieces():
    rng = random.Random(5)
    pieces = [Piece(k, n, 0, np.arange(n)) for k, n in enumerate(rng.choices([3, 10, 55, 70, 99], k=300))]
    packed = best_fit_decreasing(pieces, 100)
    full, rest = fill_room(packed, 100)
    total = sum(len(p.ids) for p in pieces)
    assert len(full) == total // 100 and all(sum(len(p.ids) for p in w) == 100 for w in full)
    tail = in_powers_of_two(rest)
    assert [sum(len(p.ids) for p in w) for w in tail] == [1 << b for b in range(7, -1, -1) if total % 100 >> b & 1]
    assert sum(len(w) for w in full + tail) <= len(pieces) + len(packed) + len(tail)
