"""Repeated lines against all pairs of lines."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np

from passlane.llm.line_dedup import (ENTRY, NEIGHBOURS, may_match, packed, remove_repeated_lines, shared_prefixes, split_by_id,
                                     token_frequencies, unpacked)


def tokens(line):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), line))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def by_hand(docs):
    seen, out = [], []
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        kept = []
        for line in (text or "").split("\n"):
            own = tokens(line)
            if not any(100 * len(own & s) >= 80 * len(own | s) for s in seen if own):
                kept.append(line)
            seen.append(own)
        out.append((doc_id, None if text is None else "\n".join(kept), (text or "").count("\n") + 1 - len(kept)))
    return out


def test_lines_equal_all_pairs(spark):
    """Made-up lines: copies, edited copies of a few bases, short lines, odd rows."""
    rng = random.Random(6)
    some = lambda n: [rng.choice("abcdefgh") + rng.choice("xyzé") + str(rng.randint(0, 9)) for _ in range(n)]
    bases = [some(rng.choice([5, 6, 12, 40, 90])) for _ in range(12)]
    docs = [(1, None), (2, ""), (3, "\n\n"), (4, "one two three four five\nOne  two three four FIVE\nonly four words here")]
    for i in range(5, 120):
        lines = []
        for _ in range(rng.randint(1, 6)):
            line = list(rng.choice(bases)) if rng.random() < 0.7 else some(rng.randint(1, 30))
            for _ in range(rng.choice([0, 0, 1, 2])):
                line[rng.randrange(len(line))] = some(1)[0]
            lines.append(" ".join(line))
        docs.append((i, "\n".join(lines)))
    table = spark.createDataFrame([(t, i, "x", i) for i, t in docs], "text string, doc_id long, token string, line long")
    found = remove_repeated_lines(table.repartition(5)).collect()
    assert sorted((r.doc_id, r.text, r.n_removed) for r in found if r.text is not None) == [
        r for r in by_hand(docs) if r[1] is not None]
    assert len(found) == len(docs) and found[0].token == "x"


def test_odd_tables(spark):
    same = "a b c d e f"
    docs = spark.createDataFrame([(None, same), (1, same), (1, same), (2, same), (3, "w " * 100_000)],
                                 "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.text, r.n_removed) for r in remove_repeated_lines(docs).collect())
    assert found == [(0, same, 0), (1, same, 0), (1, same, 0), (2, "", 1), (3, "w " * 100_000, 0)]
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_packed_entries_come_back_and_compress():
    entries = np.zeros(5000, ENTRY)
    draw = np.random.default_rng(1)
    for name, most in (("token", 1 << 62), ("doc_id", 200_000), ("line", 60), ("size", 40), ("at", 8), ("mark", 1 << 62)):
        entries[name] = draw.integers(0, most, len(entries))
    assert (unpacked(packed(entries)) == entries).all()
    assert len(zlib.compress(packed(entries), 1)) < 0.9 * len(zlib.compress(entries.tobytes(), 1))


def test_lines_that_cannot_match_do_not_meet(spark):
    """Made-up lines with a common beginning, one of them much longer."""
    same = "a b c d e f"
    docs = spark.createDataFrame([(1, same), (2, same + " g h i j k l m n o p")], "doc_id long, text string")
    assert shared_prefixes(docs, token_frequencies(docs)).count() == 0


def test_possible_matches_equal_all_pairs():
    draw = np.random.default_rng(4)
    for n in (0, 1, 2, 60, 3000):
        entries = np.zeros(n, ENTRY)
        entries["token"], entries["size"] = draw.integers(0, max(1, n // 4), n), draw.integers(1, 60, n)
        entries["at"] = draw.integers(0, entries["size"])
        entries = entries[np.lexsort((entries["size"], entries["token"]))]
        assert np.bincount(entries["token"].astype(int), minlength=1).max() < NEIGHBOURS
        at, rest = entries["at"], entries["size"] - entries["at"]
        common = np.minimum(at[:, None], at) + np.minimum(rest[:, None], rest)
        match = (100 * common >= 80 * (entries["size"][:, None] + entries["size"] - common)) & (
            entries["token"][:, None] == entries["token"]) & ~np.eye(n, dtype=bool)
        assert (may_match(entries) == match.any(1)).all()
    many = np.zeros(5 * NEIGHBOURS, ENTRY)
    many["size"], many["at"] = 10, np.arange(len(many)) % 2 * 9
    assert may_match(many).all()


def test_texts_are_told_apart_without_python_reading_them(spark):
    docs = spark.createDataFrame([(None, "x"), *((i, f"text {i}") for i in range(50))], "doc_id long, text string")
    inside, outside = split_by_id(docs, docs.where("doc_id < 5").select("doc_id"))
    assert {r.doc_id for r in inside.collect()} == set(range(5))
    assert inside.count() + outside.count() == 51
    assert "MapInArrow" not in inside._jdf.queryExecution().toString()
