"""Mixture-controlled packing: every token once, no padding, and the mixture of each window."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from passlane.llm.mixture_packing import mix_documents
from passlane.llm.tokens import default_tokenizer, word_ids


def ids_of(text: str | None) -> list[int]:
    return word_ids(default_tokenizer()).tokenizer.encode(text or "", add_special_tokens=False).ids


def sequences(rows) -> dict[int, list]:
    found = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        found[row.sequence_id].append(row)
    return found


def check_whole(rows, documents: dict[int, str | None], capacity: int) -> None:
    """Each document's pieces give its ids, and sequences are full or a power of two long."""
    pieces = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        pieces[row.doc_id].append(row)
    assert set(pieces) == set(documents)
    for doc_id, text in documents.items():
        ids = [*ids_of(text), 0]
        assert b"".join(r.ids for r in pieces[doc_id]) == np.array(ids, "<u4").tobytes()
        assert [r.start for r in pieces[doc_id]] == np.cumsum([0, *(r.length for r in pieces[doc_id])])[:-1].tolist()
        assert {r.doc_tokens for r in pieces[doc_id]} == {len(ids)}
    for members in sequences(rows).values():
        lengths = [r.length for r in members]
        assert [r.offset for r in members] == np.cumsum([0, *lengths])[:-1].tolist()
        assert sum(lengths) == capacity or sum(lengths).bit_count() == 1 and sum(lengths) < capacity


@pytest.fixture(scope="module")
def corpus(spark):
    """One source holds most tokens, one a few words, one is null; texts are null, empty and long."""
    sources = ["hot"] * 6 + ["cold"] * 3 + [None]
    rows = [(i, f"word{i} " * (i * 7 % 90), sources[i % 10], i) for i in range(300)]
    rows += [(300, None, "hot", 0), (301, "", "tiny", 0), (302, "long text, " * 4000, "hot", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, length int")
    return docs.repartition(5), {r[0]: r[1] for r in rows}, {r[0]: r[2] or "" for r in rows}


@pytest.mark.parametrize("tokens_per_range", [1 << 21, 4096])
def test_windows_keep_the_mixture_of_the_corpus(corpus, tokens_per_range):
    docs, texts, source = corpus
    rows = mix_documents(docs, default_tokenizer(), capacity=256, turn=16, tokens_per_range=tokens_per_range).collect()
    check_whole(rows, texts, 256)
    total = Counter()
    for row in rows:
        total[source[row.doc_id]] += row.length
    part = {name: n / total.total() for name, n in total.items()}
    served, position = Counter(), 0
    for members in sequences(rows).values():
        for row in members:
            served[source[row.doc_id]] += row.length
            position += row.length
        # Deficits are carried: no queue is ever far from its share of all tokens served so far.
        assert all(abs(served[name] - part[name] * position) <= 256 for name in part)


def test_wanted_shares_hold_until_a_queue_runs_dry(corpus):
    docs, texts, source = corpus
    rows = mix_documents(docs, default_tokenizer(), capacity=256, turn=16, shares={"cold": 0.5}).collect()
    check_whole(rows, texts, 256)
    cold = [sum(r.length for r in members if source[r.doc_id] == "cold") for members in sequences(rows).values()]
    lasts = sum(cold) // 128 - 1
    assert all(abs(n - 128) <= 32 for n in cold[1:lasts])
    assert sum(cold[lasts + 3:]) == 0


def test_shares_must_leave_room(corpus):
    with pytest.raises(ValueError):
        mix_documents(corpus[0], default_tokenizer(), shares={"cold": 1.0})


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (1, "a b c", "x"), (None, "d", "x")],
                                 "doc_id long, text string, source string")
    rows = mix_documents(docs, default_tokenizer()).collect()
    assert sum(r.length for r in rows if r.doc_id == 1) == 2 * (len(ids_of("a b c")) + 1)
    assert sum(r.length for r in rows if r.doc_id is None) == len(ids_of("d")) + 1


def test_no_documents(corpus):
    assert mix_documents(corpus[0].limit(0), default_tokenizer()).count() == 0


def test_checksums_of_the_job_are_those_of_the_ids(spark, corpus, tmp_path):
    from passlane.llm.mixture_packing import mixed_documents

    docs, texts, _ = corpus
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for row in mixed_documents(spark, str(tmp_path)).collect():
        ids = [*ids_of(texts[row.doc_id]), 0][row.start:row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
