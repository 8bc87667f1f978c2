"""Token files, packing and the word-wise encoder against the tokenizer itself."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from passlane.llm.elias_fano import EliasFano, encode
from passlane.llm.packing import best_fit, pack_documents
from passlane.llm.token_files import read_token_files, write_token_files
from passlane.llm.tokens import default_tokenizer, word_ids

TEXTS = ["", None, "  a  b\n\n c \x1c! d e <|endoftext|>", "it's 'tis... ok, 12,3 .. ,,a", "\n", " ",
         "naïve café　日本 x\x85z  ", "word " * 3000, "word, word. word", "word, word. word"]


def ids_of(text: str | None) -> list[int]:
    return word_ids(default_tokenizer()).tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab1.,'s \n\t\xa0é　!\x1c"), max_size=30), max_size=4))
def test_word_ids_equal_whole_text_ids(texts):
    assert [list(i) for i in word_ids(default_tokenizer()).encode(texts)] == [ids_of(t) for t in texts]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 5000), max_size=900))
def test_elias_fano_round_trip(values):
    values.sort()
    packed = encode(np.array(values, np.uint64), 5000)
    read = EliasFano(packed + b"more")
    assert read.size == len(packed)
    assert read.values().tolist() == values
    assert [read[i] for i in range(0, len(values), 7)] == values[::7]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 - 5, t, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string, length int").repartition(3)


def test_token_files_round_trip(spark, docs, tmp_path):
    write_token_files(docs, str(tmp_path / "files"), default_tokenizer(), 2)
    read = read_token_files(spark, str(tmp_path / "files")).orderBy("doc_id").collect()
    start = 0
    for row, (i, text) in zip(read, enumerate(TEXTS), strict=True):
        ids = [*ids_of(text), 2]
        assert tuple(row) == (i * 3 - 5, start, len(ids), crc(ids))
        start += len(ids)


def test_token_files_of_no_documents(spark, docs, tmp_path):
    write_token_files(docs.limit(0), str(tmp_path / "files"), default_tokenizer(), 2)
    assert read_token_files(spark, str(tmp_path / "files")).count() == 0


def test_packing_keeps_every_token_once(docs):
    capacity = 64
    rows = pack_documents(docs, default_tokenizer(), 0, capacity).collect()
    for i, text in enumerate(TEXTS):
        ids, at = [*ids_of(text), 0], 0
        for p, row in enumerate(sorted((r for r in rows if r.doc_id == i * 3 - 5), key=lambda r: r.piece)):
            assert (row.piece, row.start, row.ids_crc32) == (p, at, crc(ids[at:at + row.length]))
            assert row.length == capacity or p == 0
            at += row.length
        assert at == len(ids)
    bins = {}
    for row in rows:
        bins.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for members in bins.values():
        members.sort()
        assert [o for o, _ in members] == [sum(n for _, n in members[:k]) for k in range(len(members))]
        assert sum(n for _, n in members) <= capacity
    total = sum(r.length for r in rows)
    assert len(bins) <= -(-total // capacity) + 1


def test_packing_no_documents(docs):
    assert pack_documents(docs.limit(0), default_tokenizer()).count() == 0


@given(st.lists(st.integers(1, 40), min_size=1, max_size=60))
def test_best_fit_fills_the_fullest_bin_that_takes_an_item(sizes):
    by_hand = []
    for size in sorted(sizes, reverse=True):
        takes = [b for b in by_hand if sum(b) + size <= 40]
        if takes:
            max(takes, key=sum).append(size)
        else:
            by_hand.append([size])
    found = best_fit(np.array(sizes), 40)
    assert sorted(i for b in found for i in b) == list(range(len(sizes)))
    assert len(found) == len(by_hand)
