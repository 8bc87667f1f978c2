"""Phrases whose words occur together more often than apart, per language.

Only the longest windows are counted: every word of a piece of text leads a
window of itself and the words after it, padded with nulls at the end of the
piece. A phrase's occurrences are the windows that begin with it, so summing
the window counts over ever shorter prefixes (a SQL ROLLUP) gives the counts
of phrases of every length, of single words and of all words at once.

A first pass over the texts counts every window's prefixes in a hash table of
fixed size. A bucket that stays below the least count holds no wanted phrase,
so windows end where their prefix falls into one. Prefixes that share a
bucket only make some windows longer than needed; no count changes. The table
helps while its buckets hold fewer prefixes than the least count on average;
for a much larger corpus, raise the least count or the table's size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passlane.llm.words import U, mix, row_steps, text_bytes, words_of
from passlane.session import materialize
from passlane.sources.tables import read_table

SPACES, PIECE_ENDS = b" \t", b".,;:!?\n\v\f\r"
STEP_BYTES = 1 << 20
# The table of the first pass has 64 million buckets and is sent in parts.
TABLE_BITS, PART_BITS = 26, 16
KEYS_HELD = 1 << 24
WINDOWS_HELD = 1 << 20


class PieceWords(NamedTuple):
    """Words of a step of texts, as numbers of ``distinct`` words."""

    row: np.ndarray
    word: np.ndarray
    distinct: pa.Array
    hashes: np.ndarray
    followed: np.ndarray  # whether the next word lies in the same piece


@lru_cache(maxsize=1)
def byte_classes() -> tuple[np.ndarray, np.ndarray]:
    """The class of every byte (0 in a word, 1 space, 2 end of a piece) and its lower-case form."""
    classes, lower = np.zeros(256, np.uint8), np.arange(256, dtype=np.uint8)
    classes[list(SPACES)], classes[list(PIECE_ENDS)] = 1, 2
    lower[65:91] += 32
    return classes, lower


def piece_words(column: pa.Array) -> Iterator[PieceWords]:
    """The lower-cased words of a string column, step by step."""
    data, offsets = text_bytes(column)
    classes, lower = byte_classes()
    for a, b in row_steps(offsets, STEP_BYTES):
        some, heads = data[offsets[a]:offsets[b]], offsets[a:b] - offsets[a]
        kinds = classes[some]
        inside = np.concatenate([[False], kinds == 0, [False]])
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        # A text that ends in a word touches the next text.
        edges = heads[(heads > 0) & (heads < len(some))]
        begins[edges] = inside[1:-1][edges]
        ends[edges - 1] = inside[1:-1][edges - 1]
        starts = np.flatnonzero(begins)
        if not len(starts):
            continue
        bounds = np.append(0, np.cumsum(np.flatnonzero(ends) + 1 - starts)).astype(np.int32)
        words = pa.Array.from_buffers(pa.string(), len(starts), [
            None, pa.py_buffer(bounds), pa.py_buffer(lower[some[kinds == 0]])]).dictionary_encode()
        row = np.searchsorted(heads, starts, "right") - 1
        piece = np.searchsorted(np.flatnonzero(kinds == 2), starts)
        followed = np.append((row[1:] == row[:-1]) & (piece[1:] == piece[:-1]), False)
        yield PieceWords(a + row, words.indices.to_numpy(), words.dictionary,
                         np.concatenate([w.hashes for w in words_of(words.dictionary)]), followed)


def lead(values: np.ndarray, by: int, padding: int) -> np.ndarray:
    """The value ``by`` places further on, with padding at the end."""
    return np.concatenate([values[by:], np.full(min(by, len(values)), padding, values.dtype)])


def prefixes(words: PieceWords, longest: int, table_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``longest`` words: the bucket of the run that each word leads, and whether its piece is that long."""
    hashes = words.hashes[words.word]
    key, whole = hashes, np.ones(len(hashes), bool)
    for size in range(1, longest + 1):
        if size > 1:
            key = mix(key * U(3) + lead(hashes, size - 1, 0))
            whole = whole & lead(words.followed, size - 2, False)
        yield key >> U(64 - table_bits), whole


def count_type(least: int) -> np.dtype:
    """A type for counts up to ``least``; those above it need not be told apart."""
    return np.dtype("<u1" if least < 256 else "<u4")


def bucket_counts(held: list[np.ndarray], n_parts: int, least: int) -> pa.RecordBatch:
    """Each part's buckets as bits, with the counts of those that occur repeatedly. Empties ``held``."""
    part_size = 1 << PART_BITS
    keys = np.concatenate(held)
    held.clear()
    keys.sort()
    parts = []
    # Part by part, so that nothing but the keys is held in full.
    for some in np.split(keys, np.searchsorted(keys, np.arange(1, n_parts, dtype=keys.dtype) * part_size)):
        heads = np.flatnonzero(np.append(True, some[1:] != some[:-1])[:len(some)])
        counts = np.diff(heads, append=len(some))
        buckets = (some[heads] % part_size).astype("<u2")
        present = np.zeros(part_size, bool)
        present[buckets] = True
        repeated = counts > 1
        parts.append((np.packbits(present).tobytes(), buckets[repeated].tobytes(),
                      np.minimum(counts[repeated], least).astype(count_type(least)).tobytes()))
    return pa.record_batch([pa.array(np.arange(n_parts, dtype=np.int32)),
                            *(pa.array(column, pa.binary()) for column in zip(*parts))],
                           ["part", "present", "buckets", "counts"])


def frequent_buckets(docs: DataFrame, least: int, longest: int, table_bits: int = TABLE_BITS) -> np.ndarray:
    """A bit per bucket: whether its prefixes occur ``least`` times or more in all texts."""
    n_parts, part_size = 1 << table_bits - PART_BITS, 1 << PART_BITS
    size = count_type(least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for words in piece_words(batch["text"]):
                for bucket, whole in prefixes(words, longest, table_bits):
                    held.append(bucket[whole].astype(np.uint32))
                    n += len(held[-1])
                if n > KEYS_HELD:
                    yield bucket_counts(held, n_parts, least)
                    n = 0
        if n:
            yield bucket_counts(held, n_parts, least)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(part_size, np.int64))
        for batch in batches:
            for part, present, buckets, counts in zip(*(batch[c].to_pylist() for c in batch.schema.names)):
                total = totals[part]
                total += np.unpackbits(np.frombuffer(present, np.uint8))
                total[np.frombuffer(buckets, "<u2")] += np.frombuffer(counts, size).astype(np.int64) - 1
        for part, total in totals.items():
            yield pa.record_batch({"part": pa.array([part], pa.int32()),
                                   "bits": pa.array([np.packbits(total >= least).tobytes()], pa.binary())})

    parts = (docs.select("text").mapInArrow(count, "part int, present binary, buckets binary, counts binary")
             .repartition("part").mapInArrow(add, "part int, bits binary"))
    bits = np.zeros((n_parts, part_size // 8), np.uint8)
    for row in materialize(parts, "frequent-buckets").collect():  # a bit per bucket
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(-1)


def window_counts(docs: DataFrame, frequent: np.ndarray, longest: int) -> DataFrame:
    """``lang, w1 ... w<longest>, n``: windows of words and how often they occur.

    Every word leads one window, which ends with its piece or before its
    prefix gets rare; a rare word's own window holds nulls alone.
    """
    names = [f"w{i}" for i in range(1, longest + 1)]
    table_bits = (8 * len(frequent)).bit_length() - 1

    def add_up(windows: pa.Table) -> pa.Table:
        found = windows.group_by(["lang", *names], use_threads=False).aggregate([("n", "sum")])
        return found.select(["lang", *names, "n_sum"]).rename_columns(["lang", *names, "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for words in piece_words(batch["text"]):
                columns, inside = {"lang": langs.indices.to_numpy()[words.row]}, True
                for i, (bucket, whole) in enumerate(prefixes(words, longest, table_bits)):
                    bucket = bucket.astype(np.int64)
                    inside = inside & whole & (frequent[bucket >> 3] >> (7 - (bucket & 7)).astype(np.uint8) & 1 > 0)
                    columns[names[i]] = np.where(inside, lead(words.word, i, -1), -1)
                found = add_up(pa.table(columns | {"n": np.ones(len(words.word), np.int64)}))
                texts = {name: words.distinct.take(pa.array(i, mask=i < 0)) for name in names
                         for i in [found[name].to_numpy()]}
                held.append(pa.table({"lang": langs.dictionary.take(found["lang"]), **texts, "n": found["n"]}))
                n += len(found)
                if n > WINDOWS_HELD:
                    yield from add_up(pa.concat_tables(held)).combine_chunks().to_batches(20_000)
                    held, n = [], 0
        if held:
            yield from add_up(pa.concat_tables(held)).combine_chunks().to_batches(20_000)

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        count, f"lang string, {', '.join(f'{name} string' for name in names)}, n long").groupBy("lang", *names).agg(
        F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, least: int, longest: int, table_bits: int = TABLE_BITS) -> DataFrame:
    """``lang, words, n`` of every phrase of up to ``longest`` words that occurs ``least`` times or more.

    The row without words holds the number of all words of a language.
    """
    windows = window_counts(docs, frequent_buckets(docs, least, longest, table_bits), longest)
    names = [c for c in windows.columns if c.startswith("w")]
    # Each column that a ROLLUP row sums over sets a bit.
    size = F.lit(longest) - F.bit_count(F.grouping_id())
    prefixes = windows.rollup("lang", *names).agg(F.sum("n").alias("n"), size.alias("size"))
    words = F.array_compact(F.array(*names))
    return prefixes.where((F.col("size") == 0) | (F.col("n") >= least)).where(F.col("size") == F.size(words)).select(
        "lang", words.alias("words"), "n")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, percent: int = 80, top: int = 2000,
                 table_bits: int = TABLE_BITS) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language by how firmly they hold together.

    Texts are lower-cased (A-Z) and split at punctuation and line ends into
    pieces, these at spaces and tabs into words. A phrase that occurs ``a``
    times scores ``2000000 * a / (l + r)``, floored, at its weakest cut into a
    first part with ``l`` and a rest with ``r`` occurrences; the shortest
    first part wins ties. Phrases are dropped that lie inside a longer one
    with at least ``percent`` of 100 of their occurrences.

    Returns ``lang`` (null: ``und``), ``rank`` by score, occurrences and
    phrase, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``. Null and empty texts hold no words; repeated
    rows count each. Other columns are not read.
    """
    counts = materialize(phrase_counts(docs.select("lang", "text"), least, longest, table_bits), "phrase-counts")
    size = F.size("words")
    known = counts.where(size > 0).select("lang", F.array_join("words", " ").alias("phrase"), "n")
    candidates = counts.where(size > 1).select("lang", "words", F.array_join("words", " ").alias("phrase"),
                                               F.col("n").alias("a"))

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    cut = F.col("cut")
    cuts = (candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
            .select("lang", "phrase", "a", "cut", part(F.lit(1), cut).alias("first"), part(cut + 1, size - cut).alias("rest"))
            .join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
            .withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)")))
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
              .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"))

    inner = (candidates.where(size > 2).withColumn("length", F.explode(F.sequence(F.lit(2), size - 1)))
             .withColumn("at", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)))
             .groupBy("lang", part(F.col("at"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer")))
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a"))))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    return best.join(counts.where(size == 0).select("lang", "n"), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 firmest phrases of each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
