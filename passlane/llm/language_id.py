"""Language identification by how well each language's byte model compresses a text.

For every language a context tree of bytes is grown from sample texts
(prediction by partial matching): nodes are contexts of up to three bytes
with counts of what followed. A byte costs the bits of its chance in the
longest known context, plus the escapes from longer contexts that never saw
it. The trees are frozen, so a text's code length is exact and adds up byte
by byte; the language with the shortest code wins.

Letters are lower-cased (A-Z), digits count as one symbol, and so do white
space and ASCII punctuation. The 61 most common other bytes of the sample
have symbols of their own; rarer ones share the last.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passlane.llm.words import row_steps, text_bytes
from passlane.sources.tables import read_table

SYMBOLS = 64
DEPTH = 3
# Texts per language that a model is grown from, on average.
SAMPLE_TEXTS = 400
UNDETERMINED = "und"


def symbol_table(data: np.ndarray) -> np.ndarray:
    """The symbol of each byte: 0 for breaks, 1 for digits, then letters by frequency."""
    table = np.zeros(256, np.uint32)
    table[48:58] = 1
    own = [*range(97, 123), *range(128, 256)]
    counts = np.bincount(data, minlength=256)
    counts[97:123] += counts[65:91]
    order = sorted(own, key=lambda b: (-counts[b], b))
    table[order] = np.minimum(np.arange(2, 2 + len(order)), SYMBOLS - 1)
    table[65:91] = table[97:123]
    return table


def context_keys(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each symbol behind the three before it, as one number; a text follows breaks."""
    keys, before = symbols.copy(), symbols
    for order in range(1, DEPTH + 1):
        shifted = np.zeros_like(before)
        shifted[1:] = before[:-1]
        shifted[starts[starts < len(shifted)]] = 0
        before = shifted
        keys |= before << np.uint32(6 * order)
    return keys


def code_lengths(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bits per symbol in one language: for all contexts of up to two symbols,
    escapes from contexts of three, and known contexts of three with their bits."""
    bits = np.full(SYMBOLS, np.log2(SYMBOLS))
    for order in range(DEPTH):
        counts = np.bincount(keys & (SYMBOLS ** (order + 1) - 1), minlength=SYMBOLS ** (order + 1))
        counts = counts.reshape(-1, SYMBOLS)
        n, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
        shorter = np.tile(bits.reshape(-1, SYMBOLS), (len(counts) * SYMBOLS // bits.size, 1))
        with np.errstate(divide="ignore", invalid="ignore"):
            bits = np.where(counts > 0, np.log2((n + kinds) / counts),
                            np.where(n > 0, np.log2((n + kinds) / np.maximum(kinds, 1)), 0) + shorter).ravel()
    known, counts = np.unique(keys, return_counts=True)
    context = known // SYMBOLS
    n = np.bincount(context, counts, minlength=SYMBOLS ** DEPTH)
    kinds = np.bincount(context, minlength=SYMBOLS ** DEPTH)
    escapes = np.log2((n + kinds) / np.maximum(kinds, 1), where=n > 0, out=np.zeros(len(n)))
    return bits, escapes, known, np.log2((n + kinds)[context] / counts)


class LanguageModels:
    """Frozen context trees of all languages, laid out for lookups by context."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        if not samples:
            return
        columns = {name: text_bytes(pa.array(samples[name], pa.large_string())) for name in self.languages}
        self.table = symbol_table(np.concatenate([d for d, _ in columns.values()]))
        trees = [code_lengths(context_keys(self.table[data], offsets[:-1])) for data, offsets in columns.values()]
        self.known = np.unique(np.concatenate([t[2] for t in trees]))
        self.shorter = np.stack([t[0] for t in trees], 1).astype(np.float32)
        self.escapes = np.stack([t[1] for t in trees], 1).astype(np.float32)
        self.bits = self.escapes[self.known // SYMBOLS] + self.shorter[self.known % SYMBOLS ** DEPTH]
        for i, (_, _, known, bits) in enumerate(trees):
            self.bits[np.searchsorted(self.known, known), i] = bits

    @cached_property
    def places(self) -> np.ndarray:
        """Row of ``bits`` for each context key, 0 where no language knows it."""
        places = np.zeros(SYMBOLS ** (DEPTH + 1), np.int32)
        places[self.known] = np.arange(1, len(self.known) + 1)
        return places

    @cached_property
    def rows(self) -> np.ndarray:
        return np.vstack([np.zeros((1, len(self.languages)), np.float32), self.bits])

    def text_bits(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Code length of each text in each language; texts must not be empty."""
        keys = context_keys(self.table[data], starts)
        places = self.places[keys]
        costs = self.rows[places]
        new = np.flatnonzero(places == 0)
        costs[new] = self.escapes[keys[new] // SYMBOLS] + self.shorter[keys[new] % SYMBOLS ** DEPTH]
        return np.add.reduceat(costs, starts, dtype=np.float64)

    def classify(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and its share of the languages' summed likelihoods, per text."""
        data, offsets = text_bytes(column)
        names = np.full(len(column), UNDETERMINED, object)
        scores = np.zeros(len(column))
        if not self.languages:
            return names.tolist(), scores
        for a, b in row_steps(offsets):
            full = a + np.flatnonzero(np.diff(offsets[a:b + 1]))
            if not len(full):
                continue
            part = data[offsets[a]:offsets[b]]
            starts = offsets[full] - offsets[a]
            letter = ((part | 32) >= 97) & ((part | 32) <= 122)
            lettered = np.add.reduceat(letter, starts, dtype=np.int64) > 0
            for i in np.flatnonzero(~lettered):
                lettered[i] = any(c.isalpha() for c in column[int(full[i])].as_py())
            bits = self.text_bits(part, starts)
            best = bits.argmin(1)
            share = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            names[full[lettered]] = np.array(self.languages, object)[best[lettered]]
            scores[full[lettered]] = share[lettered]
        return names.tolist(), scores


def learn_languages(docs: DataFrame, learn: Column, sample_texts: int = SAMPLE_TEXTS) -> LanguageModels:
    """Grow models from a random sample of the rows that ``learn`` selects.

    ``docs`` has ``doc_id, text, lang``. Of each language about
    ``sample_texts`` whole texts are drawn by a hash of their id, so the
    sample is bounded and the same in every run. Rows without text, language
    or id are not learned from.
    """
    known = docs.where(learn).where("text is not null and lang is not null and doc_id is not null")
    shares = known.groupBy("lang").agg((F.lit(float(sample_texts)) / F.count("*")).alias("share"))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_000)) / 1_000_000
    of_language = {row.lang: row.share for row in shares.collect()}  # one row per language
    chosen = F.lit(False)
    for lang, share in of_language.items():
        chosen = chosen | ((F.col("lang") == lang) & (drawn < share))
    texts: dict[str, list[str]] = {}
    for row in known.where(chosen).select("lang", "text").collect():
        texts.setdefault(row.lang, []).append(row.text)
    return LanguageModels(texts)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, judged by ``text`` alone.

    Null, empty and letterless texts, and all texts if no language was
    learned, are ``und`` with score 0; equal code lengths go to the first
    language by name. Columns named ``lang_pred`` or ``score`` are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = models.classify(batch["text"])
            yield pa.record_batch([*batch.columns, pa.array(names, pa.string()), pa.array(scores)],
                                  [*batch.schema.names, "lang_pred", "score"])

    return docs.select(*kept).mapInArrow(predict, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; every fourth, by checksum of its id, is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    turn = F.crc32(F.col("doc_id").cast("string")) % 4
    found = identify_languages(docs.select("doc_id", "text"), learn_languages(docs, turn != 2))
    return found.select("doc_id", (turn == 2).alias("held_out"), "lang_pred", "score")
