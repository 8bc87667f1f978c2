"""Near-duplicate documents: SuperMinHash signatures, banding, exact checks, grouping.

A document is the set of its distinct runs of five words. Each element of a
set walks through the signature's slots in its own random order; the value
it offers a slot is its step plus a random fraction, and a slot keeps the
least value offered. Because an element's offers are spread over the slots,
estimates vary less than with independent hashes, and the walk ends at the
first step that cannot lower any slot: after one step for most texts.

Equal sets fall together first. Signatures are cut into bands; documents
that agree on a band share a bucket. Every member is compared on full sets
with the bucket's first; what is still apart after joining those links is
compared member by member, in blocks, and each block returns only the links
that join groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passlane.llm.linking import connected, in_blocks
from passlane.llm.words import U, mix, shingles, words_of
from passlane.session import materialize
from passlane.sources.tables import read_table

SHINGLE_WORDS = 5
SLOTS = 64
# Four slots a band: texts at similarity 0.85 miss all 16 bands once in 140,000 pairs.
BAND_SLOTS = 4
BLOCK = 200
# Bits of the table that picks, within a scan, the documents that share a bucket.
MEMBER_BITS = 1 << 26
SLOT_STARTS = np.arange(SLOTS, dtype=U) << U(58)


def super_minhash(elements: np.ndarray) -> np.ndarray:
    """The signature of a non-empty set, given as distinct ascending random 64-bit values.

    An element's top six bits are its first slot, the rest its fraction, so
    the first step's minima stand where each slot begins in the sorted set.
    """
    first = np.searchsorted(elements, SLOT_STARTS)
    found = elements[np.minimum(first, len(elements) - 1)]
    filled = (first < len(elements)) & (found >> U(58) == np.arange(SLOTS, dtype=U))
    signature = np.where(filled, found & U((1 << 58) - 1), ~U(0))
    if filled.all():
        return signature
    # Later steps continue each element's shuffle of the slots.
    n = len(elements)
    rows = np.arange(n)
    order = np.tile(np.arange(SLOTS, dtype=np.uint8), (n, 1))
    slot = (elements >> U(58)).astype(np.int64)
    order[rows, slot], order[:, 0] = order[:, 0], slot
    for step in range(1, SLOTS):
        draw = mix(elements + U(step))
        place = step + ((draw >> U(40)) % U(SLOTS - step)).astype(np.int64)
        slot = order[rows, place]
        order[rows, place] = order[:, step]
        np.minimum.at(signature, slot, (U(step) << U(58)) | (draw & U((1 << 58) - 1)))
        if signature.max() >> U(58) <= U(step):
            break
    return signature


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as ascending values; none without words."""
    for words in words_of(column):
        for i in range(len(words.first) - 1):
            yield np.unique(shingles(words.of(i), SHINGLE_WORDS))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights = mix(np.arange(1, SLOTS + 1, dtype=U)) | U(1)
    for batch in batches:
        sizes, marks, bands = [], [], []
        for elements in shingle_sets(batch["text"]):
            sizes.append(len(elements))
            marks.append(int(mix(elements).sum(dtype=U).view(np.int64)))
            if len(elements):
                weighted = mix(super_minhash(elements) * weights).reshape(-1, BAND_SLOTS)
                bands.append(mix(weighted.sum(1, dtype=U)).view(np.int64))
            else:
                bands.append(None)
        yield pa.record_batch({"doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()),
                               "mark": pa.array(marks, pa.int64()), "bands": pa.array(bands, pa.list_(pa.int64()))})


def membership(ids: DataFrame) -> np.ndarray:
    """A table of fixed size with a bit set for the hash of every ``doc_id`` in ``ids``."""
    place = ids.select(member_place("doc_id").alias("p"))
    found = place.groupBy(F.bitmap_bucket_number("p").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")).collect()  # 4 KB a part
    table = np.zeros(MEMBER_BITS // 8, np.uint8)
    for part, bits in found:
        table[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def member_place(column: Column | str) -> Column:
    """The place of an id's hash, counted from 1 as Spark's bitmaps do."""
    return F.pmod(F.xxhash64(column), F.lit(MEMBER_BITS)) + 1


def are_members(places: pa.Array, members: np.ndarray) -> np.ndarray:
    """Whether the bit of each place is set; also true for a few others that share a bit."""
    place = places.to_numpy() - 1
    return members[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0


def _sets(batches: Iterator[pa.RecordBatch], members: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(pa.array(are_members(batch["place"], members)))
        for start in range(0, len(batch), 500):
            some = batch.slice(start, 500)
            yield pa.record_batch({"doc_id": some["doc_id"], "elements": pa.array(
                [e.view(np.int64) for e in shingle_sets(some["text"])], pa.list_(pa.int64()))})


def common_elements(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share, through the elements that at least two of them have."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[element] > 1
    owner, element = owner[shared], np.unique(element[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    width = 4096
    for start in range(0, int(element[-1]) + 1 if len(element) else 0, width):
        a, b = np.searchsorted(element, [start, start + width])
        present = np.zeros((len(sets), width), np.float32)
        present[owner[a:b], element[a:b] - start] = 1
        common += present @ present.T
    return common


def joining_links(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between a block's members that join different groups."""
    ids, sets = group["id"].to_numpy(), group["elements"].tolist()
    sizes, common = np.array([len(s) for s in sets]), common_elements(sets)
    either = sizes[:, None] + sizes - common
    left, right = np.nonzero(np.triu(100 * common >= percent * either, 1))
    parent = {c: c for c in group["component"]}

    def root(c: int) -> int:
        while parent[c] != c:
            parent[c] = c = parent[parent[c]]
        return c

    component, links = group["component"].tolist(), []
    for x, y in zip(left.tolist(), right.tolist()):
        a, b = root(component[x]), root(component[y])
        if a != b:
            parent[a] = b
            links.append((ids[x], ids[y]))
    return pd.DataFrame(links, columns=["a", "b"])


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents linked by ``percent`` or more common shingles.

    Returns one row per row of ``docs(doc_id, text)``: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable by
    links), ``kept`` (true for that document). Null, empty and wordless texts
    have no shingles and link with nothing; a text of fewer than five words is
    one shingle; a null ``doc_id`` groups as its own and is kept. Other
    columns are not read.
    """
    texts = docs.select("doc_id", "text")
    signed = materialize(texts.mapInArrow(
        _signatures, "doc_id long, n_shingles long, mark long, bands array<long>"), "signatures")
    full = signed.where("n_shingles > 0 and doc_id is not null")
    # Written, so that joining copies back can split the shuffle partition of a large class.
    classes = materialize(full.groupBy("n_shingles", "mark").agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "classes")
    entries = materialize(classes.select("id", F.posexplode("bands").alias("band", "key")), "bands")
    heads = (entries.groupBy("band", "key").agg(F.min("id").alias("head"), F.count("*").alias("members"))
             .where("members > 1"))
    shared = materialize(entries.join(heads, ["band", "key"]), "buckets")

    # A few others pass the table too; the joins below drop their sets.
    members = membership(shared.select(F.col("id").alias("doc_id")))
    sets = materialize(texts.withColumn("place", member_place("doc_id")).mapInArrow(
        lambda batches: _sets(batches, members), "doc_id long, elements array<long>")
        .groupBy("doc_id").agg(F.first("elements").alias("elements")), "shingle-sets")
    common = F.size(F.array_intersect("x", "y"))
    to_heads = (shared.where("id != head").select("id", "head").distinct()
                .join(sets.select(F.col("doc_id").alias("id"), F.col("elements").alias("x")), "id")
                .join(sets.select(F.col("doc_id").alias("head"), F.col("elements").alias("y")), "head")
                .where(100 * common >= percent * (F.size("x") + F.size("y") - common))
                .select(F.col("id").alias("a"), F.col("head").alias("b")))
    links = materialize(to_heads, "head-links")

    # Buckets of two are settled; larger ones may still hold members of different groups.
    groups = connected(links)
    placed = (shared.where("members > 2").join(groups, "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    apart = (placed.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("band", "key"))
    rest = (in_blocks(placed.join(apart, ["band", "key"]).select("band", "key", "id", "component"),
                      ["band", "key"], "id", BLOCK)
            .join(sets.withColumnRenamed("doc_id", "id"), "id"))
    more = (rest.groupBy("band", "key", "left_block", "right_block")
            .applyInPandas(lambda g: joining_links(g, percent), "a long, b long"))
    groups = connected(links.union(more))

    copies = (full.select("doc_id", "n_shingles", "mark")
              .join(classes.select("n_shingles", "mark", "id"), ["n_shingles", "mark"])
              .join(groups, "id", "left")
              .select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id")))
    alone = signed.where("n_shingles = 0 or doc_id is null").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return copies.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that share 85 of 100 word shingles or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
