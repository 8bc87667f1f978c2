"""Packing tokenized documents into training sequences of fixed length.

Hierarchical best fit: items are dealt at random over tasks, each task packs
its share by best fit, largest first, and gives out the bins that are nearly
full. The underfull bins go on as items of the next round, which deals them
over fewer tasks. Rounds end when one task held all items or when a round
hardly joined any. A task never holds more than its share, whatever the size
of the corpus, and a bin carries its members, at most one per token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passlane.llm.tokens import default_tokenizer, word_ids
from passlane.session import materialize
from passlane.sources.tables import read_table

ITEMS_PER_TASK = 16_000
# A bin that lacks less than this share of its capacity is nearly full.
NEARLY_FULL = 1 / 256
# A round that joins less than this share of its items is the last.
WORTHWHILE = 0.002
MEMBER = "struct<doc_id:long,piece:int,start:long,length:long,ids_crc32:long,offset:long>"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of each text plus ``end_id``, cut only where longer than ``capacity``.

    All pieces of a long document but the first are full. Returns
    ``doc_id, piece, start, length, ids_crc32``; a null text counts as empty.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                ids = np.append(ids.astype("<u4"), np.uint32(end_id))
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b]))
                         for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"]) if rows else batch.slice(0, 0)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Put items, largest first, into the fullest bin that still takes them.

    Open bins are kept by room left; a bit mask of the rooms in use gives the
    smallest sufficient one.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins: list[list[int]] = []
    rooms = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            found = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[found].append(item)
        else:
            room, found = capacity, len(bins)
            bins.append([item])
        left = room - size
        if left:
            by_room[left].append(found)
            rooms |= 1 << left
    return bins


def _join_items(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Pack one task's items and return the bins with their members' new offsets."""
    items = pa.Table.from_batches(batches)
    if not items.num_rows:
        return
    items = items.combine_chunks()
    sizes = items["size"].to_numpy()
    bins = best_fit(sizes, capacity)
    order = np.concatenate([np.array(b) for b in bins])
    lengths = np.array([len(b) for b in bins])
    first = np.cumsum(lengths) - lengths
    before = np.cumsum(sizes[order]) - sizes[order]
    before -= np.repeat(before[first], lengths)
    members = items["members"].combine_chunks().take(pa.array(order))
    counts = np.diff(members.offsets.to_numpy())
    flat = members.flatten()
    columns = {f.name: flat.field(f.name) for f in flat.type}
    columns["offset"] = pa.array(columns["offset"].to_numpy() + np.repeat(before, counts))
    ends = np.cumsum(np.add.reduceat(counts, first))
    packed = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                      pa.StructArray.from_arrays(columns.values(), names=columns))
    for at in range(0, len(bins), 1000):
        yield pa.record_batch({"size": np.add.reduceat(sizes[order], first)[at:at + 1000],
                               "members": packed[at:at + 1000]})


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign pieces (``doc_id, piece, start, length, ids_crc32``) to sequences.

    Adds ``sequence_id`` and ``offset``; the pieces of a sequence lie end to
    end from offset 0. Lengths must lie between 1 and ``capacity``.
    """
    pieces = materialize(pieces, "pieces")
    items = pieces.select(F.col("length").alias("size"), F.array(
        F.struct("doc_id", "piece", "start", "length", "ids_crc32", F.lit(0).cast("long").alias("offset"))
    ).alias("members"))
    almost = capacity - int(capacity * NEARLY_FULL)
    done = [items.where(F.col("size") >= almost)]
    left = items.where(F.col("size") < almost)
    count, turn = left.count(), 0
    while count:
        tasks = -(-count // ITEMS_PER_TASK)
        dealt = left.repartition(tasks, F.xxhash64("members", F.lit(turn)))
        bins = materialize(dealt.mapInArrow(lambda b: _join_items(b, capacity),
                                            f"size long, members array<{MEMBER}>"), "bins")
        full, left = bins.where(F.col("size") >= almost), bins.where(F.col("size") < almost)
        joined = count - bins.count()
        done.append(full)
        count, turn = left.count(), turn + 1
        if tasks == 1 or joined < WORTHWHILE * count:
            done.append(left)
            break
    sequences = done[0]
    for more in done[1:]:
        sequences = sequences.union(more)
    return (sequences.withColumn("sequence_id", F.monotonically_increasing_id())
            .select("sequence_id", F.explode("members").alias("m"))
            .select("m.doc_id", "m.piece", "m.start", "m.length", "m.ids_crc32", "sequence_id", "m.offset"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Pack whole documents into as few sequences of ``capacity`` tokens as best fit finds.

    Null and empty texts are documents of one token, the end. Repeated rows
    are packed each; a null ``doc_id`` stays null. Other columns are not read.
    """
    return pack_pieces(token_pieces(docs, tokenizer, end_id, capacity), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
