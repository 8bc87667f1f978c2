"""Packing documents into training windows that keep a wanted mixture of sources.

Deficit round-robin: every source is a queue of tokens. In each round a queue
earns its share of one window as credit; once the credit covers a turn of
tokens, the turn is served, and what is left over or missing is carried into
the next round. Served turns lie end to end, and every window takes the next
``capacity`` tokens, so no window is padded.

What a queue has earned and been served by a given round follows from its
share alone. A task that fills a far-off range of rounds therefore knows the
deficits that it takes over, and all ranges are filled at the same time. A
range holds about the same number of tokens of any corpus, whatever the
size of its largest source.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passlane.llm.tokens import default_tokenizer, word_ids
from passlane.session import materialize
from passlane.sources.tables import read_table

# Tokens served at a time: no queue is ever further behind its share.
TURN = 128
TOKENS_PER_RANGE = 1 << 21
QUEUED = "queue string, part int, place long, doc_id long, doc_tokens long, ids binary"
QUEUE = "queue_key long, queue_tokens long, phase double, pace double"
DEALT = f"range long, place long, {QUEUE}, doc_id long, doc_tokens long, start long, length long, ids binary"
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def binary_column(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    """A binary column whose row ``i`` is ``data[edges[i]:edges[i + 1]]``."""
    offsets = (edges * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def token_array(column: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """The tokens of all rows of a binary column in one array."""
    edges = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[edges[0]:edges[-1]]
    return data.view(f"<u{len(data) // lengths.sum()}")


def queue_tokens(docs: DataFrame, tokenizer: str, end_id: int, queue: str) -> DataFrame:
    """Every document's token ids with its place in its queue among those of the same task."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        end = np.array([end_id], encoder.dtype)
        part, filled = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            places, documents = [], []
            for name, ids in zip(batch["queue"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                documents += [ids, end]
                places.append(filled[name])
                filled[name] += len(ids) + 1
            if documents:
                sizes = np.array([len(ids) + 1 for ids in documents[::2]])
                yield pa.record_batch({
                    "queue": batch["queue"], "part": np.full(len(sizes), part, np.int32), "place": pa.array(places, pa.int64()),
                    "doc_id": batch["doc_id"], "doc_tokens": sizes,
                    "ids": binary_column(np.concatenate(documents), np.append(0, np.cumsum(sizes)))})

    return docs.select(F.coalesce(F.col(queue).cast("string"), F.lit("")).alias("queue"),
                       F.col("doc_id").cast("long"), "text").mapInArrow(encode, QUEUED)


class Rounds:
    """When the tokens of each queue are served.

    Time runs so that a queue of pace ``p`` has earned ``p * t`` tokens at
    time ``t``. ``times`` and ``tokens`` give all queues' tokens served by
    then; they bend where a queue runs dry and the others fill its part.
    """

    def __init__(self, times: np.ndarray, tokens: np.ndarray, capacity: int, turn: int):
        self.times, self.tokens, self.capacity, self.turn = times, tokens, capacity, turn

    def turns(self, rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Cut rows into turns: the row, place in the row, length and round of each."""
        place, lengths, total, phase, pace = (
            rows[c].to_numpy() for c in ("place", "length", "queue_tokens", "phase", "pace"))
        first = place // self.turn
        counts = (place + lengths - 1) // self.turn - first + 1
        row = np.repeat(np.arange(len(place)), counts)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + first[row]) * self.turn
        end = np.minimum(start + self.turn, total[row])
        # Queues start with different credit, so small ones do not all wait for the same round.
        needed = end - phase[row] * (end - start)
        served = np.interp(needed / pace[row], self.times, self.tokens) // self.capacity
        start, end = np.maximum(start, place[row]), np.minimum(end, (place + lengths)[row])
        return row, start - place[row], end - start, served.astype(np.int64)


def mixture_clock(queues: list[tuple[int, float]]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens served by the times at which a queue of ``(tokens, pace)`` runs dry."""
    times = np.unique([0.0, *(n / pace for n, pace in queues)])
    return times, sum((np.minimum(n, pace * times) for n, pace in queues), np.zeros(len(times)))


def sequence_edges(total: int, capacity: int) -> np.ndarray:
    """Borders of the sequences that hold ``total`` tokens: full ones, then powers of two."""
    rest = total % capacity
    last = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
    return np.cumsum([0, *[capacity] * (total // capacity), *last])


def deal_rounds(batches: Iterator[pa.RecordBatch], rounds: Rounds, per_range: int) -> Iterator[pa.RecordBatch]:
    """Cut documents where the next turn belongs to another range of rounds."""
    for batch in batches:
        if not len(batch):
            continue
        row, start, length, served = rounds.turns(batch)
        own = served // per_range
        heads = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (own[1:] != own[:-1])))
        row, start, length = row[heads], start[heads], np.add.reduceat(length, heads)
        tokens = token_array(batch["ids"], batch["length"].to_numpy())
        whole = batch.drop_columns(["place", "start", "length", "ids"]).take(pa.array(row))
        yield pa.record_batch({
            "range": own[heads], "place": batch["place"].to_numpy()[row] + start,
            **{name: whole[name] for name in whole.schema.names},
            "start": start, "length": length, "ids": binary_column(tokens, np.append(0, np.cumsum(length)))
        }).select([field.split()[0] for field in DEALT.split(", ")])


def fill_windows(rows: pa.Table, rounds: Rounds) -> pa.Table:
    """Serve one range of rounds and cut what is served into sequences."""
    rows = rows.combine_chunks().to_batches()[0]
    row, start, length, served = rounds.turns(rows)
    order = np.lexsort((rows["place"].to_numpy()[row] + start, rows["queue_key"].to_numpy()[row], served))
    row, start, length = row[order], start[order], length[order]
    begins = np.cumsum(length) - length
    edges = sequence_edges(int(length.sum()), rounds.capacity)
    cuts = np.union1d(begins, edges[:-1])
    turn, sequence = np.searchsorted(begins, cuts, "right") - 1, np.searchsorted(edges, cuts, "right") - 1
    row, start = row[turn], start[turn] + cuts - begins[turn]
    length = np.diff(np.append(cuts, edges[-1]))
    # Turns of one document that follow each other in a sequence are one piece.
    heads = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (sequence[1:] != sequence[:-1])
                                     | (start[1:] != start[:-1] + length[:-1])))
    row, start, sequence, cuts = row[heads], start[heads], sequence[heads], cuts[heads]
    length = np.add.reduceat(length, heads)

    own = rows["length"].to_numpy()
    tokens = token_array(rows["ids"], own)
    source = np.repeat((np.cumsum(own) - own)[row] + start - cuts, length) + np.arange(edges[-1])
    return pa.table({
        "doc_id": rows["doc_id"].take(pa.array(row)), "start": rows["start"].to_numpy()[row] + start, "length": length,
        "doc_tokens": rows["doc_tokens"].to_numpy()[row],
        "sequence_id": (rows["range"][0].as_py() << 32) + sequence, "offset": cuts - edges[sequence],
        "ids": binary_column(tokens[source].astype("<u4"), np.append(cuts, edges[-1]))})


def mix_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 1024, queue: str = "source",
                  shares: dict[str, float] | None = None, turn: int = TURN,
                  tokens_per_range: int = TOKENS_PER_RANGE) -> DataFrame:
    """Pack all tokens of all documents into sequences of ``capacity`` tokens with a steady mixture.

    ``queue`` names the column whose values are mixed (null counts as an
    empty name). ``shares`` sets the part of some of them in every window;
    the others, and all by default, have the part that they have of all
    tokens. When a queue runs dry, the others fill its part.

    Returns one row per piece of a document: ``doc_id, start, length,
    doc_tokens``, its ``sequence_id`` and ``offset`` there, and its token
    ``ids`` as little-endian 32-bit integers. The few last tokens of a range
    of rounds fill shorter sequences, each a power of two long. A null or
    empty text is one token, the end. Repeated rows are packed each; a null
    ``doc_id`` stays null. Other columns are not read.
    """
    tokens = materialize(queue_tokens(docs, tokenizer, end_id, queue), "queue-tokens")
    parts = tokens.groupBy("queue", "part").agg(F.sum("doc_tokens").alias("n"))
    # One row per queue and task that read some of it.
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = materialize(parts.select(
        "queue", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy("queue")).alias("queue_tokens")), "queue-places")
    shares = shares or {}
    sizes = places.groupBy("queue").agg(F.first("queue_tokens").alias("n"))
    listed = {r.queue: r.n for r in sizes.where(F.col("queue").isin(list(shares))).collect()}
    rest, room = (sizes.agg(F.sum("n")).first()[0] or 0) - sum(listed.values()), 1 - sum(shares.values())
    if room < 0 or (rest and room < 1e-9):
        raise ValueError("the shares leave no room for the other queues")
    rounds = Rounds(*mixture_clock([(n, shares[name]) for name, n in listed.items()] + [(rest, room)] * (rest > 0)),
                    capacity, turn)
    pace = F.col("queue_tokens") * room / max(rest, 1)
    for name, share in shares.items():
        pace = F.when(F.col("queue") == name, share).otherwise(pace)
    key = F.xxhash64("queue")
    queues = places.select("queue", "part", "before", key.alias("queue_key"), "queue_tokens",
                           (F.pmod(key, F.lit(9973)) / 9973).alias("phase"), pace.cast("double").alias("pace"))
    placed = tokens.join(queues, ["queue", "part"]).select(
        (F.col("place") + F.col("before")).alias("place"), "queue_key", "queue_tokens", "phase", "pace", "doc_id",
        "doc_tokens", F.lit(0).cast("long").alias("start"), F.col("doc_tokens").alias("length"), "ids")
    per_range = max(1, tokens_per_range // capacity)
    return (placed.mapInArrow(lambda batches: deal_rounds(batches, rounds, per_range), DEALT)
            .groupBy("range").applyInArrow(lambda rows: fill_windows(rows, rounds), PIECES))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into windows of 1024 tokens, each with the corpus's mixture of sources."""
    pieces = mix_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
