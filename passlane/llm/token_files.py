"""Training documents as binary files of token ids, with compact boundaries.

A file is a row of blocks, each closed by a line feed. A block holds
documents in ascending id order: a head, the document ids and the document
boundaries as Elias-Fano lists, then the token ids of all its documents in
one array (two bytes an id where the vocabulary allows it, else four).
Any document's offsets are one select away; no table of 64-bit offsets is
stored.

Spark writes the files through its own committer, so they can lie in any
store that Spark reaches, and a lost executor's files are written anew.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passlane.llm.elias_fano import EliasFano, encode
from passlane.llm.tokens import default_tokenizer, word_ids
from passlane.session import checkpoint_dir, materialize
from passlane.sources.tables import read_table

HEAD = struct.Struct("<8sBqQ")  # mark, bytes an id, smallest document id, token ids
MARK = b"TOKENIDS"
# A block is closed once it holds this many ids.
BLOCK_IDS = 2_000_000


class Block:
    """One block of a token file."""

    def __init__(self, data: memoryview):
        mark, width, self.first_id, n_ids = HEAD.unpack_from(data)
        if mark != MARK:
            raise ValueError("not a block of token ids")
        self.doc_ids = EliasFano(data[HEAD.size:])
        at = HEAD.size + self.doc_ids.size
        self.bounds = EliasFano(data[at:])
        at += self.bounds.size
        self.ids = np.frombuffer(data, f"<u{width}", n_ids, at)
        self.size = at + width * n_ids

    def document(self, i: int) -> np.ndarray:
        """The token ids of the block's document ``i``."""
        return self.ids[self.bounds[i]:self.bounds[i + 1]]


def pack_block(doc_ids: list[int], documents: list[np.ndarray]) -> bytes:
    ids = np.concatenate(documents)
    bounds = np.cumsum([0, *map(len, documents)])
    head = HEAD.pack(MARK, ids.itemsize, doc_ids[0], len(ids))
    apart = np.array([d - doc_ids[0] for d in doc_ids], np.uint64)
    return head + encode(apart, int(apart[-1])) + encode(bounds, len(ids)) + ids.tobytes()


def blocks_of(content: bytes) -> Iterator[Block]:
    """The blocks of a file in order."""
    data, at = memoryview(content), 0
    while at < len(data):
        block = Block(data[at:])
        yield block
        at += block.size + 1


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write every document's token ids, closed by ``end_id``, to files under ``path``.

    Files follow each other in ascending ``doc_id``. A null or empty text is
    a document of one id, the end. Rows without a ``doc_id`` cannot be looked
    up and are not written; rows that share one are written one after the
    other. Other columns are not read. Without rows no block is written.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        end = np.array([end_id], encoder.dtype)
        doc_ids, documents, held = [], [], 0

        def block() -> pa.RecordBatch:
            return pa.record_batch([pa.array([pack_block(doc_ids, documents)], pa.binary())], ["block"])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                doc_ids.append(doc_id)
                documents.append(np.concatenate([ids, end]))
                held += len(ids) + 1
                if held >= BLOCK_IDS:
                    yield block()
                    doc_ids, documents, held = [], [], 0
        if doc_ids:
            yield block()

    ordered = (docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    # The text writer puts a string's bytes down as they are and adds one line feed.
    ordered.mapInArrow(pack, "block binary").select(F.col("block").cast("string")).write.text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files under ``path``.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own
    ids, ``ids_crc32`` is the checksum of those ids as 32-bit integers.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                before = 0
                for block in blocks_of(content.as_py()):
                    bounds = block.bounds.values()
                    ids = block.ids.astype("<u4")
                    n = len(block.doc_ids)
                    yield pa.record_batch({
                        "file": pa.array([file.as_py()] * n),
                        "doc_id": block.doc_ids.values() + block.first_id,
                        "start": bounds[:-1] + before,
                        "n_tokens": np.diff(bounds),
                        "ids_crc32": np.array([zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])], np.int64),
                    })
                    before += len(ids)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    found = materialize(files.mapInArrow(
        unpack, "file string, doc_id long, start long, n_tokens long, ids_crc32 long"), "token-offsets")
    # One row per file: its place among all ids follows from the sizes of the files before it.
    earlier = Window.orderBy("first_id", "last_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    places = (found.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"),
                                        F.sum("n_tokens").alias("n"))
              .select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return found.join(places, "file").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_token_offsets(spark: SparkSession, tables_dir: str, tokenizer: str | None = None,
                           end_id: int = 2) -> DataFrame:
    """Encode all documents into token files and return what the files hold.

    The files go to a new folder beside the session's checkpoints.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer or default_tokenizer(), end_id)
    return read_token_files(spark, path)
