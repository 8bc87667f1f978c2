"""Removal of repeated lines by an exact set-similarity join.

A line is the set of its runs of five words. Its tokens are ordered by how
rare they are in the corpus, so two lines that share at least the wanted
part of their tokens must also share one within a short prefix. Only prefix
tokens are indexed; lengths and positions rule out most pairs that meet
there, and the rest are checked on full sets. Of lines that match, the
first in document order stays.

Index entries travel packed: each task sorts its entries by token and sends
every owner of a token range one array.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passlane.llm.linking import in_blocks
from passlane.llm.near_duplicates import are_members, common_elements, member_place, membership
from passlane.llm.words import U, Words, mix, words_of
from passlane.session import materialize
from passlane.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
# Token frequencies are kept per bucket of token hashes.
FREQUENCY_BUCKETS = 1 << 22
PART = 1 << 16
LINES_PER_PACK = 400_000
BLOCK = 200
# So many lines of similar length are looked at for a possible match before full sets are compared.
NEIGHBOURS = 32
ENTRY = np.dtype([("token", "<u8"), ("doc_id", "<i8"), ("line", "<i4"), ("size", "<i4"), ("at", "<i4"), ("mark", "<u8")])


def line_tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all lines and the line of each; lines under five words have none."""
    n = len(words.hashes) - SHINGLE_WORDS + 1
    if n <= 0:
        return np.zeros(0, U), np.zeros(0, np.int64)
    line = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    inside = line[:n] == line[SHINGLE_WORDS - 1:]
    total = np.zeros(n, U)
    for i in range(SHINGLE_WORDS):
        total = (total + words.hashes[i:i + n]) * U(0xD6E8FEB86659FD93)
        total ^= total >> U(32)
    return mix(total)[inside], line[:n][inside]


def lines_of(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines of the texts, with the row and the number in the row of each."""
    split = pc.split_pattern(column.cast(pa.large_string()).fill_null(""), "\n")
    counts = pc.list_value_length(split).to_numpy()
    row = np.repeat(np.arange(len(column)), counts)
    return split.flatten(), row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)


def token_frequencies(docs: DataFrame) -> np.ndarray:
    """How often each bucket of tokens occurs in the corpus, in half binary orders of magnitude.

    The table's size is fixed. A token stands out once it makes up a few
    times more than an even share of all tokens, whatever the corpus size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCY_BUCKETS, np.uint32)
        for batch in batches:
            for words in words_of(lines_of(batch["text"])[0]):
                np.add.at(total, (line_tokens(words)[0] % U(FREQUENCY_BUCKETS)).astype(np.int64), np.uint32(1))
        for part in range(FREQUENCY_BUCKETS // PART):
            own = total[part * PART:(part + 1) * PART]
            found = np.flatnonzero(own)
            if len(found):
                yield pa.record_batch({"part": pa.array([part], pa.int32()),
                                       "buckets": pa.array([found.astype("<u2").tobytes()], pa.binary()),
                                       "counts": pa.array([own[found].astype("<u4").tobytes()], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.ones(PART))
        for batch in batches:
            for part, buckets, counts in zip(*(batch[c].to_pylist() for c in ("part", "buckets", "counts"))):
                totals[part][np.frombuffer(buckets, "<u2")] += np.frombuffer(counts, "<u4")
        for part, total in totals.items():
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "orders": pa.array(
                [(2 * np.log2(total)).astype(np.uint8).tobytes()], pa.binary())})

    parts = (docs.select("text").mapInArrow(count, "part int, buckets binary, counts binary").repartition("part")
             .mapInArrow(add, "part int, orders binary"))
    orders = np.zeros(FREQUENCY_BUCKETS, np.uint8)
    for row in materialize(parts, "token-frequencies").collect():  # one byte per bucket
        orders[row.part * PART:(row.part + 1) * PART] = np.frombuffer(row.orders, np.uint8)
    return np.minimum(orders, 63)


def ordered_tokens(words: Words, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct tokens of each line, rarest first: the frequency leads the token's own bits."""
    tokens, line = line_tokens(words)
    tokens = (frequencies[(tokens % U(FREQUENCY_BUCKETS)).astype(np.int64)].astype(U) << U(58)) | (tokens >> U(6))
    order = np.lexsort((tokens, line))
    tokens, line = tokens[order], line[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (line[1:] != line[:-1])
    return tokens[new], line[new]


def prefix_entries(batch: pa.RecordBatch, frequencies: np.ndarray) -> np.ndarray:
    """Index entries of the prefixes of all lines in a batch."""
    lines, row, number = lines_of(batch["text"])
    doc_ids, out = batch["doc_id"].to_numpy(), []
    for words in words_of(lines):
        tokens, line = ordered_tokens(words, frequencies)
        if not len(tokens):
            continue
        heads = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
        size = np.diff(np.append(heads, len(line)))
        marks = np.repeat(np.add.reduceat(mix(tokens), heads), size)
        at, size = np.arange(len(line)) - np.repeat(heads, size), np.repeat(size, size)
        kept = at < size - -(-PERCENT * size // 100) + 1
        entries = np.zeros(kept.sum(), ENTRY)
        place = words.row + line[kept]
        for name, values in (("token", tokens[kept]), ("doc_id", doc_ids[row[place]]), ("line", number[place]),
                             ("size", size[kept]), ("at", at[kept]), ("mark", marks[kept])):
            entries[name] = values
        out.append(entries)
    return np.concatenate(out) if out else np.zeros(0, ENTRY)


def equal_lines(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by token and split off entries whose line equals an earlier one under the same token."""
    entries = entries[np.lexsort((entries["line"], entries["doc_id"], entries["mark"], entries["size"], entries["token"]))]
    same = np.zeros(len(entries), bool)
    same[1:] = np.logical_and.reduce([entries[c][1:] == entries[c][:-1] for c in ("token", "size", "mark")])
    heads = np.maximum.accumulate(np.where(same, 0, np.arange(len(entries))))
    later = same & np.logical_or.reduce([entries[c] != entries[c][heads] for c in ("doc_id", "line")])
    return entries[~same], entries[later]


def may_match(entries: np.ndarray) -> np.ndarray:
    """Whether a line can match another under the same token, given entries in order of token and size.

    Lines have at most the shorter part before and the shorter part after a
    shared token in common. Lines with more neighbours of similar length than
    are looked at count as possible matches.
    """
    token, size, at = entries["token"], entries["size"].astype(np.int64), entries["at"]
    found, left = np.zeros(len(entries), bool), np.arange(len(entries))
    for by in range(1, NEIGHBOURS + 1):
        left = left[left + by < len(entries)]
        left = left[(token[left] == token[left + by]) & (100 * size[left] >= PERCENT * size[left + by])]
        right = left + by
        common = np.minimum(at[left], at[right]) + np.minimum(size[left] - at[left], size[right] - at[right])
        match = 100 * common >= PERCENT * (size[left] + size[right] - common)
        found[left[match]] = found[right[match]] = True
    found[left] = found[left + NEIGHBOURS] = True
    return found


def packed(entries: np.ndarray) -> bytes:
    """The first bytes of all entries, then the second ones and so on: high bytes are mostly alike and compress well."""
    return np.ascontiguousarray(entries).view(np.uint8).reshape(-1, ENTRY.itemsize).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(ENTRY.itemsize, -1).T).reshape(-1).view(ENTRY)


def _rows(entries: np.ndarray, settled: bool) -> pa.RecordBatch:
    columns = {name: entries[name].copy() for name in ("doc_id", "line", "size", "at")}
    return pa.record_batch({"token": entries["token"].astype(np.int64), **columns,
                            "settled": np.full(len(entries), settled)})


ROWS = "token long, doc_id long, line int, size int, at int, settled boolean"


def shared_prefixes(docs: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """Lines that may match another under a prefix token; ``settled`` ones equal an earlier line."""
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def send() -> Iterator[pa.RecordBatch]:
            # Copies within the task are settled here, so a common line travels once per pack.
            together = np.concatenate(held)
            held.clear()
            entries, later = equal_lines(together)
            del together
            later = later[later["at"] == 0]
            owner = ((mix(entries["token"]) >> U(32)) * U(ranges) >> U(32)).astype(np.int64)
            order = np.argsort(owner, kind="stable")
            edges = np.searchsorted(owner[order], np.arange(ranges + 1))
            for r, (a, b) in enumerate(zip(edges, edges[1:])):
                packs = [(s, packed(e)) for s, e in ((False, entries[order[a:b]]), (True, later[r::ranges])) if len(e)]
                if packs:
                    settled, data = zip(*packs)
                    yield pa.record_batch({"owner": pa.array([r] * len(packs), pa.int32()), "settled": pa.array(settled),
                                           "entries": pa.array(data, pa.binary())})

        for batch in batches:
            for start in range(0, len(batch), 1000):
                held.append(prefix_entries(batch.slice(start, 1000), frequencies))
                n += len(held[-1])
                if n > 8 * LINES_PER_PACK:
                    yield from send()
                    n = 0
        if n:
            yield from send()

    def meet(group: pa.Table) -> pa.Table:
        settled = group["settled"].to_numpy()
        packs = [unpacked(e.as_py()) for e in group["entries"]]
        done = [p for p, s in zip(packs, settled) if s]
        entries, later = equal_lines(np.concatenate([np.zeros(0, ENTRY), *(p for p, s in zip(packs, settled) if not s)]))
        return pa.Table.from_batches([_rows(entries[may_match(entries)], False), _rows(np.concatenate([later[later["at"] == 0], *done]), True)])

    return (docs.select("doc_id", "text").where("doc_id is not null")
            .mapInArrow(pack, "owner int, settled boolean, entries binary").groupBy("owner").applyInArrow(meet, ROWS))


def _line_sets(batches: Iterator[pa.RecordBatch], frequencies: np.ndarray, members: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines, row, number = lines_of(batch["text"])
        chosen = are_members(batch["places"].flatten(), members)
        doc_ids, row, number = batch["doc_id"].to_numpy(), row[chosen], number[chosen]
        for words in words_of(lines.filter(pa.array(chosen))):
            tokens, line = ordered_tokens(words, frequencies)
            place = words.row + np.arange(len(words.first) - 1)
            edges = np.searchsorted(line, np.arange(len(words.first)))
            yield pa.record_batch({"doc_id": doc_ids[row[place]], "line": number[place].astype(np.int32), "elements": pa.array(
                [tokens[a:b].view(np.int64) for a, b in zip(edges, edges[1:])], pa.list_(pa.int64()))})


def _later_matches(group: pd.DataFrame) -> pd.DataFrame:
    """Lines of a block that match an earlier one."""
    group = group.sort_values(["doc_id", "line"])
    sets = group["elements"].tolist()
    sizes, common = np.array([len(s) for s in sets]), common_elements(sets)
    match = np.tril(100 * common >= PERCENT * (sizes[:, None] + sizes - common), -1).any(1)
    return group.loc[match, ["doc_id", "line"]]


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, line)`` of every line that matches an earlier one, lines counted from 0."""
    frequencies = token_frequencies(docs)
    shared = materialize(shared_prefixes(docs, frequencies), "shared-lines")
    equal = shared.where("settled").select("doc_id", "line")
    near = shared.where("not settled").select("token", "size", "at", F.struct("doc_id", "line").alias("id"))
    heads = near.groupBy("token").agg(F.min(F.struct("id", "size", "at")).alias("head"), F.count("*").alias("members"),
                                      F.bit_xor(F.xxhash64("id")).alias("member_mark"))
    met = materialize(near.join(heads, "token"), "met-lines")
    # The scan picks the lines by a table of fixed size, so texts are not shuffled; the joins below drop chance hits.
    members = membership(met.select(F.xxhash64("id.doc_id", "id.line").alias("doc_id")))
    line_feeds = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    places = F.transform(F.sequence(F.lit(0), line_feeds), lambda i: member_place(F.xxhash64("doc_id", i)))
    sets = materialize(docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
                       .withColumn("places", places).mapInArrow(
        lambda b: _line_sets(b, frequencies, members), "doc_id long, line int, elements array<long>")
        .dropDuplicates(["doc_id", "line"]), "line-sets").select(F.struct("doc_id", "line").alias("id"), "elements")

    def enough(common: Column, a: Column, b: Column) -> Column:
        return 100 * common >= PERCENT * (a + b - common)

    size, at = F.col("head.size"), F.col("head.at")
    # After the shared token, at most the shorter rest can be common too.
    possible = enough(F.least("size", size), F.col("size"), size) & enough(
        F.least("at", at) + F.least(F.col("size") - F.col("at"), size - at), F.col("size"), size)
    to_heads = (met.where(F.col("id") != F.col("head.id")).where(possible)
                .select("id", F.col("head.id").alias("first")).distinct()
                .join(sets.withColumnRenamed("elements", "x"), "id")
                .join(sets.select(F.col("id").alias("first"), F.col("elements").alias("y")), "first")
                .where(enough(F.size(F.array_intersect("x", "y")), F.size("x"), F.size("y"))))
    found = materialize(to_heads.select("id").distinct(), "later-lines")
    # Lines not settled by the first of their token may still match another.
    open_tokens = materialize(
        met.where("members > 2").where(F.col("id") != F.col("head.id")).join(found, "id", "left_anti")
        # Tokens with the same lines need one comparison.
        .groupBy("members", "member_mark").agg(F.min("token").alias("token")), "open-tokens")
    # Several tokens share a group of about a block; comparing more lines than needed does no harm.
    groups = -(-(open_tokens.agg(F.sum("members")).first()[0] or 1) // BLOCK)
    rest = (met.join(open_tokens.select("token"), "token")
            .select(F.pmod(F.xxhash64("token"), F.lit(groups)).alias("group"), "id").distinct())
    others = (in_blocks(rest, ["group"], "id", BLOCK).join(sets, "id")
              .select("group", "left_block", "right_block", "id.doc_id", "id.line", "elements")
              .groupBy("group", "left_block", "right_block").applyInPandas(_later_matches, "doc_id long, line int"))
    return equal.union(found.select("id.doc_id", "id.line")).union(others).distinct()


def split_by_id(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` whose ``doc_id`` may be in ``ids``, and the others, told apart within the scan.

    Only the ids' hashes are sent to Python, not the texts.
    """
    members = membership(ids)

    def pick(place: pd.Series) -> pd.Series:
        return pd.Series(are_members(pa.array(place), members))

    inside = F.pandas_udf(pick, "boolean")(member_place(F.col("doc_id").cast("long")))
    return docs.where(inside), docs.where(~inside)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Drop from ``text`` every line that shares 80 of 100 five-word runs or more with an earlier line.

    Earlier means a smaller ``doc_id``, then a smaller line number. All
    columns stay; ``n_removed`` is added (and replaced if present). Lines of
    fewer than five words always stay, null texts stay null, and rows without
    an id are left as they are. Rows that repeat an id count as one document.
    """
    gone = materialize(repeated_lines(docs).groupBy(F.col("doc_id").alias("gone_from")).agg(
        F.collect_list("line").alias("gone_lines")), "repeated-lines")
    kept = F.array_join(F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("gone_lines", i)), "\n")
    columns = [c for c in docs.columns if c != "n_removed"]
    # Only texts that lose lines travel to the join.
    touched, whole = split_by_id(docs.select(*columns), gone.select(F.col("gone_from").alias("doc_id")))
    joined = touched.join(gone, touched["doc_id"] == F.col("gone_from"), "left")
    text = F.when(F.col("gone_lines").isNull(), F.col("text")).otherwise(kept).alias("text")
    removed = F.when(F.col("gone_lines").isNull(), 0).otherwise(F.size("gone_lines")).cast("long").alias("n_removed")
    return joined.select(*(text if c == "text" else touched[c] for c in columns), removed).union(
        whole.withColumn("n_removed", F.lit(0).cast("long")))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that an earlier document or line already has."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
