"""Benchmark passages in training documents, found by winnowed fingerprints.

Every run of a few words has a hash. Of the hashes in each sliding window of
positions only the smallest is kept, by the same rule in documents and
benchmark items, so any shared passage of window length or more leaves at
least one shared fingerprint with its place on both sides. Each such hit is
extended over the item to see which words really agree. Only Spark's own
functions run on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passlane.llm.columns import ascii_lower, let
from passlane.sources.tables import read_table

#: ASCII characters that are neither letters nor digits separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13
GRAM_WORDS = 5


def words(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def fingerprints(tokens: Column, length: int) -> Column:
    """Winnowed marks of a word array: one or more in every run of ``length`` words.

    A mark is one number, 32 bits of a hash above the 32 bits of its place:
    these compare faster than pairs, and chance hits end when extended.
    """
    gram = min(GRAM_WORDS, length)
    window = length - gram + 1

    def grams(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - gram), lambda i: F.shiftleft(
            F.xxhash64(F.lit(length), *(F.get(hashes, i + j) for j in range(gram))), 32).bitwiseOR(i.cast("long")))

    def smallest(found: Column) -> Column:
        if window == 1:
            return found
        least = F.transform(F.sequence(F.lit(0), F.size(found) - window), lambda i: F.least(
            *(F.get(found, i + j) for j in range(window))))
        # Neighbouring windows mostly keep the same hash.
        return let(least, lambda kept: F.filter(kept, lambda mark, i: (i == 0) | (
            mark != F.get(kept, i - 1))))

    return F.when(F.size(tokens) >= length, let(F.transform(tokens, lambda word: F.xxhash64(word)), lambda h: let(grams(h), smallest)))


def agreeing_spans(document: Column, item: Column, shift: Column, least: Column) -> Column:
    """Runs of at least ``least`` equal words where ``item`` is laid over ``document`` at ``shift``."""
    same = F.concat_ws("", F.transform(item, lambda word, i: F.when(
        (i + shift >= 0) & F.get(document, i + shift).eqNullSafe(word), "1").otherwise("0")))
    start = F.struct(shift.alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))

    def step(done: Column, run: Column) -> Column:
        end = done["at"] + F.length(run)
        spans = F.when(F.length(run) >= least, F.concat(done["spans"], F.array(F.struct(
            done["at"].alias("start"), end.alias("end"))))).otherwise(done["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    return F.aggregate(F.split(same, "0", -1), start, step)["spans"]


def covered(spans: Column) -> Column:
    """How many positions the spans cover together."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(F.array_sort(spans), start, lambda done, s: F.struct(
        F.greatest(done["end"], s["end"]).alias("end"),
        (done["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(done["end"], s["start"]))).alias("n")))["n"]


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of ``docs(doc_id, text)`` that repeat passages of ``benchmark(item_id, text)``.

    A passage is 13 consecutive words of an item, or the whole item where it
    is shorter. Returns per document ``doc_id``, ``n_words``, ``n_hit``
    (words inside such passages), ``item_ids`` (the items found, as sorted
    strings) and ``contaminated``: at least a twentieth of the words is hit.
    Null and wordless texts have no words and are not contaminated; wordless
    items match nothing; items without an id count for hits but are not
    listed. Other columns are not read.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("item")).where(F.size("item") > 0)
    items = items.withColumn("least", F.least(F.lit(WINDOW_WORDS), F.size("item")))
    lengths = sorted(r.least for r in items.select("least").distinct().collect())  # 13 at most
    marks = lambda tokens: F.flatten(F.array_compact(F.array(*(fingerprints(tokens, n) for n in lengths or [13]))))
    # An item answers only to the fingerprints of its own length, which the hashes contain.
    own = F.coalesce(*(F.when(F.col("least") == n, fingerprints(F.col("item"), n)) for n in lengths or [13]))
    place = F.col("mark").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")
    key = F.shiftright("mark", 32).cast("int").alias("hash")
    places = (items.select("item_id", "item", "least", F.explode(own).alias("mark"))
              .select("item_id", "item", "least", key, place.alias("item_at")))
    found = (docs.select("doc_id", let(words(F.col("text")), marks).alias("marks"))
             .select("doc_id", F.explode("marks").alias("mark"))
             .select("doc_id", key, place.alias("at")))
    hits = (found.join(places.select("hash", "item_id", "item_at", "item", "least"), "hash")
            .select(F.col("doc_id").alias("hit_doc"), F.struct(
                "item_id", (F.col("at") - F.col("item_at")).alias("shift"), "least", "item").alias("hit"))
            .groupBy("hit_doc").agg(F.collect_set("hit").alias("hits")))

    def extend(document: Column) -> Column:
        spans = F.transform(F.col("hits"), lambda hit: F.struct(
            hit["item_id"].cast("string").alias("item_id"),
            agreeing_spans(document, hit["item"], hit["shift"], hit["least"]).alias("spans")))
        return F.struct(F.size(document).cast("long").alias("n_words"),
                        F.filter(spans, lambda s: F.size(s["spans"]) > 0).alias("found"))

    n_hit = F.coalesce(covered(F.flatten(F.col("r.found.spans"))), F.lit(0)).cast("long")
    item_ids = F.coalesce(F.array_sort(F.array_distinct(F.array_compact(F.col("r.found.item_id")))),
                          F.expr("cast(array() as array<string>)"))
    return (docs.select("doc_id", "text").join(hits, F.col("doc_id").eqNullSafe(F.col("hit_doc")), "left")
            .select("doc_id", let(words(F.col("text")), extend).alias("r"))
            .select("doc_id", "r.n_words", n_hit.alias("n_hit"), item_ids.alias("item_ids"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark contamination of all documents, with a checksum of the item list."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
