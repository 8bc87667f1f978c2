"""Secrets in documents, found through a trigram index of the texts.

Each rule's regular expression gives a Boolean query over trigrams that a
matching text must contain. An inverted index lists the documents of every
trigram that some query names; intersecting the lists gives each rule's
candidates, and only those are searched with the expression. Rules without
a mandatory trigram search every text. Only Spark's own functions run on
the rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passlane.llm.columns import let
from passlane.llm.trigrams import trigram_query
from passlane.sources.tables import read_table


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


#: Assignments of passwords and keys, cloud access keys, long hexadecimal runs,
#: then version-control tokens and private key heads.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
    Rule("repository", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
)
NO_SPANS = "cast(array() as array<struct<start:int,rank:int,kind:string,end:int>>)"


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``(doc_id, kinds)``: the rules whose trigram query each document satisfies."""
    queries = [(rule.kind, n, sorted(trigrams)) for rule in rules
               for n, trigrams in enumerate(trigram_query(rule.pattern))]
    wanted = sorted({t for _, _, trigrams in queries for t in trigrams})
    text = F.lower("text")
    postings = docs.select("doc_id", let(text, lambda t: F.array_compact(F.array(
        *(F.when(F.contains(t, F.lit(w)), w) for w in wanted)))).alias("found")).select(
        "doc_id", F.explode("found").alias("trigram"))
    terms = docs.sparkSession.createDataFrame(
        [(kind, n, len(trigrams), t) for kind, n, trigrams in queries for t in trigrams],
        "kind string, branch int, needed int, trigram string")
    return (postings.join(F.broadcast(terms), "trigram")  # a few rows for each rule
            .groupBy("doc_id", "kind", "branch", "needed").agg(F.count_distinct("trigram").alias("present"))
            .where("present = needed").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of a rule's matches, from left to right, in code points.

    The pieces between the matches give the places that the matches lack.
    """
    pattern = F.lit(rule.pattern)

    def place(matches: Column) -> Column:
        between = F.split(text, rule.pattern, -1)
        sized = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
        start = F.struct(F.lit(0).alias("at"), F.expr(NO_SPANS).alias("spans"))

        def step(done: Column, m: Column) -> Column:
            begin = done["at"] + m["before"]
            end = begin + m["length"]
            span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"),
                            end.alias("end"))
            return F.struct(end.alias("at"), F.when(m["size"] >= rule.least, F.concat(done["spans"], F.array(span)))
                            .otherwise(done["spans"]).alias("spans"))

        lengths = let(between, lambda gaps: let(sized, lambda own: F.transform(matches, lambda m, i: F.struct(
            F.coalesce(F.length(F.get(gaps, i)), F.lit(0)).alias("before"), F.length(m).alias("length"),
            F.length(F.get(own, i)).alias("size")))))
        return F.when(F.size(matches) > 0, F.aggregate(lengths, start, step)["spans"]).otherwise(F.expr(NO_SPANS))

    return let(F.regexp_extract_all(text, pattern, F.lit(0)), place)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in every text of ``docs(doc_id, text)``.

    Returns ``doc_id`` and ``found``: an array of ``(start, rank, kind, end)``
    ordered by start, then by the rules' order; offsets count code points and
    ``end`` is exclusive. Matches of one rule never overlap. Null and empty
    texts have none. Rows that share an id are searched each. Other columns
    are not read.
    """
    scanned = {rule.kind for rule in rules if not trigram_query(rule.pattern)}
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    chosen = candidates(docs, tuple(r for r in rules if r.kind not in scanned)).withColumnRenamed("doc_id", "found_in")
    spans = [rule_spans(F.col("text"), rule, rank) if rule.kind in scanned else
             F.when(F.array_contains("kinds", rule.kind), rule_spans(F.col("text"), rule, rank))
             .otherwise(F.expr(NO_SPANS)) for rank, rule in enumerate(rules)]
    return (docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("found_in")), "left")
            .select("doc_id", F.array_sort(F.concat(*spans)).alias("found")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts per kind, spans as text and a checksum of the three main kinds."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    main = [rule.kind for rule in RULES[:3]]
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", *map(count, main),
                        F.sha2(joined(F.filter("found", lambda s: s["kind"].isin(main))).cast("binary"), 256)
                        .alias("base_sha256"), joined(F.col("found")).alias("spans"))
