"""The corpus pipeline: every stage's decision on a few made-up documents, and odd tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from testdata import tables_dir


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(9)
    some = lambda n: " ".join(rng.choice("bcdfgl") + rng.choice("aeiou") + rng.choice("nrst") + str(i % 7) for i in range(n))
    boiler, body, passage = some(60), some(300), some(30)
    texts = {1: None, 2: "123 !!", 3: f"{some(80)}\n{boiler}", 4: f"{some(80)}\n{boiler}", 5: body,
             6: body.replace(" ", "\n", 150), 7: f"{some(50)} {passage} {some(50)}", 8: some(900), 9: some(3)}
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r.doc_id: r.text for r in docs.collect()})
    assert set(left[0]) == {3, 4, 5, 6, 7, 8, 9}
    assert boiler in left[1][3] and boiler not in left[1][4]
    assert set(left[2]) == set(left[1]) - {6}
    assert set(left[3]) == set(left[2]) - {7}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(left[3])


def test_copies_leave_no_scraps(spark):
    """Made-up documents: copies go as a whole, documents with text of their own stay."""
    line = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    article = f"Title\n{line('a', 40)}\n{line('b', 40)}\nThe end."
    verses = "\n".join([line("c", 8), *(f"verse {i} here" for i in range(9))])
    texts = {1: article, 2: article, 3: f"{line('a', 40)}\n\n \n\n{line('b', 40)}", 4: f"New title\n{line('a', 40)}",
             5: verses, 6: verses, 7: "\n".join([line("c", 8), *(f"other {i} lines" for i in range(9))]),
             8: f"{line('a', 40)}\n{line('d', 5)}", 9: "Short.", None: "No id."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("n_chars", F.length("text"))
    found = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert found == {1: article, 5: verses, 7: texts[7].split("\n", 1)[1], 8: line("d", 5), 9: "Short.", None: "No id."}


def test_odd_and_empty_tables(spark, tmp_path):
    folder = tables_dir("odd")
    assert corpus_pipeline.run(spark, folder).count() > 0
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
