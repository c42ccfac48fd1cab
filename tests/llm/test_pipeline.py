"""All stages of the corpus pipeline on a small folder of made-up documents."""

import os
import random

import pytest
from conftest import invented
from pyspark.sql import functions as F

import corpus_pipeline
from riffbase.llm import decontaminate


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(12)
    text = lambda n=80: " ".join(invented(rng, n))
    leaked = text(20)
    rows = [(i, text(), "en" if i % 2 else "de", f"web{i % 3}") for i in range(60)]
    rows += [(100, rows[4][1], "de", "web1"), (101, rows[5][1] + " end", None, "web2")]  # copies
    rows += [(102, f"{text()} {leaked} {text()}", "en", "web0"), (103, None, "en", "web0"), (104, "12 $$", "en", "web0"), (105, text(), None, None)]
    folder = str(tmp_path)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.withColumn("n_chars", F.length("text")).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept, docs = {}, spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        result = spark.read.parquet(path)
        if name != "token_files":
            assert result.columns == docs.columns
        docs, kept[name] = result, {r.doc_id for r in result.select("doc_id").collect()}
    clean = {*range(60), 105}
    assert kept["language"] == clean | {100, 101, 102}
    assert kept["near_duplicates"] == clean | {102}
    assert kept["decontamination"] == clean
    assert kept["mixture"] <= clean and kept["mixture"]
    assert kept["token_files"] == kept["mixture"]
    assert corpus_pipeline.run(spark, folder).count() == docs.count()


def test_only_documents_with_a_benchmark_passage_go(spark, docs, texts):
    part = " ".join(texts[5].split()[10:25])
    left = decontaminate.without_contaminated(docs, spark.createDataFrame([(1, part)], "item_id int, text string"))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(d for d in [*texts, 0] if d != 5)
