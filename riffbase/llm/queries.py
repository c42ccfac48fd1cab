"""The training-data jobs over the tables of a folder, with production parameters.

Each function takes the session and the folder that holds the tables as
``<name>.parquet`` and returns one result table over all rows. ``TOKENIZER_DIR``
names the folder of tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riffbase.llm import (
    credentials,
    decontaminate,
    filter_audit,
    jaccard,
    language,
    licenses,
    mixture,
    neighbours,
    passages,
    perplexity,
    repeats,
    tokens,
)
from riffbase.session import materialise, run_folder
from riffbase.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def fold_of(column: str, folds: int) -> Column:
    """A row's fold from its id alone, so that it never changes with the data."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of benchmark items."""
    hits = decontaminate.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s["last"] - s["first"]).cast("long")
    return hits.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "spans",
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents to token files and return their index with checksums."""
    path = run_folder(spark, "token_files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens.write_token_files(_table(spark, folder, "documents"), path, tokenizer, end_id=2)
    return tokens.token_checksums(spark, path)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document; a fifth of the documents is held out of training."""
    docs = _table(spark, folder, "documents").withColumn("held_out", fold_of("doc_id", 5) == 0)
    profiles = language.learn_profiles(docs.where(~F.col("held_out")))
    found = language.identify_language(docs, profiles)
    return found.select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "shares")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License names, notices and whole licenses that each document carries. The columns of the
    base count the names of three licenses alone."""
    found = licenses.scan_licenses(_table(spark, folder, "documents"))
    found = found.withColumn("base", F.filter("phrases", lambda p: p["label"].isin(*licenses.PHRASES)))
    places = F.col("base.first")
    base, others = F.array_distinct("base.label"), F.array_union("phrases.label", "notices.label")
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("base").cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(others), ",").alias("labels"),
        F.when(F.size("phrases") > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max("notices.containment"), F.lit(0.0))).alias("score"),
        "notices",
    )


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document; a tenth of the documents is held out of training."""
    docs = _table(spark, folder, "documents")
    scored = perplexity.score_documents(docs, docs.where(fold_of("doc_id", 10) != 0))
    return scored.withColumn("held_out", fold_of("doc_id", 10) == 0)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched among all."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.search_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def source_levels() -> list[Column]:
    """Domain, language and source of a document. The tables name no domain; it is the
    source's name without its number."""
    return [F.regexp_replace("source", r"\d+$", ""), F.col("lang"), F.col("source")]


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents chosen so that languages, and sources within a language, weigh alike."""
    mixed = mixture.mix_sources(_table(spark, folder, "documents"), source_levels())
    domain, lang, source = (F.col("path")[i] for i in range(3))
    return mixed.select("row.doc_id", "epoch", "n_tokens", domain.alias("domain"), lang.alias("lang"), source.alias("source"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of 0.85 over 4-word shingles."""
    return jaccard.link_documents(_table(spark, folder, "documents"), k=4, percent=85)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages of 50 or more words that stand in other documents too."""
    ranges = repeats.repeated_passages(_table(spark, folder, "documents"), min_words=50)
    span = F.struct("first", "last")
    found = ranges.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.when(~F.col("later"), span))).alias("kept_spans"),
        F.array_sort(F.collect_list(F.when(F.col("later"), span))).alias("removable_spans"),
        F.sum(F.when(F.col("later"), F.col("last") - F.col("first")).otherwise(0)).cast("long").alias("n_removable"),
    )
    return found


def similar_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of documents with passages of 50 or more words that are at least 80 % alike, and
    the class of each; members of a class are alike even where they are no pair."""
    found = passages.passage_classes(materialise(passages.fuzzy_passages(_table(spark, folder, "documents"), min_words=50, similarity=0.8)))
    return found.withColumnsRenamed({"a": "doc_id", "b": "other_doc_id", "first_a": "first", "last_a": "last", "first_b": "other_first", "last_b": "other_last"})


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove per source, in every order."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, from a ledger that this run begins."""
    found = credentials.scan_versions(_table(spark, folder, "documents"), run_folder(spark, "secret_ledger"))
    kinds = F.array(*[F.lit(r.kind) for r in credentials.RULES])
    ranked = F.transform("spans", lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]).alias("rank"), s["end"], s["kind"]))
    found = found.withColumn("spans", F.array_sort(ranked))
    base = F.filter("spans", lambda s: s["rank"] <= 3)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), "blob")
