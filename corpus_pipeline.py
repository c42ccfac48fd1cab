"""From raw documents to token files, in five stages.

Each stage takes the rows that the stage before kept, as written to Parquet, and all but
the last return rows with the columns of ``documents``:

1. ``language`` drops texts without a recognisable language and fills in missing labels;
2. ``near_duplicates`` keeps one document of each class of near copies;
3. ``decontamination`` drops documents that repeat a passage of a benchmark item;
4. ``mixture`` takes documents so that languages, and sources within them, weigh alike;
   documents of small sources can occur several times;
5. ``token_files`` encodes the rest and returns the index of the written files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffbase.llm import decontaminate, jaccard, language, mixture, tokens
from riffbase.llm.queries import source_levels
from riffbase.session import run_folder
from riffbase.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    profiles = language.learn_profiles(docs)
    found = docs.select(F.struct("*").alias("row"), language.language_column(spark, profiles).alias("found"))
    found = found.where(F.col("found.lang_pred") != language.UNDETERMINED)
    filled = F.coalesce("row.lang", "found.lang_pred").alias("lang")
    return found.select(*[filled if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return jaccard.without_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.without_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixture.mix_sources(docs, source_levels()).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    path = run_folder(spark, "corpus")
    tokens.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokens.token_checksums(spark, path)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixture", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    rows = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = run_folder(spark, f"stage_{name}")
        stage(spark, rows, sf_dir).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
