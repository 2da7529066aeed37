"""From raw documents to token ids: the stages of a training corpus.

    spark-submit corpus_pipeline.py <data folder> <output folder>

Every stage takes ``(spark, docs, data_dir)`` and returns the documents that the next one gets.  All
but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm.bpe import encode_documents
from tablewarden.llm.mixing import mix_sources
from tablewarden.llm.near_duplicates import near_duplicates
from tablewarden.llm.quality import judge_quality
from tablewarden.llm.secrets import find_secrets, redact
from tablewarden.session import scratch_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judge_quality(docs).where("quality.kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate component; rows that repeat its id become one."""
    kept = near_duplicates(docs, ratio=(80, 100)).where("kept").select("doc_id").distinct()
    known = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return known.union(docs.where("doc_id is null")).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark."""
    return find_secrets(docs).withColumn("text", redact(F.col("text"), F.col("secrets"))).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source gets its share of the words."""
    mixed = mix_sources(docs).where("mix.copies > 0")
    return mixed.withColumn("mix", F.explode(F.sequence(F.lit(1), F.col("mix.copies")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn texts into token ids with the vocabulary in the folder ``TOKENIZER_DIR``."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored before the next begins."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
