"""The operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)`` and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm import bpe, context_tree, mixing, near_duplicates, neighbours, paragraphs, quality, rule_ensemble, secrets, urls


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents say nearly the same, and which one of each component stays."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document gives to a mix of sources with weights 1, 2, 3 in turn."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures of every document and whether the quality rules keep it."""
    judged = quality.judge_quality(_table(spark, data_dir, "documents"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *[f"quality.{name}" for name in names])


def token_digests(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the decoded text."""
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode_documents(_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary_file, decoded=True)
    digest = lambda text, name: F.sha2(text, 256).alias(name)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest(F.array_join("ids", " "), "ids_sha256"), digest(F.col("decoded"), "decoded_sha256"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of four fifths of them, picked by a checksum of their ids."""
    picked = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 1
    return context_tree.score_documents(_table(spark, data_dir, "documents"), picked)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, with a count of each pattern and a digest of their spans."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    fixed = F.filter("secrets", lambda s: s["kind"] != "tagged")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


#: Which sites and sections to take, and which to leave; the longest that covers a url counts.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to take every page, by its url; the words of all pages serve as dictionary."""
    pages = _table(spark, data_dir, "pages")
    judged = urls.judge_urls(pages.select("page_id", "url"), URL_RULES, urls.word_counts(urls.page_text(F.col("html")), pages))
    return judged.select("page_id", "judged.host", "judged.path", "judged.rule", "judged.verdict")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one, searched among all."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def paragraph_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraphs that documents repeat from others, and where each was first."""
    return paragraphs.repeated_paragraphs(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document is, judged by rules that four fifths of the labelled ones taught."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    taught = rule_ensemble.labelled_statistics(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    score = rule_ensemble.fit_rules(taught, list(rule_ensemble.statistics(F.lit(""))))
    scored = rule_ensemble.score_texts(docs.select("doc_id", "text"), score)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
