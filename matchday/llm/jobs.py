"""One runnable job per corpus operator: ``job(spark, data_dir) -> DataFrame``.

`data_dir` holds the tables `documents`, `labels`, `benchmark`,
`conversations`, `pages` and `embeddings` as Parquet. Jobs checkpoint narrow tables into the session's
``spark.checkpoint.dir``; tokenizer files are taken from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.clustering import cluster_vectors
from matchday.llm.decontamination import find_leaks
from matchday.llm.labels import fold
from matchday.llm.language import identify_languages
from matchday.llm.language_model import score_corpus
from matchday.llm.packing import place_pieces, token_pieces
from matchday.llm.page_text import extract_main_text
from matchday.llm.personal_data import find_personal_data, listed
from matchday.llm.quality_classifier import classify_quality
from matchday.llm.quality_rules import judge_quality
from matchday.llm.simhash import near_duplicates
from matchday.llm.toxicity import score_toxicity
from matchday.plans.store import ensure_checkpoint_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a test item, with the item and the share of it that they hold."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return classify_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of the tokenized documents lies in the training sequences, with a checksum of its ids."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return place_pieces(narrow.checkpoint())  # texts are encoded once, to count the pieces and to pack them


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document and of the spans in it."""
    return identify_languages(read_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents keep to the form that is usual for their language and source."""
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "reasons"]
    return judge_quality(read_table(spark, data_dir, "documents")).select("doc_id", *columns)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    base = ("email", "ip", "card", "phone")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(listed(of(*base)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and toxic passages of every document, learned from the labelled ones."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document by a model of the corpus; a seventh of the documents is not learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (fold("doc_id", 7) != 2).alias("learned"))
    return score_corpus(docs).withColumn("held_out", ~F.col("learned")).drop("learned")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, with the sums that tell how tight the clusters are."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
