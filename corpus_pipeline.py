"""Raw documents to packed training sequences, as five stages over Parquet tables.

Each stage takes all documents that the one before kept and is written before
the next begins, so a stage can be run again on its own. All but the last
return the columns of the documents.

The first stage gives documents without a doc_id, and different texts that
share one, ids of their own (see `with_own_ids`); the others rely on that.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.decontamination import find_leaks
from matchday.llm.jobs import read_table, tokenizer_file
from matchday.llm.packing import pack_documents
from matchday.llm.personal_data import mask_personal_data
from matchday.llm.simhash import near_duplicates
from matchday.llm.toxicity import score_toxicity
from matchday.plans.store import ensure_checkpoint_dir

#: Documents in a training sequence at most; attention within documents needs the bounds of each.
MOST_DOCUMENTS = 256


def with_own_ids(docs: DataFrame) -> DataFrame:
    """The documents with a doc_id that no two different texts share.

    Null ids, and repeated ones for all but one of their texts, are replaced by
    a hash of the text from 2^62 up, so that given ids stay the least of a group.
    Copies of a text under one id keep it.
    """
    digest = F.xxhash64(F.lit("text"), "text")  # the constant keeps a null text from hashing to the seed
    own = digest.bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", own.alias("own")).groupBy("doc_id")
    # checkpoint: usually no id is shared, and then the texts need no join
    shared = texts.agg(F.min("own").alias("first"), F.max("own").alias("last")).filter("first < last").checkpoint()
    if shared.isEmpty():
        return docs.withColumn("doc_id", F.coalesce("doc_id", own))
    # the columns stay in a struct, as they can have any names
    rows = docs.select("doc_id", own.alias("own"), F.struct("*").alias("row")).join(shared.drop("last"), "doc_id", "left")
    keeps = F.col("doc_id").isNotNull() & (F.col("first").isNull() | (F.col("first") == F.col("own")))
    return rows.select(F.col("row").withField("doc_id", F.when(keeps, F.col("doc_id")).otherwise(F.col("own"))).alias("row")).select("row.*")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't predicted to be toxic, each text with an id of its own."""
    ensure_checkpoint_dir(spark)
    docs = with_own_ids(docs)
    scored = score_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.join(scored.filter("predicted = 1").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each near-duplicate group, once."""
    ensure_checkpoint_dir(spark)
    first = near_duplicates(docs).filter("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    masked = mask_personal_data(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, with their places in the training sequences."""
    ensure_checkpoint_dir(spark)
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), most_documents=MOST_DOCUMENTS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_leaks),
    ("personal data", mask_private),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each result is kept in the session's checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
