"""From raw documents to token ids: good texts, one of each kind, no benchmark items, no secrets.

Each stage takes the session, the documents left so far and the folder of corpus
tables, and returns a table; ``run`` writes it to shared storage and reads it
again for the next stage.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcat.llm import queries, secret_scan
from labcat.llm.components import written
from labcat.llm.decontamination import contained_items
from labcat.llm.near_duplicates import near_duplicates
from labcat.llm.piece_lattice import encode_texts, load_pieces
from labcat.llm.quality_rules import score_quality

# Documents that score below this are rejected.
LEAST_QUALITY = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is too low; the model learns from labelled ones."""
    model = queries.quality_model(spark, sf_dir, docs)
    return score_quality(docs, model, score_col="score").where(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group that shares four fifths of its five-word shingles."""
    return docs.join(near_duplicates(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    found = contained_items(docs, queries.table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark; no document goes."""
    model = secret_scan.train_transitions(secret_scan.labelled_strings(docs, "doc_id", "text"))
    masked = secret_scan.scan_secrets(docs, model).withColumn("text", secret_scan.redact(F.col("text"), F.col("secrets")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into the ids of the tokenizer that TOKENIZER_DIR holds."""
    return encode_texts(docs, load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_texts),
    ("secrets", mask_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded texts."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
