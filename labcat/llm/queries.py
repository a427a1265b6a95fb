"""Jobs over a folder of corpus tables (``documents``, ``labels``, ``pages``, ...).

Each takes the session and the folder and reads whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labcat.llm import near_duplicates as near
from labcat.llm import quality_rules, secret_scan, url_rules
from labcat.llm.byte_dedup import remove_repeated_bytes
from labcat.llm.cover_tree_search import top_products
from labcat.llm.decontamination import contained_items
from labcat.llm.exact_dedup import find_copies
from labcat.llm.license_scan import scan_licenses
from labcat.llm.passage_dedup import remove_repeated_passages
from labcat.llm.phrase_mining import mine_phrases
from labcat.llm.piece_lattice import decode_pieces, encode_texts, load_pieces
from labcat.llm.token_alignment import align_tokens, byte_level_vocabulary, piece_vocabulary

# Files in the tokenizer folder that TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_MODEL = "byte_bpe_50k.json"

# Verdict, host and path of the rules that addresses are held against.
ADDRESS_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the 35-word passages that occur more than once: counts and a digest of the rest."""
    result = remove_repeated_passages(table(spark, base_dir, "documents"), length=35)
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans, and all spans."""
    docs = table(spark, base_dir, "documents")
    model = secret_scan.train_transitions(secret_scan.labelled_strings(docs, "doc_id", "text"))
    found = secret_scan.scan_secrets(docs.select("doc_id", "text"), model)
    fixed = F.filter("secrets", lambda s: s["kind"] < len(secret_scan.PATTERNS))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [
        F.size(F.array_compact(F.transform(kinds, lambda k: F.when(k == number, k)))).cast("long").alias(f"n_{kind}")
        for number, (kind, *_) in enumerate(secret_scan.PATTERNS)
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secret_scan.span_text(fixed), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("secrets")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near.near_duplicates(table(spark, base_dir, "documents"), ngram=3, percent=85)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by their id; labels of these are never learned."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_model(
    spark: SparkSession, base_dir: str, docs: DataFrame, sample_rows: int = 20_000
) -> quality_rules.RuleModel:
    """Rules learned from ``sample_rows`` labelled documents at most, none of them held out."""
    labels = table(spark, base_dir, "labels").where(~held_out() & F.col("quality").isNotNull())
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).select("doc_id", "quality")
    return quality_rules.train_rules(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document; 0.3 and above counts as good."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    scored = quality_rules.score_quality(docs, quality_model(spark, base_dir, docs))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def judged_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages may be used, by the longest fitting address rule."""
    pages = table(spark, base_dir, "pages").select("page_id", "url")
    return url_rules.judge_addresses(pages, ADDRESS_RULES).select("page_id", "host", "path", "rule", "verdict")


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the 400-byte strings that occur more than once: counts and a digest of the rest."""
    result = remove_repeated_bytes(table(spark, base_dir, "documents"), length=400)
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in all documents, with how much of each is there and where."""
    return scan_licenses(table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, by four fifths of its five-word shingles."""
    return contained_items(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def encoded_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of every document, and a digest of the text that they decode to."""
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    decoded = decode_pieces(encode_texts(table(spark, base_dir, "documents"), pieces), pieces)
    return decoded.select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", F.sha2("text", 256).alias("decoded_sha256")
    )


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best inner products for every fiftieth vector, over vectors in steps of 1/256."""
    rows = table(spark, base_dir, "embeddings").where(
        "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    )
    vectors = rows.select("vec_id", F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("vector"))
    return top_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the one that stays of those with the same text, white space aside."""
    return find_copies(table(spark, base_dir, "documents"))


def collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of two or three words that are most typical of each language."""
    return mine_phrases(table(spark, base_dir, "documents"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the byte-level and the piece tokenizer agree in every document, and how usual their links are."""
    folder = os.environ["TOKENIZER_DIR"]
    first, second = byte_level_vocabulary(os.path.join(folder, BYTE_LEVEL_MODEL)), piece_vocabulary(os.path.join(folder, PIECE_MODEL))
    return align_tokens(table(spark, base_dir, "documents"), first, second)
