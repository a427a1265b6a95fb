"""Near-duplicate documents by MinHash, confirmed on their full shingle sets."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labcat.llm.components import connected_components, written
from labcat.llm.hashing import mix, split_words, text_slices, window_hashes, word_hashes

# Buckets up to this size have all their remaining pairs compared at once.
SMALL_BUCKET = 16
# Larger buckets are cut into blocks of about so many shingles; a document counts as LEAST_WEIGHT of them at least.
BLOCK_WEIGHT = 1 << 21
LEAST_WEIGHT = 1 << 12


def shingle_sets(texts: list[bytes | None], ngram: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``ngram`` words, A-Z lower-cased.

    A text with fewer words has one shingle, its whole word sequence.
    """
    hashes, bounds = word_hashes(split_words(texts, lower=True))
    runs = window_hashes(hashes, ngram)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        whole = runs[a : b - ngram + 1] if b - a >= ngram else window_hashes(hashes[a:b], max(1, b - a))
        sets.append(np.unique(whole))
    return sets


def bands_for(similarity: float, rows: int, missed: float = 1e-6) -> int:
    """How many bands of ``rows`` minima leave a pair at ``similarity`` unseen with chance ``missed``."""
    return math.ceil(math.log(missed) / math.log(1 - similarity**rows))


def band_keys(sets: list[np.ndarray], bands: int, rows: int, seed: int = 7) -> np.ndarray:
    """One key per non-empty set and band, from ``bands * rows`` minima of universal hashes."""
    rng = np.random.default_rng(seed)
    factors = rng.integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((len(sets), bands), dtype=np.uint64)
    for band in range(bands):
        key = np.full(len(sets), band + 1, dtype=np.uint64)
        for i in range(band * rows, (band + 1) * rows):
            key = mix(key + np.minimum.reduceat(values * factors[i] + offsets[i], starts))
        keys[:, band] = key
    return keys.view(np.int64)


def signatures(docs: DataFrame, ngram: int, bands: int, rows: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and the band keys of each document."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                sets = shingle_sets(list(batch["text"].iloc[part]), ngram)
                filled = [s for s in sets if len(s)]
                keys = iter(band_keys(filled, bands, rows) if filled else ())
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[part].array,
                        "n_shingles": [len(s) for s in sets],
                        "set_key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                        "bands": [next(keys) if len(s) else None for s in sets],
                    }
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(sign, f"doc_id {id_type}, n_shingles long, set_key binary, bands array<long>")


def full_sets(docs: DataFrame, ngram: int) -> DataFrame:
    """``doc_id`` and its whole shingle set."""

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                sets = [s.view(np.int64) for s in shingle_sets(list(batch["text"].iloc[part]), ngram)]
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part].array, "shingles": sets})

    return docs.mapInPandas(collect, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, shingles array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share ``percent`` of their union or more."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(one, "a")
        .join(two, "b")
        .withColumn("shared", shared)
        .where(100 * F.col("shared") >= percent * (F.size("of_a") + F.size("of_b") - F.col("shared")))
        .select("a", "b")
    )


def shared_counts(left: list[np.ndarray], right: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many shingles each set of ``left`` has in common with each of ``right``."""
    flat = [np.concatenate(sets) for sets in (left, right)]
    common = np.intersect1d(*flat)
    entries = []
    for values, sets in zip(flat, (left, right), strict=True):
        rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        known = np.isin(values, common)
        places = np.searchsorted(common, values[known])
        order = np.argsort(places, kind="stable")
        entries.append((places[order], rows[known][order], len(sets)))
    counts = np.zeros((len(left), len(right)), dtype=np.int64)
    for start in range(0, len(common), columns):
        held = []
        for places, rows, size in entries:
            a, b = np.searchsorted(places, [start, start + columns])
            matrix = np.zeros((size, min(columns, len(common) - start)), dtype=np.float32)
            matrix[rows[a:b], places[a:b] - start] = 1
            held.append(matrix)
        counts += (held[0] @ held[1].T).astype(np.int64)
    return counts


def joining_links(left: pd.DataFrame, right: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links (a, b) between two blocks that tie all parts together which any of their pairs ties."""
    sizes = [np.array([len(s) for s in side["shingles"]]) for side in (left, right)]
    shared = shared_counts(list(left["shingles"]), list(right["shingles"]))
    close = 100 * shared >= percent * (sizes[0][:, None] + sizes[1] - shared)
    parts = pd.factorize(pd.concat([left["part"], right["part"]]))[0]
    of_left, of_right = parts[: len(left)], parts[len(left) :]
    pairs = []
    for row in range(len(left)):
        others = np.flatnonzero(close[row] & (of_right != of_left[row]))
        joined, first = np.unique(of_right[others], return_index=True)
        pairs.extend((row, other) for other in others[first])
        parts[np.isin(parts, joined)] = of_left[row]
    rows, others = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
    return pd.DataFrame({"a": left["doc_id"].array[rows], "b": right["doc_id"].array[others]})


def compared_blocks(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links between the parts of large buckets: ``members`` has (bucket, doc_id, part).

    Each bucket is cut into blocks, and a task holds two of them against each
    other.  The largest part of a bucket has blocks of its own, which needn't
    meet one another.
    """
    weights = sets.select("doc_id", F.greatest(F.size("shingles"), F.lit(LEAST_WEIGHT)).cast("long").alias("weight"))
    parts = members.join(weights, "doc_id").groupBy("bucket", "part").agg(F.sum("weight").alias("weight"))
    blocks = parts.groupBy("bucket").agg(
        F.max_by("part", F.struct("weight", "part")).alias("main"),
        F.ceil(F.max("weight") / BLOCK_WEIGHT).alias("of_main"),
        F.ceil((F.sum("weight") - F.max("weight")) / BLOCK_WEIGHT).alias("of_rest"),
    )
    number, in_main = F.xxhash64("doc_id"), F.col("part") == F.col("main")
    block = F.when(in_main, F.pmod(number, "of_main")).otherwise(F.col("of_main") + F.pmod(number, "of_rest"))
    meets = F.sequence(F.when(in_main, F.col("of_main")).otherwise(0), F.col("of_main") + F.col("of_rest") - 1)
    placed = (
        members.join(blocks, "bucket")
        .select("bucket", "doc_id", "part", block.alias("block"), F.explode(meets).alias("other"))
        .select("bucket", "doc_id", "part", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        left, right = (group[group["block"] == group[side].iloc[0]] for side in ("low", "high"))
        if left.empty or right.empty or group["part"].nunique() == 1:
            return pd.DataFrame({"a": group["doc_id"].iloc[:0], "b": group["doc_id"].iloc[:0]})
        return joining_links(left, right, percent)

    id_type = members.schema["doc_id"].dataType.simpleString()
    return placed.join(sets, "doc_id").groupBy("bucket", "low", "high").applyInPandas(compare, f"a {id_type}, b {id_type}")


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links between documents that share buckets: ``members`` has (bucket, doc_id).

    First each document is compared with the busiest member of its buckets, the
    one that meets most others: in a group of edited copies that is the text
    they were made from.  Buckets that still hold several components then have
    all their open pairs compared: one by one in small buckets, by blocks in large ones.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    busy = written(
        members.join(sizes, "bucket").groupBy("doc_id").agg(F.sum("size").alias("met")), "meetings"
    )

    def hubs(buckets: DataFrame, best: int) -> DataFrame:
        rank = F.struct("met", F.negative(F.xxhash64("doc_id")).alias("tie"))
        hub = buckets.join(busy, "doc_id").groupBy("bucket").agg(F.max_by("doc_id", rank).alias("hub"))
        shared = buckets.join(hub, "bucket").where("doc_id <> hub").groupBy("doc_id", "hub").agg(F.count("*").alias("times"))
        ranked = F.sort_array(F.collect_list(F.struct("times", "hub")), asc=False)
        picks = shared.groupBy("doc_id").agg(F.slice(ranked, 1, best).alias("hubs"))
        return picks.select(F.col("doc_id").alias("a"), F.explode("hubs.hub").alias("b"))

    links = written(confirmed(hubs(members, 3), sets, percent), "confirmed")
    parts = connected_components(links)
    placed = written(
        members.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "bucket", "doc_id", F.coalesce("component", "doc_id").alias("part")
        ),
        "placed",
    )
    state = placed.groupBy("bucket").agg(F.count("*").alias("size"), F.min("part").alias("low"), F.max("part").alias("high"))
    open_buckets = placed.join(state.where("low <> high").select("bucket", "size"), "bucket")
    few = open_buckets.where(F.col("size") <= SMALL_BUCKET)
    other = few.select("bucket", F.col("doc_id").alias("b"), F.col("part").alias("part_b"))
    near = few.join(other, "bucket").where("part <> part_b AND doc_id < b").select(F.col("doc_id").alias("a"), "b")
    many = open_buckets.where(F.col("size") > SMALL_BUCKET).select("bucket", "doc_id", "part")
    return links.union(confirmed(near.distinct(), sets, percent)).union(compared_blocks(many, sets, percent))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ngram: int = 5,
    percent: int = 80,
    rows_per_band: int = 6,
) -> DataFrame:
    """Group documents whose shingle sets share ``percent`` of their union or more.

    Links chain: a group holds all that can be reached.  Returns one row per
    input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in the group) and ``kept`` (that document).  Documents with equal sets are
    compared once, through the smallest id.  Empty and null texts have no
    shingles and stand alone, as do rows with a null id, whose ``component_id``
    and ``kept`` are null.  Rows that repeat an id are one document for links.
    Other columns are ignored.
    """
    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    bands = bands_for(percent / 100, rows_per_band)
    signed = written(signatures(picked, ngram, bands, rows_per_band), "signatures")
    usable = signed.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
    classes = usable.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    first = usable.join(classes, "set_key").where("doc_id = first_id").select("doc_id", F.explode("bands").alias("bucket"))
    shared = first.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    members = written(
        first.join(shared.where("low <> high").select("bucket"), "bucket").distinct(), "members"
    )
    candidates = picked.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    links = _links(members, written(full_sets(candidates, ngram), "shingles"), percent)
    copies = usable.join(classes, "set_key").where("doc_id <> first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    groups = connected_components(links.union(copies))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        signed.select("doc_id", "n_shingles")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
