"""Near-duplicate document clustering with ProbMinHash, LSH banding and exact verification.

Documents whose signatures match across a band share a bucket. Identical texts are bucketed only
once. Each candidate is first verified against its *hub*, the most central text in its buckets,
which resolves a group of near-duplicates with one edge each. Candidates that still share a bucket
with another cluster are compared tile by tile, and each task emits only edges that merge clusters.
Candidate pairs are never materialized as rows, but every pair that shares a bucket is covered.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.llm.arrays import (
    mix64,
    iter_chunk_slices,
    iter_text_chunks,
    matrix_to_list_array,
)
from cartilha.llm.columns import unused_column_name
from cartilha.llm.components import connected_components, edge_columns
from cartilha.llm.probminhash import Shingles, probability_jaccard
from cartilha.operators.bounded import repartition_and_group
from cartilha.operators.lookups import salted_join
from cartilha.sources.scratch import IntermediateTables

THRESHOLD = 0.8
SHINGLE_WORDS = 5
# A pair exactly at the default threshold matches in no band with probability 6e-5.
BANDS = 32
BAND_REGISTERS = 6
TILE_BYTES = 2 << 20

# Approximate maximum number of rows per tile, however short the texts are.
_TILE_ROWS = 768
_ROUNDING_TOLERANCE = 1e-9


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    band_registers: int = BAND_REGISTERS,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``class_id``, the smallest id in its connected component.

    Two documents share an edge if the probability Jaccard similarity of their count-weighted
    shingles is at least ``threshold``. A shingle is ``shingle_words`` consecutive lowercase,
    whitespace-separated words, or the whole text if shorter. Every edge is verified on the full texts.

    Null or blank texts form singleton clusters. Rows that share an id count as one document and get
    the smallest ``class_id`` among them. Rows with a null id produce a single row with a null
    ``class_id``. Other columns are ignored, and empty input produces no rows. Each task holds two
    tiles of about ``tile_bytes`` of text.
    """
    steps, threshold = (
        IntermediateTables(docs.sparkSession),
        threshold - _ROUNDING_TOLERANCE,
    )
    texts = docs.select("doc_id", "text").filter(
        F.isnotnull("doc_id") & F.col("text").rlike(r"\S")
    )
    buckets = _make_lsh_udf(shingle_words, bands, band_registers)("text").alias(
        "buckets"
    )
    hashed_docs = steps.store(
        texts.select("doc_id", F.sha2("text", 256).alias("digest"), buckets)
    )
    dedup_aggs = [F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")]
    unique_docs = steps.store(hashed_docs.groupBy("digest").agg(*dedup_aggs))
    collisions = steps.store(_find_bucket_collisions(unique_docs))
    candidates = steps.store(texts.join(_with_hub(collisions), "doc_id").distinct())

    grouped = steps.store(_group_by_hub(candidates, shingle_words, threshold))
    tile_pairs = repartition_and_group(
        _replicate_to_tiles(grouped, candidates, tile_bytes, steps), "meeting"
    )
    hub_edges = grouped.filter(F.col("class_id") != F.col("doc_id")).select(
        edge_columns("doc_id", "class_id")
    )
    tile_edges = tile_pairs.applyInArrow(
        lambda rows: _find_cluster_edges(rows, shingle_words, threshold),
        hub_edges.schema,
    )
    clusters = connected_components(steps.store(hub_edges.union(tile_edges))).toDF(
        "doc_id", "class_id"
    )
    steps.free(collisions, candidates, grouped)

    by_digest = unique_docs.join(clusters, "doc_id", "left")
    by_digest = by_digest.select(
        "digest", F.coalesce("class_id", "doc_id").alias("class_id")
    )
    clustered_docs = salted_join(
        hashed_docs.select("doc_id", "digest"), by_digest, ["digest"], "inner"
    )
    singletons = docs.select("doc_id", F.col("doc_id").alias("class_id"))
    assignments = singletons.unionByName(clustered_docs.drop("digest"))
    return assignments.groupBy("doc_id").agg(F.min("class_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, **settings: float) -> DataFrame:
    """Keep the document with the smallest id in each cluster from :func:`cluster_near_duplicates`.

    The schema is unchanged. Rows with a null id are kept, as are all rows that share a kept id.
    """
    duplicates = cluster_near_duplicates(docs, **settings).filter(
        F.col("class_id") != F.col("doc_id")
    )
    temp_col = unused_column_name(docs)
    duplicate_ids = duplicates.select(F.col("doc_id").alias(temp_col))
    return docs.join(duplicate_ids, F.col("doc_id") == F.col(temp_col), "left_anti")


def _make_lsh_udf(shingle_words: int, bands: int, band_registers: int):
    """Create a UDF that maps a text to its LSH bucket in each band."""
    num_registers = bands * band_registers

    def hash_chunk(texts: pa.Array) -> pa.ListArray:
        signatures = Shingles.of(texts, shingle_words).signatures(num_registers)
        register_hashes = mix64(signatures + np.arange(num_registers, dtype=np.uint64))
        return matrix_to_list_array(
            register_hashes.reshape(-1, bands, band_registers)
            .sum(axis=2)
            .view(np.int64)
        )

    @F.arrow_udf("array<long>")
    def compute_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(hash_chunk, iter_text_chunks(batches))

    return compute_buckets


def _make_similarity_udf(shingle_words: int):
    """Create a UDF that computes the exact probability Jaccard similarity of two texts."""

    @F.arrow_udf("double")
    def compute_similarity(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        scores = []
        for chunk in iter_chunk_slices(left_texts):
            left, right = (
                Shingles.of(texts[chunk], shingle_words)
                for texts in (left_texts, right_texts)
            )
            scores += [
                probability_jaccard(left[i], right[i])
                for i in range(chunk.stop - chunk.start)
            ]
        return pa.array(scores, pa.float64())

    return compute_similarity


def _find_bucket_collisions(unique_docs: DataFrame) -> DataFrame:
    """Return documents that share a bucket, with those buckets and their total size as ``reach``."""
    entries = unique_docs.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    by_document = salted_join(entries, shared_buckets, ["bucket"], "inner").groupBy(
        "doc_id"
    )
    return by_document.agg(
        F.collect_list("bucket").alias("buckets"), F.sum("size").alias("reach")
    )


def _with_hub(collisions: DataFrame) -> DataFrame:
    """Add ``hub``: the document with the highest ``reach`` in a row's buckets, likely the original."""
    entries = collisions.select("doc_id", "reach", F.explode("buckets").alias("bucket"))
    bucket_hubs = entries.groupBy("bucket").agg(
        F.max(F.struct("reach", "doc_id")).alias("centre")
    )
    hub = F.max("centre")["doc_id"].alias("hub")
    joined = salted_join(entries, bucket_hubs, ["bucket"], "inner")
    return joined.groupBy("doc_id").agg(F.collect_list("bucket").alias("buckets"), hub)


def _group_by_hub(
    candidates: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Assign each candidate to its hub's cluster if they are similar, otherwise to its own.

    Each hub has two groups: the candidates in its cluster (``settled``) and all the others.
    """
    hubs = candidates.select(
        F.col("doc_id").alias("hub"), F.col("text").alias("hub_text")
    )
    is_similar = _make_similarity_udf(shingle_words)("text", "hub_text") >= threshold
    return (
        salted_join(candidates, hubs, ["hub"], "inner")
        .withColumns({"similar": is_similar, "bytes": F.octet_length("text")})
        .groupBy("doc_id", "hub", "buckets")
        .agg(F.bool_or("similar").alias("settled"), F.sum("bytes").alias("bytes"))
        .withColumn(
            "class_id",
            F.when(F.col("settled"), F.col("hub")).otherwise(F.col("doc_id")),
        )
        .withColumn("group", F.struct("hub", "settled"))
    )


def _replicate_to_tiles(
    grouped: DataFrame,
    candidates: DataFrame,
    tile_bytes: int,
    steps: IntermediateTables,
) -> DataFrame:
    """Replicate each candidate's text to every tile of the groups in its buckets, except its own cluster."""
    fractional_tiles = F.sum(
        F.greatest(F.col("bytes") / tile_bytes, F.lit(1 / _TILE_ROWS))
    )
    tile_counts = grouped.groupBy("group").agg(F.ceil(fractional_tiles).alias("tiles"))
    tiled = steps.store(salted_join(grouped, tile_counts, ["group"], "inner"))

    entries = tiled.withColumn("bucket", F.explode("buckets"))
    other_columns = [F.col(name).alias(f"other_{name}") for name in ("group", "tiles")]
    joined = salted_join(
        entries,
        entries.select("bucket", *other_columns).distinct(),
        ["bucket"],
        "inner",
    )
    tile_key = F.xxhash64("group", F.pmod(F.xxhash64("doc_id"), F.col("tiles")))
    other_tile_key = F.xxhash64("other_group", "other_tile")
    return (
        joined.filter((F.col("group") != F.col("other_group")) | ~F.col("settled"))
        .select("doc_id", "class_id", "group", "tiles", "other_group", "other_tiles")
        .distinct()
        .join(candidates.select("doc_id", "text"), "doc_id")
        .withColumn(
            "other_tile", F.explode(F.sequence(F.lit(0), F.col("other_tiles") - 1))
        )
        .withColumn(
            "meeting",
            F.xxhash64(
                F.least(tile_key, other_tile_key), F.greatest(tile_key, other_tile_key)
            ),
        )
        .select("meeting", "class_id", "text")
    )


def _find_cluster_edges(
    tile_pair: pa.Table, shingle_words: int, threshold: float
) -> pa.Table:
    """Merge matching clusters in a tile pair, returning an edge from each to its smallest merged id."""
    shingles = Shingles.of(tile_pair["text"].combine_chunks(), shingle_words)
    candidate_mask = np.triu(shingles.similarity_bounds() >= threshold, 1)
    cluster_ids, initial_labels = np.unique(
        tile_pair["class_id"].to_numpy(), return_inverse=True
    )
    labels = initial_labels.copy()
    for i in np.flatnonzero(candidate_mask.any(axis=1)):
        candidates = np.flatnonzero(candidate_mask[i])
        while len(candidates := candidates[labels[candidates] != labels[i]]):
            j, candidates = candidates[0], candidates[1:]
            if probability_jaccard(shingles[i], shingles[j]) >= threshold:
                low, high = sorted(labels[[i, j]])
                labels[labels == high] = low
    high, low = np.unique(
        [initial_labels[initial_labels != labels], labels[initial_labels != labels]],
        axis=1,
    )
    id_type = tile_pair["class_id"].type
    return pa.table(
        {
            "high": pa.array(cluster_ids[high], id_type),
            "low": pa.array(cluster_ids[low], id_type),
        }
    )
