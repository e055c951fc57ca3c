"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification.

1. Deduplicate documents with identical shingle sets, keeping the smallest id as representative.
2. Generate candidates from documents whose signatures match on an entire band.
3. Prune candidates using only their signatures, and group the rest into coarse clusters.
4. Only then shuffle the text, once per cluster instead of once per pair or band. Link each
   remaining pair whose exact Jaccard similarity meets the threshold, and find connected components.
"""

from collections.abc import Callable
from functools import cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.llm.arrays import lengths_to_offsets, to_bytes
from lanecast.llm.execution import map_chunks, store, text_bytes
from lanecast.llm.group_links import find_components_within_groups
from lanecast.llm.minhash import HASH_TYPE, Similarity
from lanecast.operators.skew import salted_join
from lanecast.sources.storage import release

_SKETCHES_SCHEMA = "doc_id long, part long, n_shingles long, weight long, digest binary, signature binary"
# When sizing text tiles, a document's weight is 1 + (text bytes // _BYTES_PER_WEIGHT).
_BYTES_PER_WEIGHT = 4096


def _compute_sketches(documents: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch_chunk(texts: pa.Array, doc_ids: pa.Array, text_hashes: pa.Array) -> dict:
        shingle_sets = similarity.shingle_sets(texts)
        return {
            "doc_id": doc_ids,
            "part": text_hashes,
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "weight": np.diff(to_bytes(texts)[1]) // _BYTES_PER_WEIGHT + 1,
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "signature": [
                signature.tobytes() for signature in similarity.signatures(shingle_sets)
            ],
        }

    sketches = map_chunks(
        documents, ["text", "doc_id", "part"], sketch_chunk, _SKETCHES_SCHEMA
    )
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    return sketches.withColumn("digest", F.when(is_linkable, F.col("digest")))


def _candidate_buckets(representatives: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``group`` and ``id`` for documents sharing a band, deduplicating identical buckets."""
    band_bytes = similarity.band_rows * HASH_TYPE.itemsize
    band = F.substring("signature", F.col("band") * band_bytes + 1, F.lit(band_bytes))
    band_index = F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1))).alias(
        "band"
    )
    entries = representatives.select("id", "signature", band_index)
    entries = entries.select(F.xxhash64("band", band).alias("group"), "id")
    buckets = entries.groupBy("group").agg(
        F.min("id").alias("first"),
        F.max("id").alias("last"),
        F.bit_xor(F.xxhash64("id")).alias("members"),
    )
    by_members = buckets.filter("first < last").groupBy("first", "last", "members")
    return entries.join(
        by_members.agg(F.min("group").alias("group")), "group", "left_semi"
    )


def _signature_matrix(tile: pa.RecordBatch) -> np.ndarray:
    return to_bytes(tile["signature"])[0].view(HASH_TYPE).reshape(len(tile), -1)


def _make_candidate_linker(similarity: Similarity, tile: pa.RecordBatch) -> Callable:
    return partial(similarity.survivors, _signature_matrix(tile))


def _make_exact_linker(similarity: Similarity, tile: pa.RecordBatch) -> Callable:
    signatures = _signature_matrix(tile)
    band_keys = similarity.band_keys(signatures)

    @cache
    def encode_shingle_sets() -> tuple[list[np.ndarray], np.ndarray, int]:
        shingle_sets = similarity.shingle_sets(tile["text"])
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        vocab, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        return np.split(shingle_ids, lengths_to_offsets(sizes)[1:-1]), sizes, len(vocab)

    def find_neighbors(pivot: int, other_rows: np.ndarray) -> np.ndarray:
        band_matches = other_rows[
            (band_keys[other_rows] == band_keys[pivot]).any(axis=1)
        ]
        if not len(candidates := similarity.survivors(signatures, pivot, band_matches)):
            return candidates
        shingle_sets, sizes, vocab_size = encode_shingle_sets()
        in_pivot = np.zeros(vocab_size, bool)
        in_pivot[shingle_sets[pivot]] = True
        hits = in_pivot[
            np.concatenate([shingle_sets[row] for row in candidates.tolist()])
        ]
        intersection = np.add.reduceat(hits, lengths_to_offsets(sizes[candidates])[:-1])
        return candidates[
            similarity.is_reached(
                intersection, sizes[pivot] + sizes[candidates] - intersection
            )
        ]

    return find_neighbors


def find_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity(), block_size: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Comparison ignores ASCII case. The component id is the smallest id in the connected component,
    and that document is kept. Texts that are null or have no words never match. Rows with a null
    id never match either, and are kept with a null component. Rows with the same id count as one
    document, and other columns are ignored. ``block_size`` limits how much data a task holds in
    memory and does not affect the result.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), F.xxhash64("text"), text_bytes()
    )
    sketches = store(
        _compute_sketches(texts.toDF("doc_id", "part", "text"), similarity)
    )
    first_doc = F.min(
        F.struct(F.col("doc_id").alias("id"), "part", "weight", "signature")
    )
    by_digest = (
        sketches.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(first_doc.alias("first"))
    )
    representatives = store(by_digest.select("digest", "first.*"))

    buckets = store(_candidate_buckets(representatives, similarity))
    clusters = find_components_within_groups(
        buckets.withColumn("weight", F.lit(1)),
        representatives.select("id", "signature"),
        partial(_make_candidate_linker, similarity),
        block_size,
    )
    clustered = representatives.drop("digest").join(clusters.toDF("id", "group"), "id")
    clustered = store(
        texts.toDF("id", "part", "text").join(clustered, ["id", "part"]).distinct()
    )
    components = find_components_within_groups(
        clustered.select("group", "id", "weight"),
        clustered.select("id", "signature", "text"),
        partial(_make_exact_linker, similarity),
        block_size,
    )
    labels = representatives.join(components, "id", "left")
    labels = store(
        labels.select("digest", F.coalesce("component", "id").alias("component"))
    )
    release(representatives, buckets, clusters, clustered, components)

    component = F.coalesce("component", "doc_id")
    labeled = salted_join(
        sketches.select("doc_id", "n_shingles", "digest"), labels, ["digest"], "left"
    )
    is_kept = component.eqNullSafe(F.col("doc_id"))
    return labeled.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept.alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one document per near-duplicate group, preserving all of its rows and columns."""
    duplicates = (
        find_near_duplicates(documents, similarity)
        .filter("NOT kept")
        .select("doc_id")
        .toDF("id")
    )
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["id"], "left_anti"
    )
