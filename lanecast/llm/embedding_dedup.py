"""Near-duplicate embedding detection using tiled int8 dot products with proven error bounds.

A unit vector x is quantized as x' = scale * codes and stored with its error e = |x - x'|. Then

    x . y  <=  x' . y' + e(x) + e(y) + e(x) * e(y)

so only pairs whose upper bound reaches the threshold are verified in double precision, with no
false negatives. Each label's vectors are partitioned into blocks of bounded size, and each task
compares two blocks. It emits a count and at most one link per vector instead of all the pairs.
"""

import io
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.llm.execution import arrow_schema, as_table, store
from lanecast.llm.graph import merge_components, label_connected_components
from lanecast.operators.skew import lookup, salted_join
from lanecast.sources.storage import release

_MAX_QUANTIZED_VALUE = 127
# Allows for rounding error in the bound itself, which is computed in single precision.
_ROUNDING_TOLERANCE = 1e-5
_STRIP_ROWS = 128
_VALUES_PER_STEP = 2**19
_BLOCKS_SCHEMA = "group long, blocks long, block long, content binary"
_LINK_RESULTS_SCHEMA = "id long, n_links long, linked_to long"


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and their norms, scaled by a power of two to keep squares in range."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


@dataclass(frozen=True)
class QuantizedBlock:
    """A block of distinct vectors with their occurrence counts and int8 quantization."""

    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def quantize(
        cls, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray
    ) -> "QuantizedBlock":
        """Normalize and quantize the vectors to int8, using a per-vector scale."""
        rescaled, norms = _rescale_vectors(vectors)
        unit_vectors = rescaled / norms[:, None]
        scales = (np.abs(unit_vectors).max(axis=1) / _MAX_QUANTIZED_VALUE).astype(
            np.float32
        )
        codes = np.rint(unit_vectors / scales[:, None])
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1).astype(
            np.float32
        )
        return cls(ids, copies, vectors, codes.astype(np.int8), scales, errors)

    @classmethod
    def from_bytes(cls, content: bytes) -> "QuantizedBlock":
        """Deserialize a block written by :meth:`to_bytes`."""
        return cls(*np.load(io.BytesIO(content)).values())

    def to_bytes(self) -> bytes:
        """Serialize the block to a single binary value."""
        np.savez(buffer := io.BytesIO(), *astuple(self))
        return buffer.getvalue()

    def upper_bounds(self, other: "QuantizedBlock") -> Iterator[tuple[int, np.ndarray]]:
        """Yield the start row and cosine similarity upper bounds for each strip of rows."""
        # BLAS routines require floats, so pick a float type that represents the integer sums of
        # int8 products exactly.
        exact_dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_QUANTIZED_VALUE**2 < 2**24
            else np.float64
        )
        other_codes_t = other.codes.astype(exact_dtype).T
        for start_row in range(0, len(self.ids), _STRIP_ROWS):
            strip = slice(start_row, start_row + _STRIP_ROWS)
            bounds = self.codes[strip].astype(exact_dtype) @ other_codes_t
            bounds *= self.scales[strip, None] * other.scales
            bounds += (1 + self.errors[strip, None]) * (1 + other.errors) - (
                1 - _ROUNDING_TOLERANCE
            )
            yield start_row, bounds


def _find_similar_pairs(
    left: QuantizedBlock, right: QuantizedBlock, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of similar pairs in bounded batches. Pairs within a block appear once."""
    (left_vectors, left_norms), (right_vectors, right_norms) = _rescale_vectors(
        left.vectors
    ), _rescale_vectors(right.vectors)
    batch_size = _VALUES_PER_STEP // left_vectors.shape[1] + 1
    for start_row, bounds in left.upper_bounds(right):
        candidates = np.array(
            np.divmod(np.flatnonzero(bounds >= threshold), len(right_vectors))
        )
        candidates[0] += start_row
        if left is right:
            candidates = candidates[:, candidates[0] < candidates[1]]
        for start in range(0, candidates.shape[1], batch_size):
            left_rows, right_rows = candidates[:, start : start + batch_size]
            dot_products = np.einsum(
                "ij,ij->i", left_vectors[left_rows], right_vectors[right_rows]
            )
            is_similar = (
                dot_products / (left_norms[left_rows] * right_norms[right_rows])
                >= threshold
            )
            yield left_rows[is_similar], right_rows[is_similar]


def _build_quantized_blocks(
    distinct_vectors: DataFrame, rows_per_block: int
) -> DataFrame:
    schema = arrow_schema(_BLOCKS_SCHEMA)

    def quantize_block(rows: pa.Table) -> pa.Table:
        vectors = (
            rows["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(rows), -1)
        )
        block = QuantizedBlock.quantize(
            rows["id"].to_numpy(), rows["copies"].to_numpy(), vectors
        )
        block_metadata = rows.select(["group", "blocks", "block"])[:1].to_pydict()
        return as_table(block_metadata | {"content": [block.to_bytes()]}, schema)

    block_counts = distinct_vectors.groupBy("group").agg(
        F.ceil(F.count("*") / rows_per_block).alias("blocks")
    )
    block_id = F.pmod(F.xxhash64("embedding"), "blocks")
    with_block_ids = lookup(distinct_vectors, block_counts, ["group"]).withColumn(
        "block", block_id
    )
    return with_block_ids.groupBy("group", "block").applyInArrow(
        quantize_block, _BLOCKS_SCHEMA
    )


def _compare_blocks(blocks: DataFrame, distances: range, threshold: float) -> DataFrame:
    """Compare the pairs of blocks in each group whose circular distance is in ``distances``."""
    schema = arrow_schema(_LINK_RESULTS_SCHEMA)

    def compare_block_pair(tile: pa.Table) -> pa.Table:
        tile_blocks = [
            QuantizedBlock.from_bytes(content.as_py()) for content in tile["content"]
        ]
        if len(tile_blocks) == 1 and tile["distance"][0].as_py():
            return schema.empty_table()
        ids, copies = np.hstack([(block.ids, block.copies) for block in tile_blocks])
        link_counts = np.zeros(len(ids), np.int64)
        labels = np.arange(len(ids))
        for left_rows, right_rows in _find_similar_pairs(
            tile_blocks[0], tile_blocks[-1], threshold
        ):
            right_rows = right_rows + len(ids) - len(tile_blocks[-1].ids)
            np.add.at(
                link_counts,
                np.append(left_rows, right_rows),
                copies[np.append(right_rows, left_rows)],
            )
            labels = merge_components(labels, left_rows, right_rows)
        has_links = link_counts > 0
        columns = {
            "id": ids[has_links],
            "n_links": link_counts[has_links],
            "linked_to": ids[labels[has_links]],
        }
        return as_table(columns, schema)

    block_id = F.col("block")
    num_blocks = F.col("blocks")
    distance = F.col("distance")
    origins = F.array_distinct(
        F.array(block_id, F.pmod(block_id - distance, num_blocks))
    )
    return (
        blocks.withColumn("distance", F.explode(F.lit(list(distances))))
        .withColumn("origin", F.explode(origins))
        # Avoid comparing a pair twice when its distance is exactly half the block count.
        .filter(
            (2 * distance < num_blocks)
            | ((2 * distance == num_blocks) & (F.col("origin") < distance))
        )
        .groupBy("group", "origin", "distance")
        .applyInArrow(compare_block_pair, _LINK_RESULTS_SCHEMA)
    )


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    rows_per_block: int = 4096,
    distances_per_batch: int = 16,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Rows are linked if they have the same ``label`` and ``embedding`` dimension, and a cosine
    similarity of at least ``threshold``, which must not exceed 1. Each connected component is
    identified by its smallest id, and that row is the one kept. A row has no links if its id,
    label or vector is null, or if the vector is empty, all zeros, or has a null or non-finite
    element. Duplicate rows link to each other, and other columns are ignored.

    The search is exact, so its cost is quadratic in the number of distinct vectors per label. Each
    block is compared with ``2 * distances_per_batch`` others at a time, which limits how many
    shuffle files exist at once.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    is_valid = (
        is_finite
        & is_nonzero
        & F.col("label").isNotNull()
        & F.col("vec_id").isNotNull()
    )
    group_key = F.when(is_valid, F.xxhash64("label", F.size("embedding"))).alias(
        "group"
    )
    keyed_vectors = embeddings.select(
        F.col("vec_id").cast("long"), group_key, "embedding"
    )
    by_vector = keyed_vectors.filter("group IS NOT NULL").groupBy("group", "embedding")
    distinct_vectors = store(
        by_vector.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )

    blocks = store(_build_quantized_blocks(distinct_vectors, rows_per_block))
    distances = range((blocks.agg(F.max("blocks")).first()[0] or 0) // 2 + 1)
    links = None
    for start in distances[::distances_per_batch]:
        batch_links = _compare_blocks(
            blocks, distances[start : start + distances_per_batch], threshold
        )
        previous_links = links
        combined_links = (
            batch_links
            if previous_links is None
            else batch_links.unionByName(previous_links)
        )
        links = store(
            combined_links.groupBy("id", "linked_to").agg(
                F.sum("n_links").alias("n_links")
            )
        )
        if previous_links is not None:
            release(previous_links)
    release(blocks)

    components = label_connected_components(
        links.select("id", "linked_to").toDF("a", "b")
    )
    link_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    vector_results = distinct_vectors.join(link_counts, "id", "left").join(
        components, "id", "left"
    )
    component_id = F.coalesce("component", "id", "vec_id")
    return salted_join(
        keyed_vectors, vector_results, ["group", "embedding"], "left"
    ).select(
        "vec_id",
        (F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
