"""Encode a corpus as blocks of word ids (about a million tokens per row) and build its vocabulary.

Only the distinct words of each block are counted and joined to the vocabulary, so even a very
common word contributes one row per block. Ids start at 1 in descending order of frequency, which
makes them compress well; 0 is reserved for words not seen in training.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.llm.arrays import lengths_to_offsets, run_ids_from_starts, run_starts
from lanecast.llm.execution import (
    MEGABYTE,
    arrow_schema,
    as_table,
    map_chunks,
    store,
    text_bytes,
)
from lanecast.llm.words import Words
from lanecast.operators.ranking import add_row_number
from lanecast.sources.storage import release

# Sentinel hash for the end-of-text token.
END_WORD = 0

_CONTENT_SCHEMA = (
    "doc_ids array<long>, training array<boolean>, lengths array<long>, tokens binary"
)
_SPLIT_BLOCK_SCHEMA = f"{_CONTENT_SCHEMA}, words array<long>, counts array<long>"
_ENCODED_BLOCK_SCHEMA = f"block long, {_CONTENT_SCHEMA}, ids binary, counts binary"


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress equal-length columns of non-negative integers, one byte plane at a time."""
    widths = [int(column.max(initial=0)).bit_length() // 8 + 1 for column in columns]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [bytes([len(widths), *widths])]
    for column, width in zip(columns, widths, strict=True):
        for plane in (
            np.ascontiguousarray(column, "<i8").view(np.uint8).reshape(-1, 8).T[:width]
        ):
            chunks.append(compressor.compress(plane.tobytes()))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`pack` into a matrix with one row per packed column."""
    widths = packed[1 : 1 + packed[0]]
    body = packed[1 + packed[0] :]
    data = zstandard.ZstdDecompressor().decompressobj().decompress(body)
    planes = np.frombuffer(data, np.uint8).reshape(
        sum(widths), len(data) // sum(widths)
    )
    values = np.zeros((len(widths), planes.shape[1], 8), np.uint8)
    positions = [
        (column, byte) for column, width in enumerate(widths) for byte in range(width)
    ]
    for (column, byte), plane in zip(positions, planes, strict=True):
        values[column, :, byte] = plane
    return values.view("<i8")[..., 0]


def _rank(keys: np.ndarray, row_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per distinct key, in key order, and each row's zero-based dense rank."""
    if int(keys.max(initial=0)) >> 63 - row_bits:
        order = np.argsort(keys)
        keys = keys[order]
    else:
        # Sorting keys with the row index in their low bits is several times faster than argsort.
        keys = keys << row_bits
        keys |= np.arange(len(keys))
        keys.sort()
        order = keys & (1 << row_bits) - 1
        keys >>= row_bits
    starts = run_starts(keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = run_ids_from_starts(starts, len(keys))
    return order[starts], ranks


def distinct_rows(columns: Sequence[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct rows of non-negative columns and each row's index into them."""
    keys = columns[0].astype(np.int64)
    row_bits = len(columns[0]).bit_length()
    for column in columns[1:]:
        max_key = int(keys.max(initial=0))
        base = int(column.max(initial=0)) + 1
        if max_key >> row_bits and (max_key + 1) * base >> 63 - row_bits:
            keys = _rank(keys, row_bits)[1].astype(np.int64)
        keys *= base
        keys += column
    unique_indices, inverse_indices = _rank(keys, row_bits)
    return [column.take(unique_indices) for column in columns], inverse_indices


def _to_single_list_array(values) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], pa.array(values))


def split_into_blocks(documents: DataFrame, is_training: Column) -> DataFrame:
    """Tokenize whole documents into blocks, lowercasing A-Z and adding an end token per text."""

    def tokenize_chunk(
        texts: pa.Array, doc_ids: pa.Array, train_mask: pa.Array
    ) -> dict:
        words = Words.split(texts, fold_case=True)
        hashes = np.insert(words.hashes(), words.bounds[1:], END_WORD).view(np.int64)
        encoded = pa.array(hashes).dictionary_encode()
        codes = encoded.indices.to_numpy()
        train_codes = codes[
            np.repeat(train_mask.to_numpy(zero_copy_only=False), words.counts + 1)
        ]
        return {
            "doc_ids": _to_single_list_array(doc_ids),
            "training": _to_single_list_array(train_mask),
            "lengths": _to_single_list_array(words.counts + 1),
            "tokens": [pack([codes])],
            "words": _to_single_list_array(encoded.dictionary),
            "counts": _to_single_list_array(
                np.bincount(train_codes, minlength=len(encoded.dictionary))
            ),
        }

    inputs = [text_bytes(), F.col("doc_id").cast("long"), is_training.eqNullSafe(True)]
    blocks = map_chunks(
        documents, inputs, tokenize_chunk, _SPLIT_BLOCK_SCHEMA, 6 * MEGABYTE
    )
    return store(blocks.withColumn("block", F.monotonically_increasing_id()))


def build_vocabulary(blocks: DataFrame) -> DataFrame:
    """Return the ``word`` hash, ``count`` and ``id`` of each distinct training token."""
    block_counts = blocks.select(F.inline(F.arrays_zip("words", "counts"))).toDF(
        "word", "count"
    )
    totals = store(
        block_counts.filter("count > 0")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    ranked = add_row_number(totals, [F.desc("count"), "word"])
    vocabulary = store(ranked.withColumnRenamed("position", "id"))
    release(totals)
    return vocabulary


def encode_blocks(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace each block's word hashes and local counts with the vocabulary's ids and counts."""
    schema = arrow_schema(_ENCODED_BLOCK_SCHEMA)

    def encode_block(block: pa.Table, vocab_entries: pa.Table) -> pa.Table:
        (codes,) = unpack(block["tokens"][0].as_py())
        ids, counts = np.zeros((2, codes.max() + 1), np.int64)
        idx = vocab_entries["slot"].to_numpy()
        ids[idx], counts[idx] = (
            vocab_entries["id"].to_numpy(),
            vocab_entries["count"].to_numpy(),
        )
        (ids, counts), new_codes = distinct_rows([ids, counts])
        arrays = {
            "tokens": new_codes[codes],
            "ids": np.diff(ids, prepend=0),
            "counts": counts,
        }
        columns = {name: block[name].combine_chunks() for name in block.column_names}
        return as_table(
            columns | {name: [pack([x])] for name, x in arrays.items()}, schema
        )

    words = blocks.select("block", F.posexplode("words")).toDF("owner", "slot", "word")
    grouped_vocab = words.join(vocabulary, "word").drop("word").groupBy("owner")
    grouped_blocks = blocks.drop("words", "counts").groupBy("block")
    return store(
        grouped_blocks.cogroup(grouped_vocab).applyInArrow(
            encode_block, _ENCODED_BLOCK_SCHEMA
        )
    )


@dataclass(frozen=True)
class Block:
    """An unpacked row from :func:`encode_blocks`. Tokens are indices into the ascending ``ids``."""

    training: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_row(cls, row: pa.RecordBatch | pa.Table) -> "Block":
        """Unpack the first row of a batch."""
        train_mask, lengths = (
            np.asarray(row[name][0].values) for name in ("training", "lengths")
        )
        tokens, deltas, counts = (
            unpack(row[n][0].as_py())[0] for n in ("tokens", "ids", "counts")
        )
        return cls(
            train_mask, lengths, tokens.astype(np.int32), np.cumsum(deltas), counts
        )

    def grams(self, order: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return sorted distinct n-grams as id columns, and the index of the one ending each token.

        Missing context at the start of a text is padded with end tokens.
        """
        columns = [self.tokens]
        while len(columns) < order:
            columns.insert(0, np.roll(columns[0], 1))
            columns[0][lengths_to_offsets(self.lengths)[:-1]] = self.tokens[-1]
        ngram_codes, ngram_indices = distinct_rows(columns)
        return [self.ids.take(column) for column in ngram_codes], ngram_indices
