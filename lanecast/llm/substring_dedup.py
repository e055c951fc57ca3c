"""Substring deduplication against earlier documents, using one FM-index per shard.

Querying every shard with every document would be quadratic, so text is partitioned by content:

1. A window's *anchor* (minimizer) is the smallest hash among its word n-grams. Adjacent windows
   with the same anchor form a *passage*. Identical windows have identical anchors, so partitioning
   by anchor co-locates all matches, and anchors found in only one document can be skipped.
2. Passages are deduplicated before any text is shuffled. Each is shuffled once and queried for up
   to two *readers*: the first document containing it, and the last, which represents the rest.
3. Each shard indexes its passages, queries the index with its readers' passages, and reports
   matches in earlier documents that are at least one window long.
4. An anchor with many distinct passages, such as boilerplate that appears in many contexts, would
   skew its shard. Those passages go through the same steps again with the whole window as the
   anchor, which distributes them evenly.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.llm.arrays import lengths_to_offsets, concat_ranges, run_starts, to_bytes
from lanecast.llm.execution import (
    add_columns,
    arrow_schema,
    as_table,
    map_chunks,
    temp_column_name,
    store,
    text_bytes,
)
from lanecast.llm.fm_index import FmIndex
from lanecast.llm.words import RollingHasher, Words
from lanecast.sources.storage import release

# Each text is keyed by `doc_id` and its content hash, `part`.
_PASSAGES_SCHEMA = (
    "doc_id long, part long, start int, length int, anchor long, digest long"
)
_EXCERPTS_SCHEMA = """
    anchor long, digest long, first_doc long, last_doc long, has_earlier boolean,
    has_later boolean, crowded boolean, text binary
"""
_MATCHES_SCHEMA = "doc_id long, part long, start int, length int, source_id long"
_CLEANED_SCHEMA = """
    text binary, n_words long, n_removed long,
    removed array<struct<start int, length int, source_id long>>
"""


@dataclass(frozen=True)
class SubstringDedupSettings:
    """``window`` is the minimum match length in words. Other fields only affect partitioning."""

    window: int = 50
    anchor_words: int = 16
    shard_words: int = 400_000
    passages_per_anchor: int = 256


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_shared_passages(
    texts: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Return passages whose anchor is in multiple documents, with its min and max ``doc_id``."""
    ngram_size = min(settings.anchor_words, settings.window)

    def split_passages(
        chunk: pa.Array, doc_ids: pa.Array, text_hashes: pa.Array
    ) -> dict:
        words = Words.split(chunk)
        hasher = RollingHasher(words)
        positions = np.arange(max(0, len(words.starts) - ngram_size + 1))
        keys = hasher(positions, ngram_size) >> 32 << 32 | positions.astype(np.uint64)
        starts, text_indices = words.windows(settings.window)
        anchor_positions = _sliding_minimum(keys, settings.window - ngram_size + 1)[
            starts
        ].astype(np.uint32)
        first_windows = run_starts(anchor_positions)
        lengths = (
            np.diff(first_windows, append=len(anchor_positions)) + settings.window - 1
        )
        starts = starts[first_windows]
        text_indices = text_indices[first_windows]
        return {
            "doc_id": doc_ids.take(text_indices),
            "part": text_hashes.take(text_indices),
            "start": starts - words.bounds[text_indices],
            "length": lengths,
            "anchor": hasher(anchor_positions[first_windows], ngram_size).view(
                np.int64
            ),
            "digest": hasher(starts, lengths).view(np.int64),
        }

    passages = store(
        map_chunks(texts, ["text", "doc_id", "part"], split_passages, _PASSAGES_SCHEMA)
    )
    anchors = passages.groupBy("anchor").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    # Materializing the anchors gives them their own shuffle, so Spark can split a skewed join.
    anchors = store(anchors.filter("earliest < latest"))
    shared_passages = store(passages.join(anchors, "anchor"))
    release(passages, anchors)
    return shared_passages


def _deduplicate_passages(
    shared_passages: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Return each distinct passage's first occurrence, flagging skewed anchors as ``crowded``."""
    grouped = shared_passages.groupBy(
        "anchor", "digest", "length", "earliest", "latest"
    ).agg(
        F.min(F.struct("doc_id", "part", "start")).alias("first"),
        F.max("doc_id").alias("last_doc"),
    )
    variant_counts = shared_passages.groupBy("anchor").agg(
        F.count_distinct("digest").alias("variants")
    )
    can_split = F.lit(settings.anchor_words < settings.window)
    skewed_anchors = store(
        variant_counts.filter(
            can_split & (F.col("variants") > settings.passages_per_anchor)
        )
    )
    return grouped.join(skewed_anchors, "anchor", "left").select(
        "anchor",
        "digest",
        "length",
        "first.*",
        F.col("first.doc_id").alias("first_doc"),
        "last_doc",
        (F.col("earliest") < F.col("first.doc_id")).alias("has_earlier"),
        (F.col("latest") > F.col("first.doc_id")).alias("has_later"),
        F.isnotnull("variants").alias("crowded"),
    )


def _with_passage_text(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """Add each passage's text, extracted from its source document."""

    def extract_text(chunk: pa.Array, passage_lists: pa.Array) -> dict:
        words = Words.split(chunk)
        flat = passage_lists.flatten()
        first_words = np.repeat(
            words.bounds[:-1], passage_lists.value_lengths()
        ) + flat.field("start")
        starts = words.starts[first_words]
        ends = words.ends[first_words + flat.field("length") - 1]
        text = [
            words.data[start:end].tobytes()
            for start, end in zip(starts, ends, strict=True)
        ]
        return {field.name: flat.field(field.name) for field in flat.type} | {
            "text": text
        }

    passage_struct = F.struct(*passages.drop("doc_id", "part").columns)
    passages_by_text = passages.groupBy("doc_id", "part").agg(
        F.collect_list(passage_struct).alias("wanted")
    )
    source_texts = texts.dropDuplicates(["doc_id", "part"]).join(
        passages_by_text, ["doc_id", "part"]
    )
    return map_chunks(source_texts, ["text", "wanted"], extract_text, _EXCERPTS_SCHEMA)


def _with_readers(passages: DataFrame) -> DataFrame:
    """Add ``readers``: the passage's first and last doc ids, if they could match an earlier one."""
    first_doc = F.when(F.col("has_earlier"), F.col("first_doc"))
    last_doc = F.when(F.col("last_doc") > F.col("first_doc"), F.col("last_doc"))
    return passages.withColumn("readers", F.array_compact(F.array(first_doc, last_doc)))


def _search_shards(excerpts: DataFrame, n_shards: int, window_size: int) -> DataFrame:
    schema = arrow_schema(_MATCHES_SCHEMA)

    def find_matches(shard: pa.Table) -> pa.Table:
        passages = shard.sort_by("first_doc").combine_chunks().to_batches()[0]
        words = Words.split(passages["text"])
        vocabulary = words.spellings().dictionary_encode()
        symbols = vocabulary.indices.to_numpy() + 1

        def gather_symbols(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            counts = words.counts[rows]
            return symbols[
                concat_ranges(words.bounds[rows], counts)
            ], lengths_to_offsets(counts)

        indexed_rows = np.flatnonzero(
            passages["has_later"].to_numpy(zero_copy_only=False)
        )
        index = FmIndex(
            *gather_symbols(indexed_rows), alphabet=len(vocabulary.dictionary)
        )
        indexed_doc_ids = passages["first_doc"].to_numpy()[indexed_rows]

        query_rows = pc.list_parent_indices(passages["readers"]).to_numpy()
        query_doc_ids = passages["readers"].flatten().to_numpy()
        query_symbols, offsets = gather_symbols(query_rows)
        limits = np.searchsorted(indexed_doc_ids, query_doc_ids)
        lengths, sources = index.matching_statistics(query_symbols, offsets, limits)
        positions = np.flatnonzero(
            (lengths >= window_size) & (np.diff(lengths, prepend=0) >= 0)
        )
        query_indices = np.searchsorted(offsets, positions, "right") - 1
        matches = {
            "doc_id": query_doc_ids[query_indices],
            "part": passages["digest"].take(query_rows[query_indices]),
            "start": positions - offsets[query_indices],
            "length": lengths[positions],
            "source_id": indexed_doc_ids[sources[positions]],
        }
        return as_table(matches, schema)

    sharded = _with_readers(excerpts).withColumn(
        "shard", F.pmod("anchor", F.lit(n_shards))
    )
    return sharded.groupBy("shard").applyInArrow(find_matches, _MATCHES_SCHEMA)


def _find_duplicate_spans(
    texts: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Find spans of (doc_id, part, text) rows that match earlier documents. Spans may overlap."""
    shared_passages = _find_shared_passages(texts, settings)
    passages = store(_deduplicate_passages(shared_passages, settings))
    word_counts_by_skew = dict(passages.groupBy("crowded").sum("length").collect())
    excerpts = store(_with_passage_text(texts, passages))

    n_shards = word_counts_by_skew.get(False, 0) // settings.shard_words + 1
    matches = _search_shards(excerpts.filter("NOT crowded"), n_shards, settings.window)
    intermediates = [shared_passages, passages, excerpts]
    if True in word_counts_by_skew:
        doc_id = F.explode(F.array_distinct(F.array("first_doc", "last_doc"))).alias(
            "doc_id"
        )
        skewed = excerpts.filter("crowded").select(
            doc_id, F.col("digest").alias("part"), "text"
        )
        intermediates.append(
            _find_duplicate_spans(
                skewed, replace(settings, anchor_words=settings.window)
            )
        )
        matches = matches.unionByName(intermediates[-1])

    passage_readers = _with_readers(passages).select(
        "anchor", "digest", "first_doc", F.explode("readers").alias("reader")
    )
    matches = matches.toDF("reader", "digest", "shift", "length", "source_id")
    passage_matches = passage_readers.join(matches, ["reader", "digest"])
    duplicate_spans = store(
        shared_passages.drop("length")
        .distinct()
        .join(passage_matches, ["anchor", "digest"])
        .filter("(doc_id = first_doc) = (reader = first_doc)")
        .selectExpr("doc_id", "part", "start + shift AS start", "length", "source_id")
    )
    release(*intermediates)
    return duplicate_spans


def _merged(matches: np.ndarray) -> list[tuple[int, int, int]]:
    """Merge sorted (start, length, source) rows into disjoint spans with their smallest source."""
    starts, lengths, sources = matches.T
    max_ends = np.maximum.accumulate(starts + lengths)
    first_rows = np.flatnonzero(starts > np.append(-1, max_ends[:-1]))
    lengths = np.maximum.reduceat(max_ends, first_rows) - starts[first_rows]
    return list(
        zip(
            starts[first_rows],
            lengths,
            np.minimum.reduceat(sources, first_rows),
            strict=True,
        )
    )


def _remove_matches(chunk: pa.Array, matches: pa.Array) -> dict:
    words, (data, offsets) = Words.split(chunk.fill_null(b"")), to_bytes(
        chunk.fill_null(b"")
    )
    flat_matches = np.column_stack(matches.flatten().flatten())
    match_offsets = lengths_to_offsets(matches.value_lengths().fill_null(0).to_numpy())
    texts = chunk.to_pylist()
    removed = [[]] * len(chunk)
    for row in np.flatnonzero(np.diff(match_offsets)):
        removed[row] = _merged(
            flat_matches[match_offsets[row] : match_offsets[row + 1]]
        )
        boundaries = [offsets[row]]
        for start, length, _ in removed[row]:
            first_word = words.bounds[row] + start
            # Remove the span's trailing whitespace, or its leading whitespace if it ends the text.
            if first_word + length < words.bounds[row + 1]:
                boundaries += [
                    words.starts[first_word],
                    words.starts[first_word + length],
                ]
            else:
                boundaries += [
                    words.ends[first_word - 1] if start else offsets[row],
                    offsets[row + 1],
                ]
        retained_ranges = np.reshape([*boundaries, offsets[row + 1]], (-1, 2))
        texts[row] = b"".join(data[begin:end] for begin, end in retained_ranges)
    n_removed = [sum(length for _, length, _ in spans) for spans in removed]
    return {
        "text": texts,
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": removed,
    }


def remove_duplicate_substrings(
    documents: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Remove from each ``text`` all word windows that also occur under a smaller ``doc_id``.

    Windows are matched against the original input, and the remaining text keeps its whitespace.
    Adds the original ``n_words``, ``n_removed`` and the ``removed`` word spans, each with the id
    of one earlier document that contains part of it. Duplicates within a document, or across rows
    with the same id, are kept. Null, empty and short texts are unchanged, and rows with a null id
    are neither modified nor matched against.
    """
    doc_id = F.col("doc_id").cast("long")
    text_hash = F.xxhash64("text")
    texts = (
        documents.select(doc_id, text_hash, text_bytes())
        .toDF("doc_id", "part", "text")
        .dropna()
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "length", "source_id"))
    )
    id_col, hash_col, matches_col = temp_cols = [temp_column_name() for _ in range(3)]
    spans_by_text = (
        _find_duplicate_spans(texts, settings)
        .groupBy("doc_id", "part")
        .agg(sorted_spans)
        .toDF(*temp_cols)
    )
    join_condition = (doc_id == F.col(id_col)) & (text_hash == F.col(hash_col))
    joined = documents.join(spans_by_text, join_condition, "left")
    inputs = [F.col("text").cast("binary"), F.col(matches_col)]
    cleaned = add_columns(joined, inputs, _remove_matches, _CLEANED_SCHEMA).drop(
        *temp_cols
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))
