"""Pack documents into training sequences by concatenating and splitting into fixed-size windows.

The first pass tokenizes the documents and records each one's offset within its partition. A prefix
sum over the partition totals then gives global offsets, and the second pass splits at every
multiple of the sequence length. Each task reads only its own partition, and only the last sequence
can be short.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.llm.arrays import lengths_to_offsets
from lanecast.llm.bpe import ID_BYTES, BytePairCodec
from lanecast.llm.execution import arrow_schema, as_batch, store, text_bytes

_ENCODED_SCHEMA = "doc_id long, token_ids binary, doc_tokens long, local_offset long"


def _token_id_to_bytes(token_id: int) -> bytes:
    return token_id.to_bytes(ID_BYTES, "little")


def _sort_by_doc_id(texts: DataFrame) -> DataFrame:
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    # Break ties by input partition id so that even identical rows spread across range partitions.
    partitioned = texts.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        *sort_keys, "origin"
    )
    return partitioned.sortWithinPartitions(*sort_keys)


def _encode_in_order(
    texts: DataFrame, codec: BytePairCodec, separator_id: int
) -> DataFrame:
    schema = arrow_schema(_ENCODED_SCHEMA)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_offset = 0
        for batch in batches:
            token_ids = codec.encode(batch["text"])
            token_counts = pc.binary_length(token_ids).to_numpy() // ID_BYTES + 1
            offsets = batch_offset + lengths_to_offsets(token_counts)
            batch_offset = offsets[-1]
            columns = [batch["doc_id"], token_ids, token_counts, offsets[:-1]]
            yield as_batch(dict(zip(schema.names, columns, strict=True)), schema)

    return (
        texts.mapInArrow(encode_partition, _ENCODED_SCHEMA)
        .withColumn(
            "token_ids", F.concat("token_ids", F.lit(_token_id_to_bytes(separator_id)))
        )
        .withColumn("partition", F.spark_partition_id())
    )


def _partition_offsets(encoded: DataFrame) -> DataFrame:
    """Return global token offsets, with one row per partition regardless of corpus size."""
    totals = encoded.groupBy("partition").agg(F.sum("doc_tokens").alias("tokens"))
    totals = totals.toArrow().sort_by("partition")
    starts = lengths_to_offsets(totals["tokens"].to_numpy().astype(np.int64))[:-1]
    offsets = pa.table({"partition": totals["partition"], "partition_offset": starts})
    return encoded.sparkSession.createDataFrame(offsets)


def split_into_pieces(
    documents: DataFrame,
    codec: BytePairCodec,
    sequence_length: int = 1024,
    separator_id: int = 0,
    keep_order: bool = False,
) -> DataFrame:
    """Concatenate tokenized documents in ``doc_id`` order and split them at sequence boundaries.

    Returns one boundary record per piece: ``doc_id``, its ``start`` in the document, ``length``,
    packed ``token_ids``, the document's ``doc_tokens``, the ``sequence_id`` and the ``offset`` in
    that sequence. The layout is independent of input partitioning. With ``keep_order`` the input
    order is preserved instead (e.g. for a caller-defined data mixture) and no text is shuffled.

    The separator is appended to every document, so a null or empty text yields just the separator.
    Duplicate rows are all packed, null ids sort first, and other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    # Materialize so that both passes see the same partition ids, even if a task is retried.
    encoded = store(
        _encode_in_order(
            texts if keep_order else _sort_by_doc_id(texts), codec, separator_id
        )
    )
    doc_start = F.col("partition_offset") + F.col("local_offset")
    doc_end = doc_start + F.col("doc_tokens")
    first_seq_id, last_seq_id = (
        F.call_function("div", pos, F.lit(sequence_length))
        for pos in (doc_start, doc_end - 1)
    )
    window_start = F.col("sequence_id") * sequence_length
    piece_start = F.greatest(doc_start, window_start)
    start = piece_start - doc_start
    length = F.least(doc_end, window_start + sequence_length) - piece_start
    return (
        encoded.join(F.broadcast(_partition_offsets(encoded)), "partition")
        .withColumn("sequence_id", F.explode(F.sequence(first_seq_id, last_seq_id)))
        .select(
            "doc_id",
            start.alias("start"),
            length.alias("length"),
            F.substring("token_ids", start * ID_BYTES + 1, length * ID_BYTES).alias(
                "token_ids"
            ),
            "doc_tokens",
            "sequence_id",
            (piece_start - window_start).alias("offset"),
        )
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of :func:`split_into_pieces` into one row per sequence.

    Each row has ``sequence_id``, ``n_tokens``, ``token_ids`` and ``boundaries``. A short sequence
    is padded to the full length, unless its length is a power of two.
    """
    piece = F.struct("offset", "doc_id", "start", "length", "token_ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    token_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["token_ids"])
    )
    padded = F.rpad(
        token_ids, sequence_length * ID_BYTES, F.lit(_token_id_to_bytes(pad_id))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, token_ids)
        .otherwise(padded)
        .alias("token_ids"),
        F.transform("pieces", lambda piece: piece.dropFields("token_ids")).alias(
            "boundaries"
        ),
    )
