"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample and shipped to executors in the task closure. Tasks split
each full text into segments, classify every byte, and average the probabilities over the document.
"""

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanecast.llm.arrays import concat_ranges, to_bytes
from lanecast.llm.execution import add_columns, load_records, save_records
from lanecast.llm.gru import PADDING, ByteNetwork
from lanecast.llm.languages import count_by_language

UNDETERMINED = "und"

_EXCERPT_BYTES = 512
_TRAIN_BATCH_SIZE = 64
# Sized so that the gate activations for one time step fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 512
_LEARNING_RATE = 0.03
_MODEL_SCHEMA = "languages array<string>, weights binary, segment_bytes int"
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.int16)


def _build_padded_segments(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Build a matrix with one padded column per byte range, lowercasing ASCII letters."""
    indices = starts + np.arange(length)[:, None]
    return np.where(
        indices < ends,
        _LOWERCASE_TABLE[data.take(indices, mode="clip")],
        np.int16(PADDING),
    )


def _text_bytes_if_has_letter() -> Column:
    """Return ``text`` as bytes if it contains a letter, otherwise null."""
    return F.when(F.col("text").rlike(r"\p{L}"), F.col("text").cast("binary"))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and its language labels. Both are absent if there was no training data."""

    languages: Sequence[str]
    network: ByteNetwork | None
    segment_bytes: int

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean probability per language, or all zeros for an empty text."""
        data, offsets = to_bytes(texts)
        sizes = np.diff(offsets)
        prob_sums = np.zeros((len(sizes), len(self.languages)))
        if self.network is None:
            return prob_sums
        segment_counts = -(-sizes // self.segment_bytes)
        text_idx = np.repeat(np.arange(len(sizes)), segment_counts)
        segment_idx = concat_ranges(np.zeros_like(segment_counts), segment_counts)
        # Split evenly to avoid a short trailing segment that would be classified without context.
        starts = (
            offsets[text_idx]
            + segment_idx * sizes[text_idx] // segment_counts[text_idx]
        )
        ends = np.append(starts[1:], len(data))
        for batch_start in range(0, len(starts), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            segments = _build_padded_segments(
                data, starts[batch], ends[batch], self.segment_bytes
            )
            np.add.at(
                prob_sums, text_idx[batch], self.network.label(segments).sum(axis=0).T
            )
        return np.minimum(prob_sums / np.maximum(sizes, 1)[:, None], 1.0)


def _sample_training_excerpts(labelled: DataFrame, rows_per_language: int) -> pa.Table:
    """Sample documents and one excerpt from each, choosing both by hash for reproducibility."""
    counts = count_by_language(labelled)
    lang_count = F.create_map(*(F.lit(x) for entry in counts.items() for x in entry))[
        F.col("lang")
    ]
    doc_hash = F.pmod(F.xxhash64("doc_id"), F.lit(2**52))
    # Downsample first to limit each language's window partition to about 2 * rows_per_language.
    downsampled = labelled.filter(
        doc_hash / 2**52 < 2 * rows_per_language / lang_count
        if counts
        else F.lit(False)
    )
    n_offsets = F.greatest(F.octet_length("text") - _EXCERPT_BYTES, F.lit(0)) + 1
    excerpt = F.substring(
        _text_bytes_if_has_letter(),
        (doc_hash % n_offsets + 1).cast("int"),
        F.lit(_EXCERPT_BYTES),
    )
    row_num = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "excerpt"))
    sample = (
        downsampled.select("lang", doc_hash.alias("draw"), excerpt.alias("excerpt"))
        .filter("excerpt IS NOT NULL")
        .withColumn("turn", row_num)
        .filter(F.col("turn") <= rows_per_language)
    )
    return sample.toArrow().sort_by([("lang", "ascending"), ("turn", "ascending")])


def fit_identifier(
    labelled: DataFrame,
    rows_per_language: int = 1000,
    hidden_size: int = 16,
    segment_bytes: int = 96,
    steps: int = 250,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a model to predict ``lang`` from ``text``, skipping rows with no language or no letter.

    The sample is capped at 512 bytes per document and ``rows_per_language`` documents per language.
    Languages are sampled uniformly during training, so common ones do not dominate rare ones.
    """
    sample = _sample_training_excerpts(
        labelled.select("doc_id", "text", "lang"), rows_per_language
    )
    if not sample.num_rows:
        return LanguageIdentifier([], None, segment_bytes)
    row_langs = np.array(sample["lang"].to_pylist(), object)
    languages, lang_starts, counts = np.unique(
        row_langs, return_index=True, return_counts=True
    )
    data, offsets = to_bytes(sample["excerpt"].combine_chunks())
    rng = np.random.default_rng(seed)

    def iter_training_batches() -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        for step in range(steps):
            labels = rng.integers(len(languages), size=_TRAIN_BATCH_SIZE)
            rows = lang_starts[labels] + rng.integers(counts[labels])
            row_starts = offsets[rows]
            row_ends = offsets[rows + 1]
            starts = rng.integers(
                row_starts, np.maximum(row_ends - segment_bytes, row_starts) + 1
            )
            lr = _LEARNING_RATE * min(1, 2 * (1 - step / steps))
            yield _build_padded_segments(
                data, starts, row_ends, segment_bytes
            ), labels, lr

    network = ByteNetwork.random(hidden_size, len(languages), rng)
    network.learn(iter_training_batches())
    return LanguageIdentifier(languages.tolist(), network, segment_bytes)


def save_identifier(
    spark: SparkSession, identifier: LanguageIdentifier, folder: str
) -> None:
    """Save an identifier to a new folder for later inference on unlabelled corpora."""
    np.savez(
        buffer := io.BytesIO(),
        *(identifier.network.weights if identifier.network else []),
    )
    record = (identifier.languages, buffer.getvalue(), identifier.segment_bytes)
    save_records(spark, [record], _MODEL_SCHEMA, folder)


def load_identifier(spark: SparkSession, folder: str) -> LanguageIdentifier:
    """Load an identifier written by :func:`save_identifier`."""
    ((languages, serialized_weights, segment_bytes),) = load_records(spark, folder)
    weights = list(np.load(io.BytesIO(serialized_weights)).values())
    return LanguageIdentifier(
        languages, ByteNetwork(*weights) if weights else None, segment_bytes
    )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Add ``lang_pred`` and its mean probability ``score``, using only the full ``text``.

    Texts that are null or contain no letter get ``und`` with score 0, as do all texts if the
    identifier has no languages. Ties go to the language that sorts first. Requires no shuffle.
    """
    languages = np.array([UNDETERMINED, *identifier.languages], object)

    def predict(texts: pa.Array) -> dict:
        probs = np.column_stack([np.zeros(len(texts)), identifier.probabilities(texts)])
        return {
            "lang_pred": languages[probs.argmax(axis=1)],
            "score": probs.max(axis=1),
        }

    texts = F.coalesce(_text_bytes_if_has_letter(), F.lit(b""))
    return add_columns(documents, [texts], predict, "lang_pred string, score double")
