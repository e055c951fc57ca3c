"""Document quality filtering based on histogram divergence from per-language references.

Each language's reference is fitted on the corpus itself and holds the distributions of its
character classes and most common words. Documents are scored by their Jensen-Shannon distance from
the nearest reference. Short texts diverge from any reference by chance, so each check requires a
minimum length and allows for the remaining sampling noise.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanecast.llm.arrays import splitmix64, row_sums, to_bytes
from lanecast.llm.execution import (
    MEGABYTE,
    add_columns,
    load_records,
    map_chunks,
    save_records,
    text_bytes,
)
from lanecast.llm.languages import count_by_language
from lanecast.llm.words import RollingHasher, Words

_SYMBOLS = b"#*$%&|<>"
# Character classes, each defined by the UTF-8 lead bytes of its characters.
_CHAR_CLASSES = {
    "vowel": b"aeiouy",
    "consonant": b"bcdfghjklmnpqrstvwxz",
    "capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t",
    "line break": b"\n\v\f\r",
    "stop": b".,;:",
    "exclamation": b"!?",
    "quote, dash or bracket": b"\"'-()",
    "symbol": _SYMBOLS,
    "other sign": b"+/=@[\\]^_`{}~",
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "typographic sign": b"\xc2\xe2",
    "accented Latin": bytes(range(0xC3, 0xCE)),
    "other alphabet": bytes(range(0xCE, 0xE2)),
    "East Asian": bytes(range(0xE3, 0xEE)),
    "pictograph or private": bytes(range(0xEE, 0xF5)),
}
_CLASS_OF_BYTE = np.array(
    [[b in leads for leads in _CHAR_CLASSES.values()] for b in range(256)], float
)
_WORD_CLASS_MASK = np.array(
    [name not in ("space", "line break") for name in _CHAR_CLASSES]
)

_COUNTS_SCHEMA = "lang string, kind string, item binary, n long"
_REFERENCE_SCHEMA = "language string, class_counts array<long>, words array<binary>, word_counts array<long>"
_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, nearest_lang string, char_distance double,
    word_distance double, reason string
"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances range from 0 (identical distributions) to 1 (disjoint)."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    common_words: int = 24
    max_char_distance: float = 0.2
    max_word_distance: float = 0.2
    min_chars_to_compare: int = 100
    min_words_to_compare: int = 50
    # Extra tolerance, as a multiple of the divergence expected from sampling noise.
    noise_allowance: float = 2.0


@dataclass(frozen=True)
class LanguageReference:
    """A language's character-class and common-word counts. The last word bin is all other words."""

    language: str
    class_counts: np.ndarray
    words: Sequence[bytes]
    word_counts: np.ndarray


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance of each row of counts from the reference counts."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / reference.sum()

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    divergence = entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2
    return np.sqrt(np.clip(divergence, 0, 1))


def _count_char_classes(texts: pa.Array) -> np.ndarray:
    data, offsets = to_bytes(texts)
    byte_counts = [
        np.bincount(data[start:end], minlength=256) for start, end in pairwise(offsets)
    ]
    return (np.reshape(byte_counts, (-1, 256)) @ _CLASS_OF_BYTE).astype(np.int64)


def _count_repeated_words(words: Words, window_size: int) -> np.ndarray:
    """Count the words in each text covered by a window that occurs more than once in that text."""
    window_starts, text_indices = words.windows(window_size)
    keys = RollingHasher(words)(window_starts, window_size) + splitmix64(
        text_indices.astype(np.uint64)
    )
    sorted_keys = np.sort(keys)
    duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    deltas = np.zeros(len(words.starts) + window_size, np.int8)
    deltas[window_starts] = pc.is_in(keys, pa.array(duplicate_keys)).to_numpy(
        zero_copy_only=False
    )
    deltas[window_size:] -= deltas[:-window_size].copy()
    return row_sums(np.cumsum(deltas) > 0, words.bounds)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _word_distances(
    texts: pa.Array, references: Sequence[LanguageReference]
) -> np.ndarray:
    """Return the common-word histogram distances, with shape (references, texts)."""
    vocab = list(
        dict.fromkeys(word for reference in references for word in reference.words)
    )
    if not vocab:
        return np.zeros((len(references), len(texts)))
    words = Words.split(texts, fold_case=True)
    word_ids = pc.index_in(words.spellings(), pa.array(vocab, pa.large_binary()))
    text_indices = words.owners()[word_ids.is_valid().to_numpy(zero_copy_only=False)]
    word_ids = word_ids.drop_null().to_numpy()
    word_to_id = {word: i for i, word in enumerate(vocab)}
    distances = []
    for reference in references:
        n_bins = len(reference.word_counts)
        id_to_bin = np.full(len(vocab), n_bins - 1)
        id_to_bin[[word_to_id[word] for word in reference.words]] = np.arange(
            n_bins - 1
        )
        counts = np.bincount(
            text_indices * n_bins + id_to_bin[word_ids], minlength=len(texts) * n_bins
        )
        counts = counts.reshape(len(texts), n_bins)
        counts[:, -1] = words.counts - counts[:, :-1].sum(axis=1)
        distances.append(jensen_shannon_distance(counts, reference.word_counts))
    return np.array(distances)


def _evaluate_texts(
    texts: pa.Array, references: Sequence[LanguageReference], rules: QualityRules
) -> dict:
    words = Words.split(texts)
    class_counts = _count_char_classes(texts)
    repeat_counts = _count_repeated_words(words, rules.repeat_window)
    failures = {
        "too short": words.counts < rules.min_words,
        "repetitive": 100 * repeat_counts > rules.max_repeat_percent * words.counts,
    }
    result = {
        "n_words": words.counts,
        "word_chars": class_counts[:, _WORD_CLASS_MASK].sum(axis=1),
        "n_symbols": class_counts[:, list(_CHAR_CLASSES).index("symbol")],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts.to_pylist()],
        "n_repeat_words": repeat_counts,
        "base_failed": np.logical_or(*failures.values()),
        **dict.fromkeys(
            ["nearest_lang", "char_distance", "word_distance"], [None] * len(texts)
        ),
    }

    def exceeds_threshold(
        distance: np.ndarray, threshold: float, n_bins: int, sample_sizes: np.ndarray
    ) -> np.ndarray:
        sampling_noise = (n_bins - 1) / (8 * np.log(2) * np.maximum(sample_sizes, 1))
        return distance**2 > threshold**2 + rules.noise_allowance * sampling_noise

    if references:
        char_dists = np.array(
            [jensen_shannon_distance(class_counts, r.class_counts) for r in references]
        )
        word_dists = _word_distances(texts, references)
        nearest = (char_dists**2 + word_dists**2).argmin(axis=0)
        char_dists, word_dists = (
            d[nearest, np.arange(len(texts))] for d in (char_dists, word_dists)
        )
        n_chars = class_counts.sum(axis=1)
        too_few_chars = n_chars < rules.min_chars_to_compare
        too_few_words = words.counts < rules.min_words_to_compare
        failures["unusual characters"] = ~too_few_chars & exceeds_threshold(
            char_dists, rules.max_char_distance, len(_CHAR_CLASSES), n_chars
        )
        failures["unusual words"] = ~too_few_words & exceeds_threshold(
            word_dists, rules.max_word_distance, rules.common_words + 1, words.counts
        )
        languages = np.array([reference.language for reference in references], object)
        result["nearest_lang"] = pa.array(
            languages[nearest], pa.string(), mask=too_few_chars & too_few_words
        )
        result["char_distance"] = pa.array(char_dists, mask=too_few_chars)
        result["word_distance"] = pa.array(word_dists, mask=too_few_words)

    failed = np.array(list(failures.values()))
    passed = ~failed.any(axis=0)
    reasons = np.array(list(failures), object)[failed.argmax(axis=0)]
    return result | {
        "kept": passed,
        "reason": pa.array(reasons, pa.string(), mask=passed),
    }


def _build_references(
    documents: DataFrame,
    filter_references: Sequence[LanguageReference],
    rules: QualityRules,
) -> list[LanguageReference]:
    """Build references from the documents that pass the checks against ``filter_references``."""

    def count_chunk(texts: pa.Array, languages: pa.Array) -> dict:
        quality = _evaluate_texts(texts, filter_references, rules)
        count_batches = []
        for language in languages.unique():
            rows = pc.indices_nonzero(
                pc.and_(quality["kept"], pc.equal(languages, language))
            )
            lang_texts = texts.take(rows)
            words = Words.split(
                lang_texts if rules.common_words else lang_texts[:0], fold_case=True
            )
            for kind, items, counts in (
                ("word", *words.spellings().value_counts().flatten()),
                ("total", [""], [quality["n_words"][rows].sum()]),
                (
                    "class",
                    list(_CHAR_CLASSES),
                    _count_char_classes(lang_texts).sum(axis=0),
                ),
            ):
                labels = [pa.repeat(label, len(items)) for label in (language, kind)]
                count_batches.append(
                    [*labels, pa.array(items, pa.binary()), pa.array(counts)]
                )
        columns = map(pa.concat_arrays, zip(*count_batches, strict=True))
        return dict(zip(["lang", "kind", "item", "n"], columns, strict=True))

    rank = F.row_number().over(
        Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "item")
    )
    top_items = (
        map_chunks(
            documents, [text_bytes(), "lang"], count_chunk, _COUNTS_SCHEMA, 4 * MEGABYTE
        )
        .filter(
            (F.col("kind") != "word")
            | F.col("item").cast("string").rlike(r"^[\p{L}\p{M}]+\z")
        )
        .groupBy("lang", "kind", "item")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", rank)
        .filter(F.col("place") <= max(rules.common_words, len(_CHAR_CLASSES)))
    )
    counts_by_lang: dict[str, dict[str, dict[bytes, int]]] = defaultdict(
        lambda: defaultdict(dict)
    )
    for row in sorted(top_items.collect(), key=lambda row: (row.lang, row.place)):
        counts_by_lang[row.lang][row.kind][bytes(row.item)] = row.n

    references = []
    for language, lang_counts in counts_by_lang.items():
        if total_words := lang_counts["total"][b""]:
            top_words = dict(islice(lang_counts["word"].items(), rules.common_words))
            class_counts = np.array(
                [lang_counts["class"][name.encode()] for name in _CHAR_CLASSES]
            )
            word_counts = np.array(
                [*top_words.values(), total_words - sum(top_words.values())]
            )
            references.append(
                LanguageReference(language, class_counts, list(top_words), word_counts)
            )
    return references


def fit_references(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> list[LanguageReference]:
    """Fit a reference for each non-null ``lang`` on all of its documents that pass filtering.

    The first pass counts characters in documents that meet the base rules. The second excludes
    outliers from those initial distributions, so low-quality text does not bias the references.

    Common words contain only letters, and ties are broken by sort order. Tasks pre-aggregate
    their chunks before the shuffle, and only a few dozen rows per language are collected.
    """
    labelled = documents.filter(F.col("lang").isin(list(count_by_language(documents))))
    initial_references = _build_references(labelled, [], replace(rules, common_words=0))
    return _build_references(labelled, initial_references, rules)


def save_references(
    spark: SparkSession, references: Sequence[LanguageReference], folder: str
) -> None:
    """Write references to a new folder, so a trusted corpus can be the baseline for others."""
    save_records(
        spark,
        [astuple(reference) for reference in references],
        _REFERENCE_SCHEMA,
        folder,
    )


def load_references(spark: SparkSession, folder: str) -> list[LanguageReference]:
    """Load references written by :func:`save_references`."""
    return [
        LanguageReference(
            language,
            np.array(class_counts),
            list(map(bytes, words)),
            np.array(word_counts),
        )
        for language, class_counts, words, word_counts in load_records(spark, folder)
    ]


def evaluate_quality(
    documents: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add document-level quality metrics, a ``kept`` flag and the first failure ``reason``, if any.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` are raw
    counts. ``base_failed`` flags texts that are too short (including null and empty ones) or too
    repetitive. ``char_distance`` and ``word_distance`` are measured against ``nearest_lang`` (the
    first reference on a tie) and are null when the text is too short to compare. The document's
    own ``lang`` is ignored. If there are no references, only the base rules apply.
    """
    return add_columns(
        documents,
        [text_bytes()],
        lambda texts: _evaluate_texts(texts, references, rules),
        _RESULT_SCHEMA,
    )
