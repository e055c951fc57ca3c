"""Byte-level byte-pair encoding (BPE) and decoding of a text column.

Short words are merged using parallel contiguous arrays of tokens and adjacent-pair ranks. Each
step finds the lowest-ranked pair, merges it and recomputes the two neighbouring ranks. This is
vectorized over all distinct words in a chunk.

Token ids are stored as little-endian unsigned 32-bit integers in a binary column, which Spark can
slice and hash directly and a trainer can read without parsing.
"""

import heapq
import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from lanecast.llm.arrays import from_bytes, lengths_to_offsets, to_bytes
from lanecast.llm.execution import MEGABYTE, add_columns, text_bytes

ID_BYTES = 4

# Byte-level pre-tokenization pattern: contractions, letters, numbers, other symbols, whitespace.
_WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_FALLBACK_PRE_TOKENIZER = pre_tokenizers.Split(Regex(_WORD_PATTERN.pattern), "isolated")
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_SHORT_WORD_BYTES = 64
_NO_MERGE = np.iinfo(np.int32).max


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes: visible Latin-1 as is, the rest from U+0100 onwards."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ]
    added_tokens_supported = not any(
        " " in token["content"]
        or token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        for token in config["added_tokens"]
    )
    if not (
        model["type"] == "BPE"
        and not any(model.get(name) for name in unsupported_options)
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and added_tokens_supported
    ):
        raise ValueError("Only plain byte-level BPE without a normalizer is supported.")


def _pre_tokenize(text: str) -> list[str]:
    """Split text into words, deferring to ``tokenizers`` to classify newer Unicode characters."""
    if text.isascii() or "".join(text.split()).isprintable():
        return _WORD_PATTERN.findall(text)
    return [word for word, _ in _FALLBACK_PRE_TOKENIZER.pre_tokenize_str(text)]


def _concat_binary_parts(parts: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate consecutive binary values; output ``i`` starts at part ``group_offsets[i]``."""
    data, offsets = to_bytes(parts)
    return from_bytes(data, offsets[group_offsets])


class BytePairCodec:
    """A BPE vocabulary and its merge rules. Size depends on the tokenizer file, not the corpus."""

    def __init__(self, path: str):
        """Load a byte-level BPE file in the JSON format of the ``tokenizers`` library."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _check_supported(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._added_pattern = regex.compile(r"(\L<added>)", added=list(self._added))

        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self.size = max(id_to_bytes) + 1
        token_bytes = [id_to_bytes.get(token_id, b"") for token_id in range(self.size)]
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        pair_keys = np.array(
            [vocab[left] * self.size + vocab[right] for left, right in merges], np.int64
        )
        self._pairs = np.append(np.sort(pair_keys), self.size**2)
        self._pair_ranks = np.append(np.argsort(pair_keys), _NO_MERGE).astype(np.int32)
        self._byte_pair_ranks = self._ranks(
            self._byte_ids[:, None], self._byte_ids[None, :]
        )

        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            _UNICODE_SPACE_LEAD_BYTES + [token.encode()[0] for token in self._added]
        ] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        data, offsets = to_bytes(texts)
        # A space before a visible character always starts a word, so it is safe to split there.
        # The regex then runs only once per distinct segment.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & self._opens_word[data[1:]]
        is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = from_bytes(data, segment_offsets).dictionary_encode()
        encoded_segments = self._encode_stretches(segments.dictionary).take(
            segments.indices
        )
        return _concat_binary_parts(
            encoded_segments, np.searchsorted(segment_offsets, offsets)
        )

    def decode(self, packed_ids: pa.Array) -> list[str]:
        """Decode each row of packed ids. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        data, offsets = to_bytes(packed_ids)
        ids = data.view("<u4")
        token_bytes = self._spellings.take(pa.array(ids, mask=ids >= self.size))
        texts = _concat_binary_parts(token_bytes.fill_null(b""), offsets // ID_BYTES)
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _encode_stretches(self, segments: pa.Array) -> pa.Array:
        """Encode each segment as packed ids. Most are single words, detected directly in Arrow."""
        is_word = pc.match_substring_regex(
            segments.view(pa.large_string()), r"^ ?\pL+\z"
        )
        word_indices = pc.indices_nonzero(is_word)
        mixed_indices = pc.indices_nonzero(pc.invert(is_word))
        split_words = []
        word_counts = [1] * len(word_indices)
        for words in map(
            self._split, segments.take(mixed_indices).to_numpy(zero_copy_only=False)
        ):
            split_words += words
            word_counts.append(len(words))
        words = pa.concat_arrays(
            [segments.take(word_indices), pa.array(split_words, pa.large_binary())]
        )
        words = words.dictionary_encode()
        ids = _concat_binary_parts(
            self._encode_words(words.dictionary).take(words.indices),
            lengths_to_offsets(word_counts),
        )
        return ids.take(
            np.argsort(np.concatenate([word_indices, mixed_indices]), kind="stable")
        )

    def _split(self, segment: bytes) -> list[str]:
        text = segment.decode(errors="replace")
        if not any(map(text.__contains__, self._added)):
            return _pre_tokenize(text)
        parts = self._added_pattern.split(text)
        return [
            w
            for part in parts
            for w in ([part] if part in self._added else _pre_tokenize(part))
        ]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = np.asarray(left, np.int64) * self.size + right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys,
            self._pair_ranks[indices],
            np.int32(_NO_MERGE),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = to_bytes(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # A word has at most one id per byte, so its ids can be written at its byte offset.
        ids = np.full(len(data), -1, "<i4")
        for token, token_id in self._added.items():
            if (word_index := words.index(token.encode()).as_py()) >= 0:
                ids[starts[word_index]], lengths[word_index] = token_id, 0
        for word_index in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            merged = self._merge_long(
                data[offsets[word_index] : offsets[word_index + 1]]
            )
            (
                ids[starts[word_index] : starts[word_index] + len(merged)],
                lengths[word_index],
            ) = (merged, 0)
        self._merge_short(data, starts, lengths, ids)
        is_written = ids >= 0
        return from_bytes(
            ids[is_written], lengths_to_offsets(is_written)[offsets] * ID_BYTES
        )

    def _merge_short(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge short words into ``ids``, batching words of equal token count into one matrix."""
        max_width = int(lengths.max(initial=1))
        active_starts = np.zeros(0, np.int64)
        tokens = np.zeros((0, max_width), np.int32)
        ranks = np.zeros((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_starts = starts[lengths == width]
            word_bytes = data[new_starts[:, None] + columns]
            initial_ranks = np.full(word_bytes.shape, _NO_MERGE, np.int32)
            initial_ranks[:, :-1] = self._byte_pair_ranks[
                word_bytes[:, :-1], word_bytes[:, 1:]
            ]
            active_starts = np.concatenate([active_starts, new_starts])
            tokens = np.concatenate([tokens, self._byte_ids[word_bytes]])
            ranks = np.concatenate([ranks, initial_ranks])

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(ranks)), merge_pos]
            can_merge = min_ranks != _NO_MERGE
            ids[active_starts[~can_merge, None] + columns] = tokens[~can_merge]

            keep_mask = can_merge[:, None] & (columns != merge_pos[:, None] + 1)
            active_starts = active_starts[can_merge]
            merge_pos = merge_pos[can_merge]
            tokens = tokens[keep_mask].reshape(len(active_starts), width - 1)
            ranks = ranks[keep_mask].reshape(len(active_starts), width - 1)
            rows = np.arange(len(active_starts))
            tokens[rows, merge_pos], ranks[rows, merge_pos] = (
                self._merged[min_ranks[can_merge]],
                _NO_MERGE,
            )
            for pair_pos in (merge_pos - 1, merge_pos):
                in_bounds = (pair_pos >= 0) & (pair_pos < width - 2)
                row, left = rows[in_bounds], pair_pos[in_bounds]
                ranks[row, left] = self._ranks(tokens[row, left], tokens[row, left + 1])

    def _merge_long(self, word_bytes: np.ndarray) -> Sequence[int]:
        """Apply the same merges to a long word using a heap, since rescanning it is quadratic."""
        tokens = self._byte_ids[word_bytes].tolist()
        end = len(word_bytes)
        ranks = [
            *self._byte_pair_ranks[word_bytes[:-1], word_bytes[1:]].tolist(),
            _NO_MERGE,
        ]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right] = int(self._merged[rank]), -1
            ranks[pos] = ranks[right] = _NO_MERGE
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    ranks[left] = int(self._ranks(tokens[left], tokens[next_pos[left]]))
                    if ranks[left] != _NO_MERGE:
                        heapq.heappush(heap, (ranks[left], left))
        return [token for token in tokens if token >= 0]


def encode(
    documents: DataFrame, codec: BytePairCodec, round_trip: bool = False
) -> DataFrame:
    """Tokenize each ``text`` in full, adding packed ``token_ids`` and their count, ``n_tokens``.

    Null or empty text produces no ids. Special tokens in the text map to their ids, but none are
    inserted. No shuffle is required. ``round_trip`` also adds the ``decoded`` text, avoiding the
    second Python worker per task that :func:`decode` would start.
    """

    def encode_chunk(texts: pa.Array) -> dict:
        packed_ids = codec.encode(texts)
        encoded = {
            "token_ids": packed_ids,
            "n_tokens": np.diff(to_bytes(packed_ids)[1]) // ID_BYTES,
        }
        return (
            encoded | {"decoded": codec.decode(packed_ids)} if round_trip else encoded
        )

    output_schema = "token_ids binary, n_tokens long" + (
        ", decoded string" if round_trip else ""
    )
    return add_columns(
        documents, [text_bytes()], encode_chunk, output_schema, 4 * MEGABYTE
    )


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode the packed ``token_ids`` into a ``decoded`` column, including special tokens.

    Null decodes to an empty string, unknown ids are skipped and invalid UTF-8 becomes U+FFFD.
    """
    packed_ids = F.coalesce("token_ids", F.lit(b""))
    return add_columns(
        df, [packed_ids], lambda ids: {"decoded": codec.decode(ids)}, "decoded string"
    )
