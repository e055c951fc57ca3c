"""Replace PII in text with keyed, format-preserving pseudonyms.

A pseudonym depends only on the key and the value. Equal values therefore map to the same pseudonym
across documents, runs and executors, distinct values never collide, and no lookup table is built.
"""

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.llm.execution import add_columns
from lanecast.llm.feistel import Permutation
from lanecast.llm.personal_formats import FORMATS, PREFILTER_PATTERN

_PII_REGEX = re.compile(
    "|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in FORMATS.items()),
    re.ASCII,
)
_PREFILTER_REGEX = re.compile(PREFILTER_PATTERN)
_RESULT_SCHEMA = "text string, n_replaced long, spans array<struct<kind string, start int, length int>>"


def rewrite_text(
    text: str, permutation: Permutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with valid PII permuted, and each replacement's (kind, start, length)."""
    segments = []
    spans = []
    prev_end = 0
    length_delta = 0
    pos = 0
    while prefilter_match := _PREFILTER_REGEX.search(text, pos):
        pos = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.end())
        line_end = len(text) if line_end < 0 else line_end
        while match := _PII_REGEX.search(text, pos, line_end):
            pseudonym = FORMATS[match.lastgroup][1](match[0], permutation)
            if pseudonym is None:
                pos = match.start() + 1
                continue
            segments += [text[prev_end : match.start()], pseudonym]
            spans.append(
                (match.lastgroup, match.start() + length_delta, len(pseudonym))
            )
            length_delta += len(pseudonym) - len(match[0])
            prev_end = pos = match.end()
        pos = line_end
    return "".join([*segments, text[prev_end:]]), spans


def _rewrite_documents(documents: DataFrame, permutation: Permutation) -> DataFrame:
    def rewrite_chunk(chunk: pa.Array) -> dict:
        texts = chunk.to_pylist()
        spans = [[]] * len(chunk)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(chunk, PREFILTER_PATTERN)
        ).to_pylist():
            texts[row], spans[row] = rewrite_text(texts[row], permutation)
        return {"text": texts, "n_replaced": list(map(len, spans)), "spans": spans}

    return add_columns(
        documents, [F.make_valid_utf8("text")], rewrite_chunk, _RESULT_SCHEMA
    )


def pseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms, and add ``n_replaced`` and ``spans`` columns.

    Card, bank account, social security and phone numbers, IP addresses and dates are validated
    and mapped to other valid values. Email addresses, MAC addresses and credentials keep their
    pattern of letters and digits. Invalid values, such as February 30, and null or empty texts are
    left unchanged. Span starts are zero-based code point offsets into the rewritten text.
    """
    return _rewrite_documents(documents, Permutation(key))


def depseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Reverse :func:`pseudonymize` using the same key.

    All values are restored, but dates may differ in zero padding, and slash-separated dates are
    restored with the month before the day.
    """
    return _rewrite_documents(documents, Permutation(key, backward=True))
