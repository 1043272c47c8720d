"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers.

Regexes with validation detect the common formats. A conditional random field (CRF) over word
shapes detects additional formats learned from labelled examples. Detection requires no shuffle.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.arrays import sizes_to_offsets, iter_text_chunks
from cartilha.llm.columns import replace_spans, with_struct_fields
from cartilha.llm.crf import Crf, Sequences
from cartilha.llm.words import WHITESPACE, Words

# The lookbehinds don't affect matches. They stop a failed search from restarting inside a long run.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PII_TYPES = tuple(PATTERNS)

Span = tuple[
    int, int, int
]  # index into PII_TYPES, then start and exclusive end in code points

_CHUNK_BYTES = 2 << 20
_SEPARATORS = WHITESPACE + b",;\"'<>=!?|"
_CHAR_CLASSES = bytes.maketrans(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits).encode()
    + bytes(range(128, 256))
    + _SEPARATORS,
    b"A" * 26 + b"a" * 26 + b"9" * 10 + b"a" * 128 + b" " * len(_SEPARATORS),
)
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "learned": pa.bool_(),
}


def train_tagger(
    labelled_df: DataFrame,
    max_rows: int = 4000,
    max_chars: int = 1000,
    reg_param: float = 0.3,
    max_iter: int = 80,
) -> Crf:
    """Train the CRF tagger on ``text`` and ``spans`` (kind, start and end in code points).

    Training uses the ``max_rows`` distinct rows with the smallest hashes, among those with at most
    ``max_chars`` characters. Rows with null text or null spans are ignored, as are incomplete spans
    and kinds not in ``PII_TYPES``. A tagger trained on no examples predicts no spans.
    """
    valid_spans = F.filter(
        "spans", lambda span: span["kind"].isin(*PII_TYPES) & (span.start < span.end)
    )
    sample = (
        labelled_df.filter((F.length("text") <= max_chars) & F.col("spans").isNotNull())
        .select("text", valid_spans.alias("spans"))
        .distinct()
        .orderBy(F.xxhash64("text"), "spans")
        .limit(max_rows)
        .toArrow()
    )
    words, sequences = _extract_word_shapes(sample["text"].combine_chunks())
    starts, ends = words.code_points(np.arange(len(words)), np.arange(len(words)))
    labels = np.zeros(len(words), int)
    bounds = words.bounds
    for lo, hi, spans in zip(bounds, bounds[1:], sample["spans"].to_pylist()):
        for span in spans:
            overlaps = (starts[lo:hi] < span["end"]) & (ends[lo:hi] > span["start"])
            word_idx = lo + np.flatnonzero(overlaps)
            if not labels[word_idx].any():
                labels[word_idx] = 2 * PII_TYPES.index(span["kind"]) + 2
                labels[word_idx[:1]] -= 1
    return Crf.fit(sequences, labels, len(PII_TYPES), reg_param, max_iter)


def find_personal_data(docs: DataFrame, tagger: Crf) -> DataFrame:
    """Add a ``spans`` column with the PII in each document, sorted by kind and then start.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``learned``
    flag. Each regex contributes its leftmost non-overlapping matches that pass validation: octets
    up to 255 for IPs, 13 to 19 digits with a valid Luhn checksum for cards, and 9 to 15 digits for
    phones. The tagger runs line by line. A predicted span is added unless it overlaps a valid regex
    match or equals a match that failed validation.

    Null or empty text has no spans. Texts and lines are never truncated, duplicate rows get the
    same result, and empty input produces empty output.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, learned: boolean>>")
    def detect_pii(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        patterns = [regex.compile(pattern) for pattern in PATTERNS.values()]
        for texts in iter_text_chunks(batches, _CHUNK_BYTES):
            matches = [
                _find_pattern_matches(text or "", patterns)
                for text in texts.to_pylist()
            ]
            combined = map(_combine_spans, matches, _predict_spans(texts, tagger))
            yield pa.array(combined, pa.list_(pa.struct(_SPAN_FIELDS)))

    return with_struct_fields(docs, F.struct(detect_pii("text").alias("spans")))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a placeholder for its PII type, such as ``[EMAIL]``."""
    sorted_spans = F.array_sort(
        spans, lambda left, right: left["start"] - right["start"]
    )
    return replace_spans(
        text, sorted_spans, lambda span: F.format_string("[%s]", F.upper(span.kind))
    )


def _is_valid(pii_type: str, match: str) -> bool:
    if pii_type == "ip":
        octets = [octet.lstrip("0").zfill(3) for octet in match.split(".")]
        return all(len(octet) == 3 and octet <= "255" for octet in octets)
    digits = re.sub("[^0-9]", "", match)
    if pii_type == "card":
        return 13 <= len(digits) <= 19 and _passes_luhn(digits)
    return pii_type == "email" or 9 <= len(digits) <= 15


def _passes_luhn(digits: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def _find_pattern_matches(text: str, patterns: list) -> dict[Span, bool]:
    """Map the span of each regex match to whether it passes validation."""
    return {
        (type_id, *match.span()): _is_valid(pii_type, match[0])
        for type_id, (pii_type, pattern) in enumerate(zip(PII_TYPES, patterns))
        if pii_type != "email" or "@" in text
        for match in pattern.finditer(text)
    }


def _extract_word_shapes(texts: pa.Array) -> tuple[Words, Sequences]:
    """Return the words, without a trailing period or colon, and one shape sequence per line.

    A shape maps each digit to ``9`` and each run of letters to ``A`` or ``a``. Other characters
    are unchanged.
    """
    words = Words.of(texts, _SEPARATORS)
    classes = np.frombuffer(words.data.translate(_CHAR_CLASSES), np.uint8)
    ends_in_punct = np.isin(classes[words.ends - 1], list(b".:")) & (
        words.ends - words.starts > 1
    )
    words = replace(words, ends=words.ends - ends_in_punct)

    keep_mask = classes != ord(" ")
    is_letter = (classes == ord("a")) | (classes == ord("A"))
    keep_mask[1:] &= ~(is_letter[1:] & (classes[1:] == classes[:-1]))
    keep_mask[words.starts] = True
    keep_mask[words.ends[ends_in_punct]] = False
    offsets = sizes_to_offsets(keep_mask)[np.append(words.starts, len(classes))]
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(classes[np.flatnonzero(keep_mask)]),
    ]
    shapes = pa.Array.from_buffers(
        pa.large_string(), len(words), buffers
    ).dictionary_encode()

    newlines = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    lengths = np.diff(np.union1d(np.searchsorted(words.starts, newlines), words.bounds))
    return words, Sequences(
        shapes.dictionary.to_pylist(), shapes.indices.to_numpy(), lengths
    )


def _predict_spans(texts: pa.Array, tagger: Crf) -> list[list[Span]]:
    words, sequences = _extract_word_shapes(texts)
    labels = np.append(tagger.decode(sequences), 0)
    is_inside_tag = (labels > 0) & (labels % 2 == 0)
    first = np.flatnonzero(labels % 2)
    last = np.flatnonzero((labels[:-1] > 0) & ~is_inside_tag[1:])
    spans = np.stack(
        [words.text_of(first), labels[first] // 2, *words.code_points(first, last)]
    )
    spans_by_text = [[] for _ in range(len(texts))]
    for text_id, *span in spans.T.tolist():
        spans_by_text[text_id].append(tuple(span))
    return spans_by_text


def _combine_spans(
    matches: dict[Span, bool], learned: list[Span]
) -> list[tuple[str, int, int, bool]]:
    valid = [span for span, is_valid in matches.items() if is_valid]
    covered = bytearray(max((end for _, _, end in valid), default=0))
    for _, start, end in valid:
        covered[start:end] = b"\1" * (end - start)
    added = [
        span
        for span in learned
        if span not in matches and not any(covered[span[1] : span[2]])
    ]
    return [
        (PII_TYPES[span[0]], *span[1:], span not in matches)
        for span in sorted(valid + added)
    ]
