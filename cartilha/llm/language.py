"""Compression-based language identification using one dictionary per language.

Each dictionary is a sample of labelled text that zstandard treats as a prefix of the input.
Documents are classified within their partitions, without a shuffle.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.llm.arrays import iter_text_chunks, to_struct_array
from cartilha.llm.columns import unused_column_name, with_struct_fields
from cartilha.operators.bounded import collect_bounded

UNDETERMINED = "und"
MIN_MARGIN = 0.01

_COMPRESSION_LEVEL = 5
# Compress in frames of this size; otherwise a long text would act as its own dictionary.
_FRAME_BYTES = 2048
_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_PREDICTION_SCHEMA = "lang_pred string, score double, accepted boolean"


def train_dictionaries(
    labelled_docs: DataFrame,
    max_excerpts: int = 768,
    excerpt_chars: int = 256,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a raw-content dictionary per language from the ``text`` and ``lang`` columns.

    Each language's sample is limited to ``max_excerpts`` buckets of ``excerpt_chars`` characters.
    Texts are bucketed by hash and each bucket keeps the lowest hash, so the result is independent
    of row order and duplicate texts count once. Rows with a null language or no letters are
    ignored; if no rows remain, the result is empty. Raises an error if there are more than
    ``max_languages`` languages.
    """
    text_hash = F.xxhash64("text")
    offset = F.pmod(
        F.hash("text"), F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    )
    entry = F.struct(
        text_hash, F.substring("text", offset + 1, excerpt_chars).alias("excerpt")
    )
    samples = (
        labelled_docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select(
            "lang",
            F.pmod(text_hash, F.lit(max_excerpts)).alias("slot"),
            entry.alias("entry"),
        )
        .groupBy("lang", "slot")
        .agg(F.min("entry").alias("entry"))
        .groupBy("lang")
        .agg(F.array_join(F.sort_array(F.collect_list("entry"))["excerpt"], " "))
    )
    sample_rows = collect_bounded(samples, max_languages, "languages")
    return {lang: _normalise_text(sample) for lang, sample in sorted(sample_rows)}


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Annotate each document with the language whose dictionary compresses its text best.

    ``lang_pred`` is the predicted language, with ties broken alphabetically. ``score`` is its
    margin from 0 to 1: the fraction of bytes saved over the runner-up, which may be the
    no-dictionary baseline. ``accepted`` is false if the margin is below ``min_margin``.

    Texts that are null or have no letters are labelled ``und``, score 0 and are not accepted. The
    same applies to all texts if ``dictionaries`` is empty. Texts are never truncated, and
    identical texts get the same result.
    """
    return with_struct_fields(
        docs, _make_language_udf(docs, dictionaries, min_margin)("text")
    )


def filter_identified_documents(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return the documents accepted by :func:`identify_languages`, keeping the input columns."""
    accepted = _make_language_udf(docs, dictionaries, min_margin)("text").accepted
    temp_col = unused_column_name(docs)
    return docs.withColumn(temp_col, accepted).filter(F.col(temp_col)).drop(temp_col)


def _make_language_udf(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float
):
    """Broadcast the dictionaries and return a UDF that predicts the language of each text."""
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(dictionaries.items()))
    )

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [
            *map(_make_compressor, broadcast_dicts.value.values()),
            _make_compressor(b""),
        ]
        for texts in iter_text_chunks(batches):
            yield _predict_languages(
                texts, list(broadcast_dicts.value), compressors, min_margin
            )

    return classify


def _normalise_text(text: str) -> bytes:
    """Strip weak language signals: case, ASCII digits and punctuation, and extra whitespace."""
    return b" ".join(text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split())


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=dictionary, write_content_size=False
    )


def _compressed_sizes(
    text: str, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    normalised = _normalise_text(text)
    frames = [
        normalised[start : start + _FRAME_BYTES]
        for start in range(0, len(normalised), _FRAME_BYTES)
    ]
    return [
        sum(map(len, map(compressor.compress, frames))) for compressor in compressors
    ]


def _predict_languages(
    texts: pa.Array,
    languages: list[str],
    compressors: list[zstandard.ZstdCompressor],
    min_margin: float,
) -> pa.StructArray:
    """Predict the language of each text in a batch.

    ``compressors`` has one entry per language, followed by the no-dictionary baseline.
    """
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    is_scorable = has_letter.to_numpy(zero_copy_only=False) & bool(languages)
    lang_idx = np.full(len(texts), len(languages))
    margin = np.zeros(len(texts))
    if is_scorable.any():
        scorable_texts = texts.filter(has_letter).to_pylist()
        sizes = np.array(
            [_compressed_sizes(text, compressors) for text in scorable_texts], float
        )
        rows = np.arange(len(sizes))
        best_idx = sizes[:, :-1].argmin(axis=1)
        best_sizes = sizes[rows, best_idx]
        sizes[rows, best_idx] = np.inf
        lang_idx[is_scorable], margin[is_scorable] = best_idx, np.maximum(
            1 - best_sizes / sizes.min(axis=1), 0
        )
    return to_struct_array(
        lang_pred=pa.array([*languages, UNDETERMINED]).take(lang_idx),
        score=margin,
        accepted=is_scorable & (margin >= min_margin),
    )
