"""Licence detection by sentence matching.

Each text is split into sentences, which are normalised and mapped to the identifiers of known
licence sentences. The identifier sequence is then matched against ordered rules. The scan uses
only built-in column functions on individual rows, so it needs no shuffle.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.columns import let, with_struct_fields
from cartilha.llm.license_rules import (
    CUE_WORDS,
    LEGAL_WORDS,
    LICENSES,
    RULES,
    SENTENCE_PATTERNS,
    TERMS,
)

UNKNOWN = "unknown"
NO_TERMS = "none"

_PROSE = "-"
# Do not split on a single line break (licence texts are hard-wrapped) or on "v." for version.
_SENTENCE_END = r"[.!?](?<!\bv\.)\s|\n[ \t\r]*\n"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Annotate each document with the licences detected in its text.

    ``license_sentences`` lists the identifiers of its legal sentences in order, with ``unknown``
    for unrecognised ones. ``licenses`` lists the sorted, distinct licences whose rules match that
    sequence; a licence text with an inserted, missing or reordered sentence does not match.
    ``license_terms`` is the most restrictive category among them (``restricted``, ``copyleft``,
    ``permissive``, ``reserved``). If no licence matches, it is ``unknown`` when the text has a
    legal sentence and ``none`` otherwise.

    Null and empty texts have no sentences. Texts are never truncated, duplicate rows get the same
    result, and an empty input produces an empty output.
    """
    sentences = F.split(F.lower(F.coalesce("text", F.lit(""))), _SENTENCE_END)
    sentences_with_words = F.filter(
        sentences, lambda sentence: sentence.rlike(r"\p{L}{2}")
    )
    return with_struct_fields(
        docs,
        let(
            F.flatten(F.transform(sentences_with_words, _identify_sentence)),
            _build_license_report,
        ),
    )


def _contains_any(sentence: Column, keywords: tuple[str, ...]) -> Column:
    return reduce(or_, map(sentence.contains, keywords))


def _identify_sentence(sentence: Column) -> Column:
    """Return a sentence's identifiers in order. A run-on sentence can match several patterns."""

    def match_patterns(normalised: Column) -> Column:
        positions = [
            F.struct(
                F.regexp_instr(normalised, F.lit(rf"\b(?:{pattern})\b")).alias("place"),
                F.lit(identifier).alias("identifier"),
            )
            for identifier, pattern in SENTENCE_PATTERNS.items()
        ]
        return F.sort_array(F.filter(F.array(*positions), lambda x: x["place"] > 0))[
            "identifier"
        ]

    cleaned = F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))
    normalised = F.replace(cleaned, F.lit("licenc"), F.lit("licens"))
    fallback = F.array(
        F.when(_contains_any(sentence, LEGAL_WORDS), UNKNOWN).otherwise(_PROSE)
    )
    identifiers = let(
        let(normalised, match_patterns),
        lambda matches: F.when(F.size(matches) > 0, matches).otherwise(fallback),
    )
    return F.when(_contains_any(sentence, CUE_WORDS), identifiers).otherwise(
        F.array(F.lit(_PROSE))
    )


def _match_licenses(sequence: Column) -> Column:
    """Return the licences whose rules match a space-delimited, space-padded identifier string."""
    matches = [
        F.when(sequence.contains(f" {' '.join(rule)} "), name) for name, rule in RULES
    ]
    return F.sort_array(F.array_distinct(F.array_compact(F.array(*matches))))


def _build_license_report(identifiers: Column) -> Column:
    legal_sentences = F.array_remove(identifiers, _PROSE)

    def build_report(licenses: Column) -> Column:
        def match_category(category: str) -> Column:
            names = [
                name
                for name, (license_category, _) in LICENSES.items()
                if license_category == category
            ]
            return F.when(F.arrays_overlap(licenses, F.lit(names)), category)

        fallback = F.when(F.size(legal_sentences) > 0, UNKNOWN).otherwise(NO_TERMS)
        return F.struct(
            legal_sentences.alias("license_sentences"),
            licenses.alias("licenses"),
            F.coalesce(*map(match_category, TERMS), fallback).alias("license_terms"),
        )

    sequence = F.concat(F.lit(" "), F.array_join(identifiers, " "), F.lit(" "))
    return let(let(sequence, _match_licenses), build_report)
