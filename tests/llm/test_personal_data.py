"""Test PII detection with regexes and the CRF tagger. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from cartilha.llm.crf import Crf, Sequences
from cartilha.llm.personal_data import (
    PATTERNS,
    find_personal_data,
    redact_spans,
    train_tagger,
)
from cartilha.llm.queries import personal_data_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def make_local_phone_example(rng):
    """Return (text, spans) with a labelled phone number that the regexes miss and a non-PII date."""
    phone = f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    prefix = f"{random_text(rng, 'bb', rng.randint(1, 6))} "
    suffix = f", {random_text(rng, 'aa', 2)} 2024-0{rng.randint(1, 9)}-11 {rng.randrange(999)}."
    return prefix + phone + suffix, [("phone", len(prefix), len(prefix + phone))]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(10)
    rows = [make_local_phone_example(rng) for _ in range(60)]
    return spark.createDataFrame(
        [*rows, (None, []), ("x", None), ("x", [(None, 0, 1)])], LABELLED_SCHEMA
    )


@given(
    st.lists(st.sampled_from([*"a1.@+- (", "1.2", "a@b.c", "+12"]), max_size=25).map(
        "".join
    )
)
@settings(deadline=None, max_examples=500)
def test_guarded_patterns_match_reference_patterns(text):
    for kind, pattern in PATTERNS.items():
        expected_spans = [
            match.span() for match in re.finditer(REFERENCE_PATTERNS[kind], text)
        ]
        assert [
            match.span() for match in regex.finditer(pattern, text)
        ] == expected_spans


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(3)
    lengths = np.array([3, 1, 5, 2, 5])
    sequences = Sequences(
        ["a", "9", "Aa"], rng.integers(3, size=lengths.sum()), lengths
    )
    untrained = Crf.fit(
        sequences, np.zeros(lengths.sum(), int), entities=2, penalty=1, steps=0
    )
    weights = rng.normal(size=untrained.weights.shape) / 3
    model = Crf(
        untrained.features, weights, untrained.transitions + rng.normal(size=(5, 5))
    )
    shape_scores = [
        sum(weights[model.features[name]] for name in names)
        for names in sequences.features()
    ]
    scores = sum(
        np.array(shape_scores)[codes, position]
        for position, codes in enumerate(sequences.contexts())
    )

    def brute_force_decode(emissions):
        def score_labels(labels):
            transition_scores = model.transitions[[0, *labels[:-1]], labels]
            return (
                emissions[range(len(emissions)), labels].sum() + transition_scores.sum()
            )

        return max(product(range(5), repeat=len(emissions)), key=score_labels)

    expected = np.concatenate(
        [
            brute_force_decode(emissions)
            for emissions in np.split(scores, lengths.cumsum()[:-1])
        ]
    )
    assert expected.any() and model.decode(sequences).tolist() == expected.tolist()


def test_tagger_detects_held_out_phone_numbers_without_false_positives(spark, labelled):
    rng = random.Random(11)
    examples = [make_local_phone_example(rng) for _ in range(40)] + [
        (text, []) for text in EDGE_CASE_TEXTS
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [text for text, _ in 2 * examples]), "spans"
    )
    tagger = train_tagger(labelled)
    result = collect_by_id(find_personal_data(docs, tagger))
    for doc_id, (_, spans) in enumerate(2 * examples):
        assert result[doc_id].spans == [(*span, True) for span in spans]
    assert find_personal_data(make_documents(spark, []), tagger).collect() == []


def test_drops_invalid_matches_and_uses_code_point_offsets(spark, labelled):
    valid_text = (
        "🙂 +1 (555) 010-9999 or 10.0.0.255 or a.b@c.test or 4111-1111-1111-1111"
    )
    invalid_text = "10.0.0.256 or 4111 1111 1111 1112 or +12 345 or a@b"
    result = collect_by_id(
        personal_data_report(
            make_documents(spark, [valid_text, invalid_text, None]), labelled
        )
    )
    expected_spans = "email:37:47,ip:23:33,card:51:70,phone:2:19"
    assert result[0] == (
        0,
        1,
        1,
        1,
        1,
        hashlib.sha256(expected_spans.encode()).hexdigest(),
        expected_spans,
    )
    assert (
        result[1][1:6] == result[2][1:6] == (0, 0, 0, 0, hashlib.sha256().hexdigest())
    )


def test_redacts_end_of_long_text_without_training_data(spark):
    filler = "word " * 20_000
    tagger = train_tagger(spark.createDataFrame([], LABELLED_SCHEMA))
    result = find_personal_data(
        make_documents(spark, [f"{filler}1.2.3.4, a@b.test!"]), tagger
    )
    assert (
        result.select(redact_spans(result.text, result.spans)).first()[0]
        == f"{filler}[IP], [EMAIL]!"
    )
