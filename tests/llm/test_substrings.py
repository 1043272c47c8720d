"""Test substring deduplication and its FM-index against brute force."""

import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartilha.llm.fm_index import FmIndex, MinimumTree, WaveletTree
from cartilha.llm.queries import repeated_substrings_removed
from cartilha.llm.substrings import remove_repeated_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    replace_random_words,
    make_documents_from_pairs,
    random_words,
    with_conflicting_columns,
)

PASSAGES = st.lists(
    st.tuples(st.lists(st.integers(1, 3), max_size=12), st.integers(0, 4)),
    min_size=1,
    max_size=6,
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_substring_dedup(texts, ngram_size):
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        ngrams = [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(ngram_size)
        }
        deduplicated.append([word for i, word in enumerate(words) if i not in removed])
        seen.update(ngrams)
    return deduplicated


def flatten_passages(passages):
    symbols = np.array([symbol for passage, _ in passages for symbol in passage], int)
    lengths, doc_ids = np.array(
        [(len(passage), doc_id) for passage, doc_id in passages]
    ).T
    return symbols, lengths, doc_ids


@given(st.lists(st.integers(0, 9), max_size=200))
@settings(deadline=None)
def test_wavelet_tree_ranks_match_prefix_counts(values):
    symbols = np.array([*values, *range(10)])
    query_symbols, ends = np.divmod(
        np.arange(10 * (len(symbols) + 1)), len(symbols) + 1
    )
    expected = [
        np.sum(symbols[:end] == symbol) for symbol, end in zip(query_symbols, ends)
    ]
    assert WaveletTree(symbols).ranks(query_symbols, ends[None]).tolist() == [expected]


@given(st.lists(st.integers(0, 6), min_size=1, max_size=40), st.integers(0, 7))
@settings(deadline=None)
def test_minimum_tree_finds_next_value_below_bound(values, bound):
    starts = np.arange(len(values) + 1)
    indices_below = [i for i, value in enumerate([*values, -1]) if value < bound]
    result = MinimumTree(np.array(values)).next_below(
        starts, np.full(len(starts), bound)
    )
    assert result.tolist() == [
        min(i for i in indices_below if i >= start) for start in starts
    ]


@given(PASSAGES, PASSAGES)
@settings(deadline=None, max_examples=200)
def test_matching_statistics_consider_only_earlier_documents(passages, queries):
    passages = [*passages, ([1, 2, 3], 2)]

    def longest_match_length(suffix, query_doc_id):
        earlier_passages = [
            bytes(passage) for passage, doc_id in passages if doc_id < query_doc_id
        ]
        return sum(
            any(bytes(suffix[: n + 1]) in text for text in earlier_passages)
            for n in range(len(suffix))
        )

    expected = [
        longest_match_length(query[start:], doc_id)
        for query, doc_id in queries
        for start in range(len(query))
    ]
    assert (
        FmIndex(*flatten_passages(passages))
        .matching_statistics(*flatten_passages(queries))
        .tolist()
        == expected
    )


@pytest.mark.parametrize("shard_words", [500_000, 60])
def test_dedup_matches_brute_force_regardless_of_shard_size(spark, shard_words):
    rng = random.Random(1)
    original = random_words(rng, 300)
    shared_passage = random_words(rng, 14)
    texts = [
        *[
            " ".join(replace_random_words(rng, original, n_edits))
            for n_edits in (3, 0, 0, 10, 40)
        ],
        *[
            "\n".join(random_words(rng, 15) + shared_passage + random_words(rng, 9))
            for _ in range(40)
        ],
        *[" ".join(rng.choices("ab", k=200)) for _ in range(4)],
        *["la " * 3000, "la\t" * 10, "la " * 9, " ".join(2 * random_words(rng, 30))],
        *EDGE_CASE_TEXTS,
    ]
    result = collect_by_id(
        remove_repeated_substrings(make_documents(spark, texts), 10, shard_words)
    )

    for doc_id, (text, expected_words) in enumerate(
        zip(texts, reference_substring_dedup(texts, 10))
    ):
        row, words = result[doc_id], words_of(text)
        assert (words_of(row.kept_text), row.n_words) == (expected_words, len(words))
        assert (
            row.n_removed
            == len(words) - len(expected_words)
            == sum(end - start for start, end in row.removed)
        )
        assert row.n_removed or row.kept_text == text


def test_preserves_whitespace_and_handles_null_ids_and_duplicate_rows(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (2, " x\na  b\tc \ny "),
        (3, "é a b c"),
    ]
    docs = with_conflicting_columns(
        make_documents_from_pairs(spark, rows),
        "offset",
        "text_hash",
        "anchor",
        "removed",
    )
    result = remove_repeated_substrings(docs, 3).orderBy("doc_id").collect()
    assert [row.kept_text for row in result] == [
        "a b c",
        "a b c",
        "a b c",
        " x\ny ",
        "é ",
    ]
    assert [row.removed for row in result] == [[], [], [], [(1, 4)], [(1, 4)]]
    assert {(row.extra, row.offset, row.text_hash) for row in result} == {("mine",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents(spark, [])).collect() == []


def test_query_digests_match_reference_on_generated_data(spark, generated):
    docs = pq.read_table(generated / "documents.parquet").sort_by("doc_id").to_pydict()
    expected_texts = [
        " ".join(words).encode()
        for words in reference_substring_dedup(docs["text"], 50)
    ]
    result = collect_by_id(repeated_substrings_removed(spark, generated))
    assert sum(row.n_removed for row in result.values()) > 0
    assert [result[doc_id].kept_sha256 for doc_id in docs["doc_id"]] == [
        hashlib.sha256(text).hexdigest() for text in expected_texts
    ]
