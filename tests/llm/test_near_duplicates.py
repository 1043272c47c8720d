"""Test ProbMinHash signatures, connected components and near-duplicate clusters against brute force."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartilha.llm.components import connected_components
from cartilha.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from cartilha.llm.probminhash import Shingles, probability_jaccard
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    make_documents_from_pairs,
    random_words,
    with_conflicting_columns,
)

SHORT_TEXTS = st.lists(
    st.sampled_from(["a", "b", "C", "longer-than-8"]), min_size=1
).map(" ".join)


def count_shingles(text, shingle_size):
    words = (text or "").lower().encode().split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return Counter(tuple(words[start : start + shingle_size]) for start in starts)


def similarity(x, y):
    weight_pair_counts = Counter(
        (x[shingle], y[shingle]) for shingle in x.keys() | y.keys()
    )
    return sum(
        n_shared
        / sum(
            count * max(xj / xi, yj / yi)
            for (xj, yj), count in weight_pair_counts.items()
        )
        for (xi, yi), n_shared in weight_pair_counts.items()
        if xi and yi
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


@given(SHORT_TEXTS, SHORT_TEXTS)
@settings(deadline=None)
def test_probability_jaccard_matches_definition(left, right):
    shingles = Shingles.of(pa.array([left, None, right]), 2)
    expected = similarity(count_shingles(left, 2), count_shingles(right, 2))
    assert probability_jaccard(shingles[0], shingles[2]) == pytest.approx(expected)
    assert shingles.similarity_bounds()[0, 2] >= expected - 1e-12


@pytest.mark.parametrize(
    "other", ["a b c d", "a a a a a a a a b c d", "a b x", "a a b b b e f g"]
)
def test_signature_match_rate_approximates_probability_jaccard(other):
    shingles = Shingles.of(pa.array(["a b c d", other]), 1)
    left_signature, right_signature = shingles.signatures(8192)
    assert (left_signature == right_signature).mean() == pytest.approx(
        probability_jaccard(*shingles), abs=0.02
    )


def test_signature_is_independent_of_batch():
    text, long_text = (" ".join(random_words(random.Random(n), n)) for n in (40, 4000))
    expected = Shingles.of(pa.array([text]), 5).signatures(64)
    assert (
        Shingles.of(pa.array([long_text, "", text]), 5).signatures(64)[2] == expected
    ).all()


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(60), 60)
    pairs = [
        *zip(chain, chain[1:]),
        *[(170, leaf) for leaf in range(100, 200) if leaf != 170],
    ]
    pairs += [rng.sample(range(200, 300), 2) for _ in range(60)]
    edges = [(max(pair), min(pair)) for pair in pairs * 2]
    expected = reference_connected_components(range(300), edges)
    result = connected_components(spark.createDataFrame(edges, "high long, low long"))
    assert sorted(result.collect()) == [
        (node, label) for node, label in expected.items() if node != label
    ]


@pytest.mark.parametrize("tile_bytes", [2 << 20, 8000])
def test_clusters_match_brute_force(spark, tile_bytes):
    rng = random.Random(4)
    original, common_prefix, mutated = (
        random_words(rng, length) for length in (200, 80, 150)
    )
    texts = [replace_random_words(rng, original, rng.randint(0, 7)) for _ in range(60)]
    texts += [common_prefix + random_words(rng, rng.randint(5, 30)) for _ in range(60)]
    texts += [mutated := replace_random_words(rng, mutated, 2) for _ in range(12)]
    texts += [
        ["la"] * 30_000,
        ["la"] * 20 + ["di"],
        ["LA"] * 5,
        ["la"] * 4,
        *[original] * 20,
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)

    shingles = [count_shingles(text, 5) for text in texts]
    ids = range(len(texts))
    edges = [
        (i, j)
        for i, j in combinations(ids, 2)
        if similarity(shingles[i], shingles[j]) > 0.8 - 1e-9
    ]
    result = cluster_near_duplicates(
        make_documents(spark, texts), tile_bytes=tile_bytes
    )
    assert sorted(result.collect()) == list(
        reference_connected_components(ids, edges).items()
    )


def test_keeps_smallest_id_per_cluster_and_preserves_columns(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (3, None),
        (4, None),
        (5, "b a"),
    ]
    docs = with_conflicting_columns(
        make_documents_from_pairs(spark, rows), "class_id", "digest", "bucket"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row.doc_id for row in deduplicated.orderBy("doc_id").collect()] == [
        None,
        1,
        1,
        3,
        4,
        5,
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []
