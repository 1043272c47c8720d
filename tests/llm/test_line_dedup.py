"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cartilha.llm import line_dedup, line_signatures
from cartilha.llm.columns import document_key
from cartilha.llm.line_dedup import drop_similar_lines, remove_similar_lines
from cartilha.sources.scratch import IntermediateTables
from tests.comparing import get_physical_plan, measure_shuffle_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    replace_random_words,
    make_documents_from_pairs,
    random_words,
    with_conflicting_columns,
)


def removed_lines(texts, threshold):
    (numerator, denominator), seen, removed = (
        Fraction(str(threshold)).as_integer_ratio(),
        set(),
        [],
    )
    for text in texts:
        removed.append([])
        for line_number, line in enumerate((text or "").split("\n")):
            if tokens := frozenset(re.findall(r"\S+", line.lower(), re.ASCII)):
                if any(
                    len(tokens & previous) * denominator
                    >= len(tokens | previous) * numerator
                    for previous in seen
                ):
                    removed[-1].append(line_number)
                seen.add(tokens)
    return removed


@pytest.mark.parametrize("threshold", [0.8, 0.55])
def test_remove_similar_lines_matches_brute_force(spark, threshold):
    rng = random.Random(2)
    originals = [random_words(rng, length) for length in (3, 5, 10, 20, 60, 400, 3000)]
    frequent_tokens = [f"f{i}" for i in range(22)]
    lines = [
        *[
            replace_random_words(rng, line, rng.randint(0, len(line) // 5))
            for line in originals * 12
        ],
        *[line[: len(line) - rng.randint(0, len(line) // 4)] for line in originals * 6],
        *[rng.sample(frequent_tokens, rng.randint(2, 16)) for _ in range(1200)],
        *[replace_random_words(rng, originals[3], 1) for _ in range(400)],
    ]
    rng.shuffle(lines)
    texts = [
        "\n".join(map(" ".join, lines[start : start + 9]))
        for start in range(0, len(lines), 9)
    ]
    texts += [*EDGE_CASE_TEXTS, texts[0].upper(), "\n\n".join(2 * ["said twice"])]
    result = collect_by_id(
        remove_similar_lines(make_documents(spark, texts), threshold)
    )

    for doc_id, (text, expected_removed) in enumerate(
        zip(texts, removed_lines(texts, threshold))
    ):
        lines = [] if text is None else text.split("\n")
        expected_text = "\n".join(
            line
            for line_number, line in enumerate(lines)
            if line_number not in expected_removed
        )
        assert result[doc_id].removed_lines == expected_removed
        assert (result[doc_id].n_lines, result[doc_id].kept_text) == (
            len(lines),
            text and expected_text,
        )


def test_splits_on_ascii_whitespace_and_matches_pairs_at_threshold(spark):
    texts = ["p q r s t", "P\tq\vr\fs  t\r", "\t\v\f\r \n\t\v\f\r ", "p\xa0q r s t"]
    for size in (5, 10, 65, 80, 165, 200, 1000):
        for overlap in (size * 4 // 5, size * 4 // 5 - 1):
            words = [f"{size}-{overlap}-{i}" for i in range(size)]
            texts += [" ".join(words), " ".join(words[:overlap])][
                :: 1 if size % 2 else -1
            ]
    result = collect_by_id(remove_similar_lines(make_documents(spark, texts)))

    expected = removed_lines(texts, 0.8)
    assert expected == [[], [0], [], []] * 8
    assert [result[doc_id].removed_lines for doc_id in range(len(texts))] == expected


def test_pair_verification_shuffles_only_candidate_text(spark, monkeypatch):
    original_store = IntermediateTables.store
    shuffle_bytes = []

    def store_spy(self, df):
        shuffle_bytes.append(measure_shuffle_bytes(df))
        return original_store(self, df)

    monkeypatch.setattr(IntermediateTables, "store", store_spy)
    texts = ["a b c d e", "a b c d", *(f"{i:020000}" for i in range(100))]
    result = collect_by_id(remove_similar_lines(make_documents(spark, texts)))
    assert [doc_id for doc_id, row in result.items() if row.removed_lines] == [1]
    assert 1 < sum(shuffle_bytes) / sum(map(len, texts)) < 1.5


def test_first_pass_checks_only_hot_keys_despite_slot_collisions(spark, monkeypatch):
    original_sift_repeats = line_dedup.sift_repeats
    checked_ids = set()

    def sift_repeats_spy(df, key_hash):
        checked_ids.update(row.doc_id for row in df.collect())
        return original_sift_repeats(df, key_hash)

    monkeypatch.setattr(line_signatures, "_SLOT_BITS", 1)
    monkeypatch.setattr(line_dedup, "sift_repeats", sift_repeats_spy)
    near_duplicates = [f"a b c d e f g h i own{i}" for i in range(300)]
    unrelated = [f"x{i} y{i} z{i}" for i in range(300)]
    result = collect_by_id(
        remove_similar_lines(make_documents(spark, near_duplicates + unrelated))
    )
    assert {doc_id for doc_id, row in result.items() if row.removed_lines} == set(
        range(1, 300)
    )
    assert checked_ids == set(range(300))


def test_shuffle_bytes_per_prefix_token_are_bounded(spark, configure, monkeypatch):
    original_store = IntermediateTables.store
    shuffle_bytes = []

    def store_spy(self, df):
        shuffle_bytes.append(measure_shuffle_bytes(df))
        return original_store(self, df)

    monkeypatch.setattr(IntermediateTables, "store", store_spy)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = [" ".join(f"{line}-{word}" for word in range(100)) for line in range(100)]
    result = collect_by_id(remove_similar_lines(make_documents(spark, texts)))
    assert [result[doc_id].kept_text for doc_id in range(len(texts))] == texts
    n_prefix_tokens = len(texts) * (21 + 12)
    assert 0 < (sum(shuffle_bytes) - sum(map(len, texts))) / n_prefix_tokens < 80


def test_each_prefix_token_is_shuffled_once(spark, configure, monkeypatch):
    original_store = IntermediateTables.store
    shuffle_row_counts = []

    def store_spy(self, df):
        if df.columns == ["later", "earlier"]:
            df.collect()
            stage_pattern = (
                r"ShuffleQueryStage .*rowCount=([\d.E+]+).*\n[ :]*\+- Exchange"
            )
            shuffle_row_counts.extend(
                map(float, re.findall(stage_pattern, get_physical_plan(df)))
            )
        return original_store(self, df)

    monkeypatch.setattr(IntermediateTables, "store", store_spy)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = [" ".join(f"{line}-{word}" for word in range(100)) for line in range(10)]
    result = collect_by_id(
        remove_similar_lines(make_documents(spark, [*texts, texts[0] + " more"]))
    )
    assert [result[doc_id].kept_text for doc_id in range(11)] == [*texts, ""]
    n_prefix_tokens, n_pairs = 11 * 21, 1
    assert sum(shuffle_row_counts) == n_prefix_tokens + n_pairs


def test_removes_line_when_earliest_candidate_is_false_positive(spark):
    texts = [
        " ".join(f"w{i}" for i in range(start, start + 2000)) for start in (0, 460, 240)
    ]
    result = collect_by_id(remove_similar_lines(make_documents(spark, texts)))
    assert [result[doc_id].removed_lines for doc_id in range(3)] == [[], [], [0]]


def test_keeps_first_occurrence_across_full_int64_id_range(spark):
    ids = [-(1 << 63), 1 - (1 << 63), -1, 0, (1 << 63) - 2, (1 << 63) - 1]
    rows = [(doc_id, f"w{i}\nw{i + 1}\nw{i + 1}") for i, doc_id in enumerate(ids)]
    result = collect_by_id(
        remove_similar_lines(make_documents_from_pairs(spark, rows[::-1]))
    )
    assert [result[doc_id].removed_lines for doc_id in ids] == [[2]] + [[0, 2]] * 5


def test_exact_dedup_shuffle_overhead_per_line_is_bounded(spark):
    lines = [f"{i:08}" for i in range(1000)]
    docs = make_documents(spark, ["\n".join(lines)]).select(*document_key(), "text")
    shuffle_bytes = measure_shuffle_bytes(line_dedup._first_occurrences(docs))
    assert 0 < (shuffle_bytes - sum(map(len, lines))) / len(lines) < 64


def test_keeps_first_occurrence_when_different_texts_share_an_id(spark):
    rows = [
        (doc_id, "\n" * n_blank_lines + "a b\na b")
        for doc_id in (2, 1)
        for n_blank_lines in range(6)
    ]
    result = remove_similar_lines(make_documents_from_pairs(spark, rows)).orderBy(
        "doc_id", F.hash("text")
    )
    first, *others = result.collect()
    assert first.removed_lines == [first.n_lines - 1]
    assert [row.removed_lines for row in others] == [
        [row.n_lines - 2, row.n_lines - 1] for row in others
    ]
    assert len(others) == 11


def test_skips_removed_line_scan_when_all_lines_are_kept(spark, monkeypatch):
    fail_if_evaluated = F.raise_error(F.lit("the text was cut apart again")).cast(
        "boolean"
    )
    monkeypatch.setattr(line_dedup, "has_tokens", lambda line: fail_if_evaluated)
    texts = ["a b c", "d e\r\nñandú 東京\nf"]
    result = collect_by_id(remove_similar_lines(make_documents(spark, texts)))
    assert [result[doc_id][2:] for doc_id in (0, 1)] == [
        (1, [], texts[0]),
        (3, [], texts[1]),
    ]


def test_counts_blank_and_removed_lines_at_text_boundaries(spark):
    texts = ["a\n", "\nb", "c\n \nd", "e\na", "b\nf"]
    result = collect_by_id(remove_similar_lines(make_documents(spark, texts)))
    assert [result[doc_id][2:] for doc_id in range(5)] == [
        (2, [], "a\n"),
        (2, [], "\nb"),
        (3, [], "c\n \nd"),
        (2, [1], "e"),
        (2, [0], "f"),
    ]


def test_rarity_levels_reflect_slot_counts(spark):
    n_slots = 1 << line_signatures._SLOT_BITS
    slot = F.col("id")
    hashes = F.array_repeat(slot - n_slots, (slot % 4 + 1).cast("int")).alias("hashes")
    levels = line_signatures.compute_rarity_levels(
        spark.range(n_slots, numPartitions=1).select(hashes)
    )
    assert spark.range(1).select(levels).first()[0] == [0, 2, 3, 4] * (n_slots // 4)


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (None, "a b c d"),
        (2, "d c b a e\n\nz"),
        (3, "Z\n"),
    ]
    docs = with_conflicting_columns(
        make_documents_from_pairs(spark, [*rows, (4, None)]),
        "line",
        "number",
        "kept_text",
    )
    result = drop_similar_lines(docs)
    assert result.columns == docs.columns
    assert [row[:3] for row in result.orderBy("doc_id").collect()] == [
        (doc_id, text, "mine")
        for doc_id, text in [rows[2], *rows[:2], (2, "\nz"), (4, None)]
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(make_documents(spark, [])).collect() == []
