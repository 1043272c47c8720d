"""Test benchmark decontamination against brute-force n-gram matching."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartilha.errors import SizeLimitError
from cartilha.llm import decontamination
from cartilha.llm.decontamination import decontaminate, find_contamination
from cartilha.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    replace_random_words,
    make_documents_from_pairs,
    random_words,
    with_conflicting_columns,
)


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def words_of(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(texts, items):
    ngram_index = {}
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(words[start : start + 13], set()).add(str(item_id))
    lengths = set(map(len, ngram_index))
    for words in map(words_of, texts):
        spans = [
            range(start, start + n)
            for n in lengths
            for start in range(len(words) - n + 1)
        ]
        hits = [span for span in spans if words[span.start : span.stop] in ngram_index]
        item_ids = sorted(
            set().union(*(ngram_index[words[span.start : span.stop]] for span in hits))
        )
        n_hit = len(set().union(*hits))
        yield len(words), n_hit, item_ids, n_hit > 0 and 20 * n_hit >= len(words)


def test_find_contamination_matches_brute_force(spark):
    rng = random.Random(6)
    long_item = random_words(rng, 40)
    filler = random_words(rng, 30_000)
    items = [
        (9, " ".join(long_item)),
        (10, " ".join(long_item[5:20])),
        (2, "Ñandú, 2 cats"),
        (3, None),
    ]
    items += [(4, "?!"), (5, "one"), items[0]]
    texts = [
        long_item,
        long_item[:12],
        replace_random_words(rng, long_item, 1),
        filler + long_item[3:16],
    ]
    texts += [filler[:count] + long_item[:13] for count in (247, 248)]
    texts = [
        *map(" ".join, texts),
        "-".join(long_item).upper(),
        "Ñandú_2 CATS",
        "ñandú 2 cats",
    ]
    texts += EDGE_CASE_TEXTS
    contamination = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    result = contamination.orderBy("doc_id").select(
        "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert result.collect() == list(reference_contamination(texts, items))


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    def make_constant_hasher(_):
        return lambda starts, _: np.zeros(len(starts), np.uint64)

    monkeypatch.setattr(decontamination, "RunHasher", make_constant_hasher)
    index = decontamination._index(
        pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]}), 13
    )
    words = decontamination._normalise_words(pa.array(["a c d", "b a"]))
    result = decontamination._compute_contamination(
        words, index, decontamination.CONTAMINATION_THRESHOLD
    )
    assert result.field("item_ids").to_pylist() == [["2"], []]


def test_removes_contaminated_documents_or_spans_and_preserves_columns(spark):
    clean_text = "é " * 60
    rows = [
        (1, "The secret!"),
        (2, f"{clean_text}the  secret, é"),
        (None, None),
        (3, ""),
        (3, ""),
    ]
    docs = with_conflicting_columns(
        make_documents_from_pairs(spark, rows), "contaminated", "spans"
    )
    result = decontaminate(
        docs, make_benchmark(spark, [(None, "the secret")]), cut_spans=True
    )
    assert result.columns == docs.columns
    assert [row.text for row in result.orderBy("doc_id").collect()] == [
        None,
        f"{clean_text}, é",
        "",
        "",
    ]


def test_accepts_empty_inputs_and_rejects_oversized_benchmark(spark):
    docs = make_documents(spark, ["a b"])
    benchmark = make_benchmark(spark, [(1, "a b")])
    assert decontaminate(docs, make_benchmark(spark, [])).collect() == [(0, "a b")]
    assert decontaminate(make_documents(spark, []), benchmark).collect() == []
    with pytest.raises(SizeLimitError):
        decontaminate(docs, benchmark, max_benchmark_bytes=10)


def test_query_matches_reference_on_generated_data(spark, generated):
    docs = pq.read_table(generated / "documents.parquet").to_pydict()
    items = pq.read_table(generated / "benchmark.parquet").to_pydict()
    result = collect_by_id(benchmark_contamination(spark, generated))
    expected = reference_contamination(
        docs["text"], zip(items["item_id"], items["text"])
    )
    for doc_id, (n_words, n_hit, item_ids, contaminated) in zip(
        docs["doc_id"], expected
    ):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert result[doc_id] == (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            digest,
            contaminated,
        )
    assert any(row.contaminated for row in result.values())
