"""Test byte-level BPE for parity with tiktoken and lossless round trips."""

import base64
import hashlib
import struct

import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cartilha.errors import CartilhaError
from cartilha.llm.bpe import decode, encode
from cartilha.llm.queries import RANKS_FILE, token_round_trip
from cartilha.llm.vocabulary import Vocabulary, merge_word
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_documents_from_pairs,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(RANKS_FILE)


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "expected",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@given(
    st.text("aab e'sß東7.\n\t\x1c\x85\xa0🙂", max_size=60)
    | st.text(st.characters(codec="latin1"))
)
@settings(deadline=None, max_examples=300)
def test_merge_word_matches_tiktoken(vocabulary, expected_ids, text):
    words = [word.encode() for word in regex.findall(vocabulary.pattern, text)]
    assert sum(
        (merge_word(word, vocabulary.ranks) for word in words), []
    ) == expected_ids(text)


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_encode_matches_tiktoken_and_round_trips(
    spark, vocabulary, expected_ids, block_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's  the   cat, the <|endoftext|> 2024\n\n",
        "the cat " * 30_000,
    ] * 2
    encoded = encode(make_documents(spark, texts), vocabulary, block_bytes)
    assert sorted(encoded.collect()) == list(enumerate(map(expected_ids, texts)))
    decoded = sorted(decode(encoded, vocabulary).collect())
    assert decoded == [
        (doc_id, (text or "").encode()) for doc_id, text in enumerate(texts)
    ]


def test_encode_handles_nulls_duplicates_and_empty_input(
    spark, vocabulary, expected_ids
):
    rows = [(None, "a cat"), (1, "a cat"), (1, "a cat")]
    encoded = encode(
        with_conflicting_columns(
            make_documents_from_pairs(spark, rows), "ids", "block"
        ),
        vocabulary,
    )
    assert encoded.orderBy("doc_id").collect() == [
        (doc_id, expected_ids(text)) for doc_id, text in rows
    ]
    assert encode(make_documents(spark, [None]), vocabulary).collect() == [(0, [])]
    assert (
        decode(encode(make_documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_decode_replaces_unknown_ids_and_preserves_other_columns(spark, vocabulary):
    rows = [(0, None), (1, []), (2, [vocabulary.ranks[b"a"], None, 10**8])]
    encoded = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    result = collect_by_id(
        decode(with_conflicting_columns(encoded, "row", "token", "decoded"), vocabulary)
    )
    assert [result[doc_id].decoded.decode() for doc_id in range(3)] == ["", "", "a��"]
    assert (result[2].row, result[2].token, result[2]["odd.name"]) == ("mine",) * 3


def test_vocabulary_must_cover_every_byte(tmp_path):
    (tmp_path / "short").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(CartilhaError, match="every single byte"):
        Vocabulary.read("short", tmp_path)


def test_query_digests_match_reference_on_generated_data(
    spark, generated, expected_ids
):
    result = collect_by_id(token_round_trip(spark, generated))
    for doc in pq.read_table(generated / "documents.parquet").to_pylist():
        ids = expected_ids(doc["text"])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = [
            hashlib.sha256(x).hexdigest() for x in (packed, doc["text"].encode())
        ]
        assert result[doc["doc_id"]] == (doc["doc_id"], len(ids), *digests)
