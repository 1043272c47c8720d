"""Test that each corpus pipeline stage applies its filtering and preserves clean documents."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cartilha.sources.scratch import materialize
from tests.llm.corpus import collect_by_id, random_text, with_conflicting_columns

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
ITEM_SCHEMA = pa.schema({"item_id": "string", "text": "string"})


def write_tables(data_dir, docs, questions):
    rows = [
        {"doc_id": doc_id, "text": text, "lang": lang} for doc_id, text, lang in docs
    ]
    items = [{"item_id": "made up", "text": text} for text in questions]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(items, ITEM_SCHEMA), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(12)
    clean_docs = [
        (doc_id, random_text(rng, lang, 60), lang)
        for doc_id, lang in enumerate(("aa", "bb") * 30)
    ]
    clean_docs.append((60, random_text(rng, "aa", 20_000), None))
    question = random_text(rng, "aa", 20)
    unique_line = random_text(rng, "aa", 30)
    cases = {
        100: None,
        101: "12 34",
        102: clean_docs[0][1],
        103: f"{unique_line}\n{clean_docs[2][1]}",
        104: clean_docs[4][1]
        .replace(" ", "\n", 1)
        .replace(" ", "\t", 30)
        .replace(" ", "\n", 1),
        105: f"{random_text(rng, 'aa', 40)} {question}",
    }
    docs = [*clean_docs, *[(doc_id, text, None) for doc_id, text in cases.items()]]
    data_dir = write_tables(tmp_path, docs, [question])

    docs = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "ids", "class_id"
    )
    remaining_ids = set(collect_by_id(docs))
    columns = docs.columns
    dropped_per_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        result = collect_by_id(docs := materialize(stage(spark, docs, data_dir)))
        dropped_per_stage.append(sorted(remaining_ids - set(result)))
        remaining_ids = set(result)

    assert dropped_per_stage == [[100, 101], [102], [104], [105], []]
    for doc_id, text, _ in [*clean_docs, (103, unique_line, None)]:
        assert (
            result[doc_id].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        )
        assert result[doc_id].n_tokens == len(result[doc_id].token_ids) > 0


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_nulls_empty_texts_and_duplicate_rows(
    spark, tmp_path, name, stage
):
    rows = [
        (None, None, None),
        (None, "a b", None),
        (1, "", None),
        *2 * [(2, "c d", None)],
    ]
    data_dir = write_tables(tmp_path, rows, [None])
    result = stage(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir)
    assert len(result.collect()) == (0 if name == "language_id" else len(rows))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [])).collect() == []
