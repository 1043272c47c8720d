"""Test the accuracy of compression-based language identification on held-out texts."""

import random

import pytest

from cartilha.errors import SizeLimitError
from cartilha.llm.language import (
    identify_languages,
    filter_identified_documents,
    train_dictionaries,
)
from cartilha.llm.queries import document_languages
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    random_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(7)
    rows = [(random_text(rng, lang, 60), lang) for lang in ("aa", "bb") * 60]
    return spark.createDataFrame(
        [*rows, (None, "cc"), ("123", "dd"), ("text", None)], LABELLED_SCHEMA
    )


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return train_dictionaries(labelled)


def test_dictionaries_respect_size_limits_and_ignore_order_and_duplicates(
    labelled, dictionaries
):
    assert list(dictionaries) == ["aa", "bb"]
    assert train_dictionaries(labelled.union(labelled).repartition(3)) == dictionaries
    assert max(map(len, train_dictionaries(labelled, 4, 10).values())) <= 4 * 11
    with pytest.raises(SizeLimitError):
        train_dictionaries(labelled, max_languages=1)


def test_accepts_only_known_languages(spark, dictionaries):
    rng = random.Random(8)
    texts = [
        random_text(rng, "aa", 20),
        random_text(rng, "bb", 30_000).upper(),
        "東京 大阪 京都",
    ]
    texts += [None, "", "12 ?!", texts[0]]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "score", "lang_pred", "accepted"
    )
    result = collect_by_id(identify_languages(docs, dictionaries))
    assert [result[doc_id].lang_pred for doc_id in (0, 1, 6)] == ["aa", "bb", "aa"]
    assert {
        (result[doc_id].lang_pred, result[doc_id].score) for doc_id in (3, 4, 5)
    } == {("und", 0)}

    filtered = filter_identified_documents(docs, dictionaries)
    assert filtered.columns == docs.columns and sorted(collect_by_id(filtered)) == [
        0,
        1,
        6,
    ]


def test_tie_predicts_first_language_alphabetically_and_is_rejected(
    spark, dictionaries
):
    docs = make_documents(spark, [random_text(random.Random(9), "aa", 50)])
    identical_dictionaries = {"zz": dictionaries["aa"], "yy": dictionaries["aa"]}
    assert identify_languages(docs, identical_dictionaries).first()[2:] == (
        "yy",
        0,
        False,
    )


def test_handles_empty_input_and_empty_training_data(spark, dictionaries):
    assert identify_languages(make_documents(spark, []), dictionaries).collect() == []
    empty_dictionaries = train_dictionaries(spark.createDataFrame([], LABELLED_SCHEMA))
    assert identify_languages(
        make_documents(spark, ["word"]), empty_dictionaries
    ).first()[2:] == ("und", 0, False)


def test_query_accuracy_on_held_out_generated_data(spark, generated):
    docs = spark.read.parquet(str(generated / "documents.parquet")).select(
        "doc_id", "lang"
    )
    result = (
        document_languages(spark, generated)
        .filter("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert sum(row.lang_pred == row.lang for row in result) >= 0.95 * len(result) > 0
    assert all(0 <= row.score <= 1 for row in result)
