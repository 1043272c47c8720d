"""Queries that run each corpus operator on full source tables with production settings.

The tables are ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``pages``
(page_id, url) and ``embeddings`` (vec_id, embedding). Long outputs are reported as digests so that
two runs can be compared row by row; the underlying operators return the full outputs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.llm.bpe import decode, encode
from cartilha.llm.decontamination import find_contamination
from cartilha.llm.language import identify_languages, train_dictionaries
from cartilha.llm.licenses import scan_licenses
from cartilha.llm.line_dedup import remove_similar_lines
from cartilha.llm.near_duplicates import cluster_near_duplicates
from cartilha.llm.nearest import build_index, search_index
from cartilha.llm.personal_data import PII_TYPES, find_personal_data, train_tagger
from cartilha.llm.substrings import remove_repeated_substrings
from cartilha.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    classify_urls,
    train_url_model,
)
from cartilha.llm.vocabulary import Vocabulary
from cartilha.sources.stores import Location, open_store

FOLDS = 5
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def is_held_out() -> Column:
    """Return whether a document is in the holdout fold (one in five), excluded from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def benchmark_contamination(spark: SparkSession, source: Location) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    store = open_store(spark, source)
    return find_contamination(store.read("documents"), store.read("benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, source: Location) -> DataFrame:
    """Predict each document's language using dictionaries built from the training split."""
    docs = open_store(spark, source).read("documents")
    predictions = identify_languages(
        docs, train_dictionaries(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "accepted"
    )


def nearest_embeddings(
    spark: SparkSession, source: Location, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of embeddings whose id is divisible by ``query_step``."""
    embeddings = open_store(spark, source).read("embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_step == 0)
    return search_index(build_index(embeddings), queries, k)


def url_verdicts(
    spark: SparkSession, source: Location, rules: Sequence[Rule] = URL_RULES
) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on rule-labelled URLs."""
    pages = open_store(spark, source).read("pages")
    classified_df = classify_urls(
        pages, train_url_model(apply_rules(pages, rules)), rules
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def document_licenses(spark: SparkSession, source: Location) -> DataFrame:
    """Report each document's declared licenses, their terms and the supporting sentences."""
    scanned_df = scan_licenses(open_store(spark, source).read("documents"))
    return scanned_df.select("doc_id", "licenses", "license_terms", "license_sentences")


def personal_data_report(docs: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Report counts and a digest of each document's regex matches, plus all spans as a string.

    ``labelled_df`` holds the training examples for the tagger.
    """

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_matches(pii_type: str) -> Column:
        return F.size(F.filter(regex_spans, lambda span: span.kind == pii_type)).cast(
            "long"
        )

    regex_spans = F.filter("spans", lambda span: ~span.learned)
    return find_personal_data(docs, train_tagger(labelled_df)).select(
        "doc_id",
        *[count_matches(pii_type).alias(f"n_{pii_type}") for pii_type in PII_TYPES],
        F.sha2(format_spans(regex_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, source: Location) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the representative to keep."""
    clusters = cluster_near_duplicates(open_store(spark, source).read("documents"))
    return clusters.withColumn("keep", F.col("doc_id") == F.col("class_id"))


def similar_lines_removed(spark: SparkSession, source: Location) -> DataFrame:
    """Remove near duplicates of earlier lines from each document and report the removed lines."""
    deduped_df = remove_similar_lines(open_store(spark, source).read("documents"))
    n_removed = F.size("removed_lines").alias("n_removed")
    return deduped_df.select(
        "doc_id", "n_lines", n_removed, "removed_lines", "kept_text"
    )


def repeated_substrings_removed(spark: SparkSession, source: Location) -> DataFrame:
    """Report how many words each document repeats from earlier ones, and a digest of the rest."""
    deduped_df = remove_repeated_substrings(open_store(spark, source).read("documents"))
    normalized_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def token_round_trip(
    spark: SparkSession, source: Location, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.read(RANKS_FILE, tokenizer_dir)
    encoded_df = encode(
        open_store(spark, source).read("documents"), vocabulary, packed=True
    ).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
    )
    digest = F.sha2("decoded", 256).alias("decoded_sha256")
    return decode(encoded_df, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", digest
    )
