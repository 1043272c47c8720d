"""Convert raw documents to token IDs: filter by language, deduplicate, decontaminate and tokenize.

Each stage takes a Spark session, the previous stage's output and the input table directory.
All stages except the last return the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.llm.bpe import decode, encode
from cartilha.llm.decontamination import decontaminate
from cartilha.llm.language import filter_identified_documents, train_dictionaries
from cartilha.llm.line_dedup import drop_similar_lines
from cartilha.llm.near_duplicates import drop_near_duplicates
from cartilha.llm.queries import RANKS_FILE, is_held_out
from cartilha.llm.vocabulary import Vocabulary
from cartilha.sources.scratch import IntermediateTables, materialize
from cartilha.sources.stores import open_store


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no identifiable language, including those with null text or no letters.

    Language dictionaries are trained on the labelled documents that are not held out. If there are
    none, all documents are dropped.
    """
    return filter_identified_documents(
        docs, train_dictionaries(docs.filter(~is_held_out()))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates of earlier lines, and any documents left without words as a result.

    ``n_chars`` is recomputed. Null and empty texts are unchanged.
    """
    return drop_similar_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Null and empty texts are retained."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by ``benchmark``. Null and empty texts are retained."""
    return decontaminate(docs, open_store(spark, sf_dir).read("benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and SHA-256 digest of the decoded text.

    Null and empty texts produce no tokens.
    """
    vocabulary = Vocabulary.read(RANKS_FILE)
    # Materialize the IDs so each task uses one Python worker; chaining encode and decode needs two.
    encoded_df = materialize(encode(docs, vocabulary)).withColumn(
        "token_ids", F.col("ids")
    )
    return decode(encoded_df, vocabulary).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", remove_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    intermediates = IntermediateTables(spark)
    previous_outputs = []
    docs = open_store(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = intermediates.store(stage(spark, docs, sf_dir))
        intermediates.free(*previous_outputs)
        previous_outputs = [docs]
    return docs
