"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite key that identifies a document by its id and text hash.
DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]


def document_key() -> list[Column]:
    """Return expressions that derive ``DOCUMENT_KEY_COLUMNS`` from a document table."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash("text").alias("text_hash"),
    ]


def unused_column_name(df: DataFrame) -> str:
    """Return a name that does not collide with any column in ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns with the same names.

    The struct passes through a generator, so it is evaluated once per row no matter how many
    downstream filters and projections reference its fields.
    """
    temp_col = unused_column_name(df)
    with_struct_df = df.select("*", F.explode(F.array(struct_col)).alias(temp_col))
    field_names = with_struct_df.schema[temp_col].dataType.names
    return with_struct_df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def join_document_results(
    docs_df: DataFrame, results_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join results to documents. Return the joined DataFrame and the result column's name.

    ``results_df`` has at most one row per document: ``DOCUMENT_KEY_COLUMNS``, then the result.
    """
    *join_keys, result_col = [
        unused_column_name(docs_df) + name
        for name in (*DOCUMENT_KEY_COLUMNS, "finding")
    ]
    conditions = [
        doc_key == F.col(key) for doc_key, key in zip(document_key(), join_keys)
    ]
    return (
        docs_df.join(results_df.toDF(*join_keys, result_col), conditions, "left").drop(
            *join_keys
        ),
        result_col,
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in the body uses it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def numeric_array_literal(values: list[int] | list[float], element_type: str) -> Column:
    """Build a large array literal that is parsed once; ``lit`` adds an expression per element."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(
        f"array<{element_type}>"
    )


def replace_spans(
    text: Column, spans: Column, replacement_fn: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text with ``replacement_fn(span)``.

    Spans must be sorted by ``start`` and may overlap. Offsets are zero-based code point indices,
    and ``end`` is exclusive.
    """

    def apply_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substring(text, acc["end"] + 1, span["start"] - acc["end"])
        parts = F.array_append(
            acc["parts"], F.concat(preceding_text, replacement_fn(span))
        )
        updated_acc = F.struct(parts.alias("parts"), span["end"].alias("end"))
        return F.when(span["end"] > acc["end"], updated_acc).otherwise(acc)

    def finish(acc: Column) -> Column:
        return F.concat(F.array_join(acc["parts"], ""), F.substr(text, acc["end"] + 1))

    initial_acc = F.struct(
        F.array().cast("array<string>").alias("parts"), F.lit(0).alias("end")
    )
    return F.aggregate(spans, initial_acc, apply_span, finish)
