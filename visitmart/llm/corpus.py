"""Corpus table schemas and helpers for joining operator results back to documents.

Operators read only the columns they reference, so extra columns are safe regardless of name. Their results are
narrow tables with the composite key (``doc_id``, ``text_hash``). Rows with a null or duplicate id therefore still get
their own results, and rows that match on both columns are treated as copies of the same document.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from visitmart.operators.joins import Lookup
from visitmart.sources.tables import table_path
from visitmart.workspace import materialize

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}
DOCUMENT_KEY = ("doc_id", "text_hash")
DOCUMENT_KEY_SCHEMA = "doc_id long, text_hash long"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table and cast columns to their declared types, as all-null columns are often stored mistyped."""
    df = spark.read.parquet(table_path(data_dir, table_name))
    declared_fields = [
        field
        for field in StructType.fromDDL(TABLE_SCHEMAS[table_name])
        if field.name in df.columns
    ]
    return df.withColumns(
        {field.name: col(field.name).cast(field.dataType) for field in declared_fields}
    )


def document_key_columns() -> list[Column]:
    """Return the ``doc_id`` and ``text_hash`` expressions that form a document's composite key."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def document_sort_key() -> Column:
    """Return the document key as a struct that sorts by id with nulls last and has null-safe equality."""
    return struct(isnull("doc_id").alias("has_no_id"), *DOCUMENT_KEY)


def sanitize_text(column: str) -> Column:
    """Make a text column safe to pass to Python: convert nulls to empty strings and replace invalid UTF-8."""
    return coalesce(make_valid_utf8(column), lit("")).alias(column)


def join_annotations(docs: DataFrame, annotations: DataFrame, how: str) -> DataFrame:
    """Join on the document key, broadcasting ``annotations`` if small enough to avoid shuffling the text."""
    annotations = materialize(annotations)
    condition = docs["doc_id"].eqNullSafe(annotations["doc_id"]) & (
        xxhash64(docs["text"]) == annotations["text_hash"]
    )
    strategy = (
        "broadcast" if Lookup.measure(annotations, "doc_id").is_small else "merge"
    )
    return docs.join(annotations.hint(strategy), condition, how).drop(
        annotations["doc_id"], annotations["text_hash"]
    )


def only(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is in ``doc_keys``, unchanged."""
    return join_annotations(docs, doc_keys.select(*DOCUMENT_KEY), "left_semi")


def exclude_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in ``doc_keys``, unchanged."""
    return join_annotations(docs, doc_keys.select(*DOCUMENT_KEY), "left_anti")
