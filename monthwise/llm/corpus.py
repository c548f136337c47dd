"""Corpus table schemas, document keys and join helpers shared by the operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64

from monthwise.operators.skew import salted_join
from monthwise.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}
ROWS_PER_SALT_BUCKET = 500_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def document_key(id_col: str, text_col: str) -> Column:
    """Build the key that identifies and orders documents: the id (nulls last), then a hash of the text.

    The key is never null. Rows with the same id and text are treated as the same document.
    """
    return struct(
        isnull(id_col).alias("anonymous"),
        col(id_col).alias("id"),
        xxhash64(coalesce(text_col, lit(""))).alias("text_hash"),
    )


def to_keyed_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the document key as ``doc`` and nest all columns in ``row`` to avoid name collisions in joins."""
    return docs.select(
        document_key(id_col, text_col).alias("doc"), struct("*").alias("row")
    )


def join_group_summary(df: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Join rows to their group summary, using its ``count`` to choose the number of salt buckets per group."""
    salt = xxhash64(*df.columns)
    return salted_join(
        df,
        summary.drop("count"),
        key,
        salt,
        ROWS_PER_SALT_BUCKET,
        sizes=summary,
        multiplies=False,
    )
