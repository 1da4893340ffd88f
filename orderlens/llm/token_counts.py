"""Token counts of documents, kept in a cache so that no text is encoded twice.

A count is stored under two digests: of the text's content and of the tokenizer file. New
documents are joined to the cache; only distinct contents without a stored count are
encoded, and their counts are appended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.pieces import PieceEncoder, PieceModel

CACHE = "content string, tokenizer string, n_tokens long"


def tokenizer_digest(model: PieceModel) -> str:
    """Names a tokenizer version by its content."""
    return hashlib.sha256(model.proto).hexdigest()


def count_pieces(text: Column, model: PieceModel) -> Column:
    """Pieces per text, without begin and end ids."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = PieceEncoder(model)
        for batch in batches:
            yield pd.Series([len(encoder.encode(value or "")) // 4 for value in batch], dtype="int64")

    return F.pandas_udf(run, "long")(text)


def read_cache(spark: SparkSession, cache_dir: str) -> DataFrame:
    """The stored counts; empty when nothing has been stored yet."""
    try:
        return spark.read.schema(CACHE).parquet(cache_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE)


def count_tokens(docs: DataFrame, model: PieceModel, cache_dir: str, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with content, n_bytes and n_tokens of each row in place of columns so named.

    ``cache_dir`` is a folder of Parquet files that only grows; texts that several runs
    encoded at once are stored more than once, with equal counts. A NULL text counts as an
    empty one. Contents are compared by the SHA-256 digest of their UTF-8 bytes; no other
    change is made to them, since any could change the count.
    """
    spark, version = docs.sparkSession, tokenizer_digest(model)
    content = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)

    def stored() -> DataFrame:
        rows = read_cache(spark, cache_dir).filter(F.col("tokenizer") == version)
        return rows.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    # Copies of a text are brought down to one per task before any text is sent.
    texts = docs.select(content.alias("content"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    distinct = texts.groupBy("content").agg(F.first("text").alias("text"))
    misses = distinct.join(stored(), "content", "left_anti")
    misses.select("content", F.lit(version).alias("tokenizer"), count_pieces(F.col("text"), model).alias("n_tokens")).write.mode(
        "append"
    ).parquet(cache_dir)
    sized = docs.select(
        *[c for c in docs.columns if c.lower() not in (text.lower(), "content", "n_bytes", "n_tokens")],
        content.alias("content"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
    )
    return sized.join(stored(), "content")
