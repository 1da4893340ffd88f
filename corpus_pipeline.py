"""Prepares a document table for training, in five stages.

Documents of poor quality and toxic ones go, one document of each group of near copies
stays, sources are mixed to their target weights in training order, and the texts are
encoded. Each stage is stored before the next one begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.encoding import encode_pieces
from orderlens.llm.jobs import piece_model, toxicity_model
from orderlens.llm.mixing import mix_sources, training_order
from orderlens.llm.ngram_join import drop_similar
from orderlens.llm.quality_rules import judge_quality, language_profiles
from orderlens.llm.toxicity import toxicity_score
from orderlens.session import fresh_work_dir
from orderlens.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return docs.filter(judge_quality(F.col("text"), language_profiles(docs))["kept"])


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    return docs.filter(toxicity_score(F.col("text"), toxicity_model(spark, source_dir, docs)) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_similar(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in training order, as often as the mix takes them."""
    return training_order(mix_sources(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, with the bytes of the text that each token stands for."""
    return encode_pieces(docs, piece_model(spark))


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("source mix", mix_by_weight),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the encoded documents."""
    docs, folder = read_table(spark, source_dir, "documents"), fresh_work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
