"""Turn raw documents into encoded training text, one stage after another.

Each stage takes (spark, docs, source_dir) and returns the documents it keeps or
changes; ``run`` writes every stage's result and reads it back, so that a lost
executor repeats one stage at most and no stage computes another's work again.

Defined cases: documents without text are scored like empty ones, are copies of nothing
and give no words to the mix; a missing id, source or language does not matter; without
labels, every document has the same score; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.llm.mixing import mixed_texts
from kiln.llm.near_texts import without_near_copies
from kiln.llm.quality import keep_good
from kiln.llm.secrets import mask_secrets
from kiln.llm.sentence_pieces import piece_ids
from kiln.sources.tables import table_path
from kiln.sources.workspace import freeze


def good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, does not reject."""
    return keep_good(docs, spark.read.parquet(table_path(source_dir, "labels")))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return without_near_copies(docs)


def secrets_masked(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with marks in place of credentials."""
    return mask_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The parts of documents that a mix by source weights takes."""
    return mixed_texts(docs)


def encoded(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The parts with piece ids in place of text."""
    return piece_ids(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("near copies", one_of_near_copies),
    ("secrets", secrets_masked),
    ("source mix", mixed_sources),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents in ``source_dir``."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for name, stage in STAGES:
        docs = freeze(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
