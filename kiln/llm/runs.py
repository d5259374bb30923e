"""Runnable jobs over the tables of a folder: ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kiln.llm import lexical_search, mixing, near_texts, near_vectors, quality, repeated_text, secrets, sentence_pieces, token_files, vector_search, warc
from kiln.sources.tables import table_path


def _job(operator: Callable[..., DataFrame], *tables: str) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return operator(*[spark.read.parquet(table_path(source_dir, t)) for t in tables])

    job.__doc__ = operator.__doc__
    return job


mixture_shares = _job(mixing.mixture_shares, "documents")
repeated_passages = _job(repeated_text.repeated_passages, "documents")
nearest_vectors = _job(vector_search.nearest_vectors, "embeddings")
store_token_ids = _job(token_files.store_token_ids, "documents")
near_duplicate_texts = _job(near_texts.near_duplicate_texts, "documents")
near_duplicate_vectors = _job(near_vectors.near_duplicate_vectors, "embeddings")
document_quality = _job(quality.document_quality, "documents", "labels")
piece_round_trip = _job(sentence_pieces.piece_round_trip, "documents")
archive_pages = _job(warc.archive_pages, "pages")
secret_spans = _job(secrets.secret_spans, "documents")
ranked_documents = _job(lexical_search.ranked_search, "documents", "benchmark")
