"""Every operator applied to its whole table: functions of ``(spark, source_dir)``.

``source_dir`` holds ``documents``, ``labels`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.byte_bpe import round_trip_digests
from ledgerline.llm.filter_audit import audit_filters
from ledgerline.llm.language_id import identify_languages, learn_languages
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.near_duplicates import near_duplicate_groups
from ledgerline.llm.personal_data import find_personal_data, personal_data_report
from ledgerline.llm.secret_scan import labelled_strings, learn_random_strings, scan_secrets, secret_report
from ledgerline.llm.token_counts import count_tokens
from ledgerline.llm.toxicity import labelled_texts, learn_toxicity, score_toxicity
from ledgerline.llm.vector_graph import nearest_neighbours
from ledgerline.llm.vector_topk import exact_top_k


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold for holding rows out of learning."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether the document is the one to keep."""
    return near_duplicate_groups(_table(spark, source_dir, "documents"))


def byte_bpe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return round_trip_digests(_table(spark, source_dir, "documents"))


def toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labelled ones is held out of learning."""
    docs, held_out = _table(spark, source_dir, "documents"), _fold(5) == 0
    labels = _table(spark, source_dir, "labels").where(~held_out)
    scored = score_toxicity(docs, learn_toxicity(labelled_texts(docs, labels)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def top_inner_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    return exact_top_k(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    return mix_sources(_table(spark, source_dir, "documents"))


def vector_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth vector."""
    return nearest_neighbours(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return personal_data_report(find_personal_data(_table(spark, source_dir, "documents")))


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    docs = _table(spark, source_dir, "documents")
    return secret_report(scan_secrets(docs, learn_random_strings(labelled_strings(docs))))


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out of learning."""
    docs, held_out = _table(spark, source_dir, "documents"), _fold(4) == 2
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five quality filters remove from each language, in every order of applying them."""
    return audit_filters(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many bytes and tokens every document has, and whether it exceeds a context of 512 tokens."""
    return count_tokens(_table(spark, source_dir, "documents"))
