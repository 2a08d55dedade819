"""The corpus operators as jobs over the ``documents`` and ``embeddings`` tables.

Each job reads whole tables from a data folder and returns one row per document,
vector or found pair.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.byte_bpe import Vocabulary, read_ranks, round_trip_digests
from flowlens.llm.hashed_linear import with_texts
from flowlens.llm.jaccard_join import near_duplicates
from flowlens.llm.language_id import fit_language_model, predict_language
from flowlens.llm.license_scan import scan_licenses
from flowlens.llm.line_windows import remove_repeated_windows
from flowlens.llm.maxent_lm import score_texts
from flowlens.llm.mixing import drawn, mix_to_targets
from flowlens.llm.secret_scan import scan_secrets, secret_digests
from flowlens.llm.top_k import top_k
from flowlens.llm.vector_dedup import near_duplicate_vectors
from flowlens.llm.weak_labels import classify_quality
from flowlens.sources.tables import read_table

#: The shares of tokens that good, poor and toxic documents should have in a mixture.
TARGET_SHARES = {"good": 0.95, "poor": 0.04, "toxic": 0.01}
#: Labelled documents that terms of abuse are learned from, at most.
LABELLED_ROWS = 100_000


def vocabulary_50k(folder: str | None = None) -> Vocabulary:
    """The 50k byte-level vocabulary in ``folder``, or in the one that TOKENIZER_DIR names."""
    return Vocabulary(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


def held_out(folds: int) -> Column:
    """Whether a document is kept from training: one in ``folds``, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 1, F.lit(False))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every vector whose id is divisible by 50."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the three-line passages that an earlier document has."""
    return remove_repeated_windows(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, by its smallest id."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~held_out(3)))
    return predict_language(docs.select("doc_id", held_out(3).alias("held_out"), "text"), model, keep_text=False)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded bytes of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return round_trip_digests(docs, vocabulary_50k(), keep_text=False)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"), keep_text=False)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from those that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_texts(docs.select("doc_id", "text", (~held_out(5)).alias("training")), "training")
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.9 or more."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def domain_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The domain of each labelled document: toxic, poor or good."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return read_table(spark, data_dir, "labels").select("doc_id", domain.alias("domain")).where("domain is not null")


def mix_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The rate at which to keep each of ``docs``, and whether it is drawn at that rate."""
    texts = read_table(spark, data_dir, "documents")
    labelled = with_texts(domain_labels(spark, data_dir), texts, "doc_id", "text")
    return mix_to_targets(docs, labelled, TARGET_SHARES).withColumn("kept", drawn(F.col("doc_id"), F.col("rate")))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates that give good, poor and toxic documents their target shares of tokens."""
    return mix_documents(spark, read_table(spark, data_dir, "documents").select("doc_id", "text"), data_dir)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chances that each document is junk or toxic, and whether to keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labelled = with_texts(read_table(spark, data_dir, "labels").select("doc_id", "toxic"), docs, "doc_id", "text",
                          LABELLED_ROWS)
    return classify_quality(docs, labelled, keep_text=False)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return secret_digests(scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"), keep_text=False))
