"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  All but the last
keep the columns of ``docs``.  ``run`` writes what each stage returns and reads it again
for the next one, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.byte_bpe import encode_texts
from flowlens.llm.jaccard_join import near_duplicates
from flowlens.llm.language_id import UNDETERMINED, fit_language_model, predict_language
from flowlens.llm.line_windows import remove_repeated_windows
from flowlens.llm.queries import mix_documents, vocabulary_50k
from flowlens.session import scratch_path
from flowlens.sources.tables import read_table

#: The least probability of its language that a document needs to stay.
LEAST_LANGUAGE_SCORE = 0.5


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` as id, text and a key of each row, as ids may be null or repeat.

    The other columns are packed in ``rest``, so that their names can't clash with those of
    an operator's results.
    """
    rest = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")])
    return docs.select("doc_id", "text", rest.alias("rest"), F.xxhash64("doc_id", "text").alias("key"))


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` of :func:`_packed` with the columns of ``docs``."""
    return rows.select(*[F.col(c) if c in ("doc_id", "text") else F.col("rest")[c].alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters (null and empty ones too) and those whose language can't be told.

    If no document has a language to learn from, all texts with a letter stay.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predict_language(_packed(docs), model)
    return _unpacked(found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go.

    Null and short texts stay as they are; rows repeated whole all keep the same text.
    """
    cut = remove_repeated_windows(_packed(docs)).where("n_removed = 0 or text != ''")
    changed = F.when(F.col("n_removed") > 0, F.length("text").cast("long"))
    rest = F.col("rest").withField("n_chars", F.coalesce(changed, F.col("rest.n_chars")))
    return _unpacked(cut.withColumn("rest", rest), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that are near copies of each other, the one of the smallest id stays.

    Of rows repeated whole one stays; texts without words have no copies.
    """
    rows = _packed(docs)
    groups = near_duplicates(rows.select(F.struct("doc_id", "key").alias("id"), "text"), id_col="id")
    first = groups.where("id = component_id").select(F.col("id.key").alias("key")).distinct()
    return _unpacked(rows.join(first, "key", "left_semi").dropDuplicates(["key"]), docs)


def draw_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep each document at the rate that gives every domain its target share of tokens.

    Rows repeated whole stay or go together.
    """
    rows = _packed(docs)
    drawn = mix_documents(spark, rows.select("doc_id", "key", "text"), data_dir).where("kept").select("key").distinct()
    return _unpacked(rows.join(drawn, "key", "left_semi"), docs)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of each text, none for null and empty ones, as ``n_tokens`` and ``token_ids``."""
    return encode_texts(docs, vocabulary_50k())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_passages),
    ("ngram_jaccard", keep_one_of_each_group),
    ("mixing", draw_to_targets),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
