"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept, and returns those that stay, with the
columns of ``documents``; the last returns the packed pieces. Results are stored between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm import decontamination, language, packing, similarity, surrogates
from clickcredit.llm.texts import read_table
from clickcredit.llm.tokens import read_tokenizer
from clickcredit.session import new_run_dir


def stored_ids(frame: DataFrame) -> DataFrame:
    """The distinct doc_id of ``frame``, stored: their size is known then, and where they are few
    Spark sends them to the texts instead of shuffling the texts."""
    folder = new_run_dir(frame.sparkSession, "ids")
    frame.select("doc_id").distinct().write.parquet(f"{folder}/ids")
    return frame.sparkSession.read.parquet(f"{folder}/ids")


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the documents in ``ids`` (doc_id)."""
    return docs.join(stored_ids(ids), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language isn't recognised."""
    found = language.identify(docs, language.fit_on(docs))
    return without(docs, found.where("rejected"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 of 100 five-word shingles."""
    repeated = stored_ids(docs.groupBy("doc_id").count().where("count > 1"))
    once = docs.join(repeated, "doc_id", "left_anti").select(docs.columns)
    single = once.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return without(single, similarity.link_documents(single, size=5, percent=80).where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without(docs, decontamination.find_contamination(docs, read_table(spark, sf_dir, "benchmark")))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    return surrogates.replace_personal_data(docs, surrogates.read_key(spark)).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of equal length."""
    return packing.pack_documents(docs, read_tokenizer())


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_similar),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_surrogates", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder, docs = new_run_dir(spark, "pipeline"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
