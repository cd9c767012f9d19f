"""Prepare a text corpus for training: filter, deduplicate and pack the table ``documents``.

Each stage takes the session, the documents that its predecessor kept and the data
folder, and returns a DataFrame; all but the last return the columns of ``documents``.
Null and empty texts have no letters, so the language stage drops them.  Repeated rows are copies, of which one stays.
Texts are read whole, an empty table stays empty until packing, and extra columns pass through.

``run`` writes every stage's result to the shared folder and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import neighbours, queries, recurrent
from tessera.llm.packing import pack_documents
from tessera.llm.passages import remove_repeated_passages
from tessera.llm.simhash import drop_near_duplicates
from tessera.sources.tables import read_table, saved_table

#: Least mean probability of the best language; a text below it is in none that the network knows.
LANGUAGE_SCORE = 0.3
#: Text that a Python worker gets at once (a longer one comes alone), as the stages' workers share an executor's memory.
BATCH_BYTES = "4m"


def _bounded_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled documents are mostly of bad quality."""
    _bounded_batches(spark)
    model = neighbours.fit_neighbour_vote(spark, docs, read_table(spark, sf_dir, "labels"), "quality")
    return docs.where(model.score("text") >= queries.GOOD_SCORE)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no known language."""
    _bounded_batches(spark)
    model = recurrent.fit_language_model(spark, docs)
    return docs.where(model.predict("text").getField("score") >= LANGUAGE_SCORE)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    _bounded_batches(spark)
    return drop_near_duplicates(spark, docs, shingle_words=4, radius=4)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document has already."""
    _bounded_batches(spark)
    cleaned = remove_repeated_passages(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining tokens into training sequences."""
    _bounded_batches(spark)
    return pack_documents(spark, docs, queries.word_tokenizer())


STAGES = [
    ("quality classifier", good_quality),
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_near_duplicates),
    ("substring dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the places of the remaining tokens in the sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved_table(spark, stage(spark, docs, sf_dir))
    return docs
