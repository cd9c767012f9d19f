"""Bounded samples of labelled documents for training small models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts in which the rows of a label are ranked first.
PARTS = 64


def sample_per_label(labels: DataFrame, id_col: str, label_col: str, per_label: int) -> DataFrame:
    """Ids (column ``sample_id``) and labels (``sample_label``) of at most ``per_label`` rows per label.

    Rows are taken in the order of a hash of their id, so the choice doesn't depend on
    partitioning.  Rows without id or label are left out; an id counts once.
    """
    rows = labels.select(F.col(id_col).alias("sample_id"), F.col(label_col).alias("sample_label")).dropna()
    rows = rows.groupBy("sample_id").agg(F.min("sample_label").alias("sample_label"))
    # The best of each part are ranked again, so no task gets more than so many rows of every part.
    rows = rows.withColumn("part", F.pmod(F.xxhash64(F.lit(1), "sample_id"), F.lit(PARTS)))
    for keys in (["sample_label", "part"], ["sample_label"]):
        order = Window.partitionBy(*keys).orderBy(F.xxhash64("sample_id"), "sample_id")
        rows = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_label)
    return rows.drop("n", "part")


def sampled_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, per_label: int) -> DataFrame:
    """Columns ``text`` and ``label`` of the documents that ``sample_per_label`` chooses, one row per id.

    Of rows that share an id the first text in alphabetical order is taken.
    """
    chosen = F.broadcast(sample_per_label(labels, id_col, label_col, per_label))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(chosen, F.col("id") == F.col("sample_id")).groupBy("id").agg(
        F.min("text").alias("text"), F.first("sample_label").alias("label"))
    return rows.select("text", "label")
