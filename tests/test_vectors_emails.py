import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.plans import emails as EM
from tessera.sources.tables import output_path
from tests.oracle import assert_same


def test_duplicates_match_sql(spark, sf001):
    assert_same(EM.email_duplicate_bodies(spark, sf001), EM.EMAIL_DUPLICATE_BODIES_SQL, sf001)


def test_masking_examples(spark):
    # Made-up message text with contact details.
    text = "Pište na jan.novak@firma.cz nebo WWW.firma.cz, tel 603 123 456. Sejdeme se 12. 3. 2024 v 9:30 nebo 5.6."
    got = spark.createDataFrame([(text,)], "b string").select(EM.mask_contacts(F.col("b")).alias("m")).first()["m"]
    assert got == "Pište na email nebo website . Sejdeme se datum v cas nebo datum"


def test_bag_of_words_unigrams_sum_to_tokens(spark, sf001):
    toks = EM.corpus_tokens(spark, sf001)
    bow = EM.bag_of_words(toks)
    uni = bow.filter(F.col("n") == 1).groupBy("msg_id").agg(F.sum("count").alias("s"))
    n = toks.select("msg_id", F.size(EM.bow_tokens(F.col("tokens"))).alias("k"))
    assert uni.join(n, "msg_id").filter(F.col("s") != F.col("k")).count() == 0
