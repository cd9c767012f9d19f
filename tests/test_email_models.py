"""Similar messages, languages, lemmas, windows of tokens and topics, against direct counts on rows made up here."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.ml.clustering import LDA

from tessera.operators import windows
from tessera.plans import emails as E


def test_window_counts_equal_a_direct_count(spark, monkeypatch):
    monkeypatch.setattr(windows, "WINDOWS_AT_ONCE", 7)
    rng = random.Random(3)
    texts = [[rng.choice("abcdexyz") for _ in range(rng.choice([0, 1, 4, 5, 6, 40]))] for _ in range(40)]
    words, size = list("abcde"), 5
    both, total = windows.window_counts(spark.createDataFrame([(t,) for t in texts], "t array<string>"), "t", words, size)
    seen = [set(t[i : i + size]) for t in texts if t for i in range(max(1, len(t) - size + 1))]
    assert total == len(seen)
    assert both.tolist() == [[sum(a in s and b in s for s in seen) for b in words] for a in words]


def test_coherence_of_words_that_keep_company():
    alike = windows.topic_coherence(np.array([[10.0, 10, 10], [10, 10, 10], [10, 10, 10]]), 40)
    apart = windows.topic_coherence(np.array([[10.0, 0, 0], [0, 10, 0], [0, 0, 10]]), 40)
    assert math.isclose(alike, 1.0) and apart < 0.9


def test_names_and_cities_go_as_whole_words(spark, tmp_path):
    body = "Ema a ema z Prahy, EMA-Praha: Emanuel\nzofie Žofie_1 (Plzen)"  # an invented message
    spark.createDataFrame([(1, body), (2, None)], "msg_id long, body string").write.parquet(str(tmp_path / "messages.parquet"))
    row, = E.email_anonymized_bodies(spark, str(tmp_path)).collect()
    assert (row.anonymous_body, row.removed) == (" a  z Prahy, EMA-: Emanuel\n Žofie_1 ()", 5)


def test_word_counts_stay_with_their_message(spark):
    toks = spark.createDataFrame([(1, ["aa", "bb", "aa", "bb"]), (1, ["aa"]), (2, ["x"]), (None, ["cc"])], "msg_id long, tokens array<string>")
    found = E.bag_of_words(toks)
    assert {tuple(r) for r in found.collect()} == {
        (1, "aa", 1, 3), (1, "bb", 1, 2), (1, "aa bb", 2, 2), (1, "bb aa", 2, 1), (1, "aa bb aa", 3, 1), (1, "bb aa bb", 3, 1),
        (None, "cc", 1, 1)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "ngram" in line]


def messages_folder(spark, folder) -> str:
    # Made-up messages of a few words.
    words = ["faktura", "platba", "banka", "zboží", "balík", "pošta"]
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(words, k=6)), "ab"[i % 2]) for i in range(60)]
    spark.createDataFrame(rows, "msg_id long, body string, topic string").write.parquet(str(folder / "messages.parquet"))
    return str(folder)


def test_each_body_is_cleaned_once(spark, tmp_path):
    plan = E.corpus_tokens(spark, messages_folder(spark, tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("<[^>]*>") == 1


def test_topic_models_read_kept_messages(spark, tmp_path, monkeypatch):
    kept = []

    class Watched(LDA):
        def fit(self, data):
            kept.append("regexp_replace" not in data._jdf.queryExecution().optimizedPlan().toString())
            return super().fit(data)

    monkeypatch.setattr(E, "LDA", Watched)
    assert E.email_lda_topics(spark, messages_folder(spark, tmp_path)).count() > 0
    assert kept == [True]
