"""Operators on text corpora against brute force, round trips and held-out accuracy, on small rows made up here."""

from __future__ import annotations

import math
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import byte_bpe, kneser_ney, neighbours, recurrent, tiles, vector_links
from tessera.llm.cutting_stock import solve
from tessera.llm.main_text import main_text
from tessera.llm.packing import pack_documents
from tessera.llm.passages import remove_repeated_passages
from tessera.llm.repetition import repetition_struct
from tessera.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tessera.llm.vector_links import near_duplicate_vectors

WORD = r"[^\x20\x09-\x0D]+"
LONG = " ".join(f"word{i % 700}" for i in range(20_000))
TEXTS = [None, "", " \n ", "One.", "a b a b a b\nx y\nx y\n", " é 中 😀 't don't", LONG, LONG + " more", LONG,
         "Ü" * 3000, "The quick brown fox jumps over the lazy dog near the old river bank today."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id here", None), (3, "One.", "repeated row")]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string").cache()


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def low(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_perplexity_matches_base_and_prefers_seen_pairs(spark, docs):
    model = kneser_ney.train(spark, docs)
    counts = Counter(w for r in docs.collect() for w in [*re.findall(WORD, low(r.text)), None])
    n, v = sum(counts.values()), len(counts)
    for r in docs.select("text", model.score("text").alias("s")).collect():
        tokens = [*re.findall(WORD, low(r.text)), None]
        assert r.s.n_tokens == r.s.n_known == len(tokens)
        assert math.isclose(r.s.base_score, sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens), rel_tol=1e-9)
    seen, unseen = spark.createDataFrame([("word1 word2 word3",), ("word3 word1 word2",)], "text string").select(
        model.score("text").score).toPandas().iloc[:, 0]
    assert seen > unseen
    empty = kneser_ney.train(spark, docs.limit(0))
    assert docs.select(empty.score("text").alias("s")).select("s.*").toPandas().score.notna().all()


def test_pair_probabilities_sum_to_one(spark):
    train = spark.createDataFrame([("a b a c a b d",), ("b a b",)], "text string")
    model = kneser_ney.train(spark, train)
    # Scores of "a x" less the score of its end given x leave P(x | a); the end and an unknown word complete the sum.
    words = np.array([*"abcd"])
    block = next(iter(kneser_ney._groups(pa.array([" ".join(words)]))))[0]
    context = np.full(5, block[0])
    _, lower = kneser_ney._word_probabilities(model, block)
    found = kneser_ney._pair_probabilities(model, kneser_ney._pair_keys(context, block), context, lower)
    unknown = np.array([12345], np.uint64)
    _, rest = kneser_ney._word_probabilities(model, unknown)
    tail = kneser_ney._pair_probabilities(model, kneser_ney._pair_keys(context[:1], unknown), context[:1], rest)
    assert math.isclose(found.sum() + tail.sum(), 1.0, abs_tol=1e-9)


def test_byte_bpe_equals_reference_encoder_and_round_trips(spark, docs):
    content = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(content), special_tokens={})
    rows = docs.select("text", byte_bpe.encode("text", content).alias("e")).withColumn(
        "back", byte_bpe.decode("e.ids", content)).collect()
    for r in rows:
        assert list(r.e.ids) == plain.encode_ordinary(r.text or "")
        assert r.back == (r.text or "")
        assert all(a < b for a, b in zip(r.e.starts, r.e.ends, strict=True))
        assert not r.text or r.e.ends[-1] == len(r.text)
    half = pa.array([plain.encode_ordinary("😀")[:1], None], pa.list_(pa.int32()))
    assert byte_bpe.loaded(content).decode_bytes(half)[0].decode(errors="replace") == "�"


def test_quality_votes_separate_made_up_junk(spark):
    rng = np.random.default_rng(1)
    words = ["river", "stone", "garden", "letter", "music", "window", "silver", "morning"]
    rows = [(i, " ".join(rng.choice(words, 60)) if i % 2 else "###".join(rng.choice(words, 60)), i % 2) for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = neighbours.fit_neighbour_vote(spark, table, table.where("doc_id < 80"), "quality")
    held = table.where("doc_id >= 80").withColumn("s", model.score("text")).toPandas()
    assert ((held.s >= 0.3) == (held.quality == 1)).all()
    none = neighbours.fit_neighbour_vote(spark, table, table.limit(0), "quality")
    assert {r[0] for r in table.select(none.score("text")).collect()} == {0.5}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    vectors = np.concatenate([centres, centres[:20] + rng.normal(0, 0.08, (20, 16)), centres[:5], centres[:3] * 7])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, []), (104, [None] * 16), (105, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    got = {r.vec_id: r for r in near_duplicate_vectors(spark, table).collect()}
    assert len(got) == len(rows) + len(odd)
    assert [got[i].n_links for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _ in odd)
    assert near_duplicate_vectors(spark, table.limit(0)).count() == 0


def test_network_gradients_and_languages(spark):
    rng = np.random.default_rng(0)
    weights = {k: v.astype(np.float64) for k, v in recurrent._initial(3, 2, rng).items()}
    codes, labels = rng.integers(60, 64, (5, 4)).astype(np.uint8), rng.integers(0, 2, 4)
    _, grads = recurrent.gradients(weights, codes, labels)
    for name, at in (("on_in", (61, 2)), ("back_gates", (1, 3)), ("on_new", (0, 1)), ("out", (4, 1))):
        old, losses = weights[name][at], []
        for shift in (1e-3, -1e-3):
            weights[name][at] = old + shift
            losses.append(recurrent.gradients(weights, codes, labels)[0])
        weights[name][at] = old
        assert abs((losses[0] - losses[1]) / 2e-3 - grads[name][at]) < 1e-5
    parts = {"xx": ["ka", "ro", "mi"], "yy": ["sch", "ung", "ert"]}
    rows = [(i, " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(30)), lang) for i, lang in enumerate(["xx", "yy"] * 40)]
    table = spark.createDataFrame([*rows, (900, None, "xx"), (901, "12 34!", None)], "doc_id long, text string, lang string")
    model = recurrent.fit_language_model(spark, table.where("doc_id < 50"))
    got = {r.doc_id: r for r in table.select("doc_id", "lang", model.predict("text").alias("p")).collect()}
    assert all(got[i].p.lang_pred == got[i].lang for i in range(50, 80))
    assert got[900].p.lang_pred == got[901].p.lang_pred == "und"


def fingerprint(text):
    words = re.findall(WORD, low(text))
    grams = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def test_large_bucket_is_dealt_to_groups_of_bounded_size(spark):
    rows = spark.range(20_000).select(F.lit(1).cast("long").alias("bucket"), F.xxhash64("id").alias("node"))
    sizes = [r["count"] for r in tiles.tiled(rows, tile_rows=1000).groupBy("task_group").count().collect()]
    assert sum(sizes) == 20_000 * 20 and max(sizes) < 2 * tiles.GROUP_ROWS


def test_links_of_near_copies_take_little_memory():
    n, plan = 3000, vector_links.Projections(8, 0.95)
    vectors = 1 + np.random.default_rng(5).normal(0, 0.001, (n, 8))
    zeros = np.zeros(n, np.int64)
    rows = pa.table({"pair": zeros, "side": zeros, "node": np.arange(n), "copies": zeros + 1, "round": zeros,
                     "vector": pa.array(vectors.tolist())})
    tracemalloc.start()
    found = vector_links._compare(plan)(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["b"].to_pylist() == [0] * n and found["n"].to_pylist() == [n - 1] * n
    assert peak < n * n / 2 * 16  # less than a list of all links


def test_simhash_groups_equal_brute_force(spark, docs):
    rows = [(r.doc_id, fingerprint(r.text)) for r in docs.collect()]
    got = near_duplicate_groups(spark, docs)
    assert got.count() == len(rows)
    found = {r.doc_id: r for r in got.collect()}
    for i, bits in rows:
        if i is not None:
            assert found[i].fingerprint & (1 << 64) - 1 == bits
            linked = [j for j, other in rows if j is not None and (bits ^ other).bit_count() <= 4]
            assert found[i].component_id <= min(linked)
    kept = drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id in {6, 7, 8, 3}) == [3, 6]
    assert near_duplicate_groups(spark, docs.limit(0)).count() == 0


def test_main_text_of_made_up_page():
    page = ("<title>T</title><header><h1>Site</h1></header><nav><a href=x>Menu</a></nav><div class='cookie-notice'>Cookies, ok?"
            "</div><div><div class=post><h1>Title</h1><p>First, &eacute; &amp;amp; <b>bold\n text<p>a < b</div></div>"
            "<div id=comments><p>Nice, very, nice</div><form>Mail</form><script>x='</p>'</script><footer>c</footer>")
    assert main_text(page) == "Title\n\nFirst, é &amp; bold text\n\na < b"
    assert [main_text(x) for x in (None, "", "<p>", "plain")] == ["", "", "", "plain"]
    assert main_text('<a href="' * 20_000) is not None  # broken markup takes linear time


def test_repetition_equals_brute_force():
    for text, got in zip(TEXTS, repetition_struct(pa.array(TEXTS)).to_pylist(), strict=True):
        words = re.findall(WORD, text or "")
        grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(grams)
        covered = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        assert (got["n_words"], got["word_chars"], got["n_repeat_words"], got["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))


def test_packing_places_every_token_once(spark, docs):
    content = tokenizer_file("word_bpe_49k.json").decode()
    packed = pack_documents(spark, docs.where("doc_id is not null").dropDuplicates(["doc_id"]), content).toPandas()
    plain = Tokenizer.from_str(content)
    for i, rows in packed.groupby("doc_id"):
        n = len(plain.encode(TEXTS[int(i)] or "", add_special_tokens=False).ids) + 1
        rows = rows.sort_values("start")
        assert rows.length.sum() == n and (rows.doc_tokens == n).all()
        assert (rows.start == rows.length.cumsum() - rows.length).all()
    for _, rows in packed.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert rows.length.sum() <= 2048 and (rows.offset == rows.length.cumsum() - rows.length).all()
    demand = np.array([7, 0, 31, 12, 90])
    plan = solve([3, 5, 8, 13, 20], demand, 40)
    assert (sum(p * n for p, n in plan) == demand).all() and all(p @ [3, 5, 8, 13, 20] <= 40 for p, _ in plan)


def test_different_texts_with_one_id_stay(spark):
    first, second = (" ".join(f"{stem}{i}" for i in range(80)) for stem in ("one", "two"))
    rows = [(1, first), (1, second), (1, first), (2, first), (3, second)]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == [(1, first), (1, second)]


def test_repeated_passages_go_but_first(spark):
    shared = "One two three four five six. Seven eight nine ten eleven twelve.\nThirteen fourteen fifteen sixteen seventeen."
    rows = [(5, f"Own begin here. {shared} Own end."), (2, shared), (9, f"Else {shared} Last words."), (1, None), (None, ""), (7, "Hi.")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit(1))
    got = {r.doc_id: r.text for r in remove_repeated_passages(table, min_words=10).collect()}
    assert got == {5: "Own begin here. Own end.", 2: shared, 9: "Else One two three four five six. Last words.",
                   1: None, None: "", 7: "Hi."}
    assert remove_repeated_passages(table.limit(0)).count() == 0


def test_repeated_passages_without_marks_go(spark):
    passage, whole = (" ".join(f"{stem}{i}" for i in range(n)) for stem, n in (("in", 60), ("all", 300)))
    periodic = " ".join(["again and"] * 40)
    rows = [(1, f"some words before {passage} and after"), (2, f"Other text, then {passage} goes on here"),
            (3, whole), (4, whole), (5, periodic)]
    got = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == rows[0][1] and got[3] == whole and got[4] == ""
    runs = {tuple(passage.split()[i : i + 50]) for i in range(11)}
    left = got[2].split()
    assert not runs & {tuple(left[i : i + 50]) for i in range(len(left))}
    assert left[:3] == ["Other", "text,", "then"] and left[-3:] == ["goes", "on", "here"]
    # The first copy of words that repeat themselves stays.
    assert periodic.startswith(got[5]) and 20 <= len(got[5].split()) < 30


def test_language_models_used_in_turn_keep_their_own_words(spark):
    rng = np.random.default_rng(4)
    rows = [(i, " ".join("".join(rng.choice(list("aeiou" if i % 2 else "bcdfg"), 6)) for _ in range(30)), "xy"[i % 2]) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1)
    swapped = table.withColumn("lang", F.when(F.col("lang") == "x", "y").otherwise("x"))
    for _ in range(4):
        for own in (table, swapped):
            model = recurrent.fit_language_model(spark, own)
            assert own.where(model.predict("text").lang_pred != F.col("lang")).count() == 0
            del model


def test_models_learn_from_repeated_ids_once_and_ignore_clashing_columns(spark):
    table = spark.createDataFrame(
        [(i % 12, f"good text number {i % 12}" if i % 2 else f"### $$ {i % 12}", i % 2, "en") for i in range(600)],
        "doc_id long, text string, quality int, lang string")
    for name in ("sample_id", "sample_label", "label", "id"):
        table = table.withColumn(name, F.lit(1))
    model = neighbours.fit_neighbour_vote(spark, table, table, "quality")
    assert len(model.model.value[3]) == 12
    assert table.where((model.score("text") >= 0.5) != (F.col("quality") == 1)).count() == 0
    assert recurrent.fit_language_model(spark, table).languages == ["en"]


def test_vectors_link_within_their_own_length(spark):
    rows = [(i, [1.0, 2.0, float(i % 2)]) for i in range(6)] + [(10 + i, [3.0, 1.0]) for i in range(3)]
    got = near_duplicate_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {
        **{i: (2, i % 2) for i in range(6)}, **{10 + i: (2, 10) for i in range(3)}}
