"""SentencePiece ids, periodic runs and repaired conversations, against the library and brute force on rows made up here."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from tessera.llm import piece_bpe, turn_repair
from tessera.llm.periodic_runs import periodic_runs, run_structs
from tessera.llm.queries import document_piece_digests
from tessera.llm.turn_repair import Costs, conversation_report, faults, repair, repair_conversations


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_piece_ids_equal_the_library_and_decode(spark, model):
    library, rng = sentencepiece.SentencePieceProcessor(model_proto=model), random.Random(7)
    pieces = [library.id_to_piece(i) for i in range(259, 32000)]
    texts = [None, "", " ", "▁", "  x ▁▁ y", "<s></s><unk><0x41>", "é́ é", "\0\n\n", "😀中文字\tdef f(x):\n        return  x", "x" * 50_000]
    for _ in range(3000):
        texts.append("".join(rng.choice(pieces) for _ in range(rng.randint(1, 6))).replace("▁", " "))
        texts.append("".join(rng.choice("abeinorst  ,.'") for _ in range(rng.randint(1, 40))))
        texts.append("".join(chr(rng.choice([rng.randint(1, 0x24F), rng.randint(0x300, 0xD7FF)])) for _ in range(5)))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = docs.withColumn("ids", piece_bpe.encode("text", model)).withColumn("back", piece_bpe.decode("ids", model)).collect()
    for r in rows:
        assert r.ids == library.encode(r.text or "")
        assert r.back == library.decode(r.ids)
    assert docs.limit(0).select(piece_bpe.encode("text", model)).count() == 0


def test_any_piece_ids_decode_as_in_the_library(model):
    library, codec, rng = sentencepiece.SentencePieceProcessor(model_proto=model), piece_bpe.loaded(model), random.Random(8)
    lists = [[rng.choice([0, rng.randint(3, 258), rng.randint(259, 31999)]) for _ in range(rng.randint(0, 6))] for _ in range(5000)]
    got = codec.decode(np.array([i for x in lists for i in x]), np.cumsum([len(x) for x in lists]))
    assert got == [library.decode(x) for x in lists]


def test_piece_digests(spark, model, tmp_path):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    spark.createDataFrame([(1, None), (2, "Two  words"), (2, "Two  words")], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    for r in document_piece_digests(spark, str(tmp_path)).collect():
        ids = library.encode("Two  words" if r.doc_id == 2 else "")
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(24, 3 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_periodic_runs_equal_brute_force(spark):
    rng, texts = random.Random(1), [None, "", " \n", "a " * 23, "a " * 24, "a b c d e f g h i " * 3]
    for _ in range(600):
        letters, words = "abcdefghijklmnopqrstuvwxyzäöü中"[: rng.choice([1, 2, 3, 5, 30])], []
        for _ in range(rng.randint(1, 5)):
            period = [rng.choice(letters) for _ in range(rng.randint(1, 12))]
            words += period * rng.randint(1, 8) + period[: rng.randint(0, len(period))]
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    for text, got in zip(texts, run_structs(pa.array(texts)).to_pylist(), strict=True):
        words = (text or "").split()
        runs = all_runs(words)
        assert [tuple(r.values()) for r in got["runs"]] == runs
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert (got["strongest"] and tuple(got["strongest"].values())) == best
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert got["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
    docs = spark.createDataFrame([("x y " * 50_000, 1), (None, 2)], "text string, runs int")
    long, missing = docs.select(periodic_runs("text").alias("r"), "runs").orderBy("runs").collect()
    assert [tuple(r) for r in long.r.runs] == [(0, 100_000, 2)] and long.r.collapsed == "x y"
    assert missing.r.runs == [] and missing.r.strongest is None and missing.r.collapsed == ""


def cheapest(turns: list[dict], costs: Costs) -> tuple[int, str]:
    """All edits with at most two inserted turns in one place."""
    found, best = faults(turns), (10**9, "")
    options = [["I" * i + e for i in range(3) for e in ("D" if f in ("blank", "duplicate") else "DKR")] for f in found]
    for edits in itertools.product(*options, ["", "I", "II"]):
        cost, roles, rows = 0, "", iter(zip(turns, found, strict=True))
        for edit in "".join(edits):
            following = "a" if roles.endswith("u") else "u"
            turn, fault = (None, None) if edit == "I" else next(rows)
            if edit != "D":
                roles += (turn["role"][:1] or "?") if edit == "K" else following
                cost += costs.truncated * (fault == "truncated")
            cost += {"I": costs.insert, "D": costs.delete, "R": costs.rerole, "K": 0}[edit]
        if re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, "".join(edits)))
    return best


def test_repair_is_the_cheapest_and_first():
    rng = random.Random(3)
    for _ in range(250):
        costs = rng.choice([Costs(), Costs(2, 9, 3, 1), Costs(1, 1, 1, 1), Costs(3, 2, 1, 0)])
        turns = [{"turn": i, "role": rng.choice(["user", "assistant", "system", "tool", ""]),
                  "text": rng.choice(["a.", "b", "c!", " ", f"{i}.", f"{i}?"])} for i in range(rng.randint(1, 4))]
        got = repair(turns, costs)
        assert (got["cost"], got["audit"]) == cheapest(turns, costs)


def test_conversations_divided_over_pieces_read_as_one(spark):
    """Turns made up for this test; one conversation holds most of them."""
    rng, turns = random.Random(5), []
    for conversation in range(12):
        for i in range(400 if conversation == 4 else rng.randint(1, 9)):
            role, text = rng.choice(["user", "assistant", "system", None]), rng.choice(["Yes.", "No", None, "\n", f"Point {i}.", f"Is it {i}?"])
            turns += [(conversation, rng.choice([i, i, i, None]), role, text, "extra")] * rng.choice([1, 1, 1, 2])
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, piece string").repartition(5)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {r.conv_id: r for r in conversation_report(repair_conversations(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(got) == 12
    for conversation, report in got.items():
        own = [{"turn": t, "role": r or "", "text": x or ""} for c, t, r, x, _ in turns if c == conversation]
        own.sort(key=lambda t: (t["turn"] is not None, t["turn"] or 0, t["role"], t["text"]))
        want, numbers = repair(own), [t["turn"] for t in own if t["turn"] is not None]
        for name in ("blank", "duplicate", "truncated", "illegal", "cost", "audit"):
            assert report[name] == want[name], name
        assert report.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        lines = "\n".join(f"{t['role']}:{t['text']}" for t in want["repaired"])
        assert report.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert conversation_report(repair_conversations(spark, rows.limit(0))).count() == 0


def test_states_of_long_conversations_take_little_time():
    turns = [{"turn": i, "role": "user" if i % 3 else "assistant", "text": f"{i}."} for i in range(5000)]
    audit = turn_repair.repair(turns)["audit"]
    assert len(audit) == 5000 and set(audit) <= {"K", "R", "D"}
