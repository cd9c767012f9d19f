"""Jobs over the tables ``documents``, ``labels``, ``embeddings`` and ``pages`` of a folder.

Each function takes the session and the folder, runs one operator over the whole
table and returns one row per document, vector, page or piece.  Tokenizer files are
looked for in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, kneser_ney, neighbours, piece_bpe, recurrent
from tessera.llm.main_text import extract_main_text
from tessera.llm.packing import pack_documents
from tessera.llm.passages import remove_repeated_passages
from tessera.llm.repetition import repetition
from tessera.llm.simhash import near_duplicate_groups
from tessera.llm.vector_links import near_duplicate_vectors
from tessera.sources.tables import read_table

#: A document counts as good if its quality score is at least this.
GOOD_SCORE = 0.3


def _fold(folds: int) -> Column:
    """Fold of a document, from a checksum of its id; a document without id is in fold -1."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(-1))


def _tokenizer(name: str, folder: str | None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def word_tokenizer(folder: str | None = None) -> str:
    """JSON of the tokenizer whose ids are packed."""
    return _tokenizer("word_bpe_49k.json", folder).decode()


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a word-pair model, which never learns from a seventh of them.

    ``base_score`` is that of single words, for comparison; ``perplexity`` is per token.
    """
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", _fold(7) == 2)
    model = kneser_ney.train(spark, docs.where(~F.col("held_out")))
    scored = docs.select("doc_id", "held_out", model.score("text").alias("s"))
    return scored.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
                         "s.base_score", "s.score", F.pow(10.0, -F.col("s.score") / F.col("s.n_tokens")).alias("perplexity"))


def document_token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document to byte-level BPE ids and decode them again; digests of both let runs be compared."""
    content = _tokenizer("byte_bpe_multi_50k.tiktoken", tokenizer_dir)

    def digests(texts: pa.Array) -> pa.Array:
        codec = byte_bpe.loaded(content)
        ids = codec.encode(texts)
        flat, offsets = ids.flatten().to_numpy().astype("<u4"), ids.offsets.to_numpy().tolist()
        of_ids = [hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(offsets, offsets[1:], strict=False)]
        of_texts = [hashlib.sha256(b).hexdigest() for b in codec.decode_bytes(ids)]
        return pa.StructArray.from_arrays([pa.array(np.diff(offsets), pa.int64()), pa.array(of_ids, pa.string()),
                                           pa.array(of_texts, pa.string())], names=["n_tokens", "ids_sha256", "decoded_sha256"])

    found = F.arrow_udf(digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")("text")
    return read_table(spark, data_dir, "documents").select("doc_id", found.alias("d")).select("doc_id", "d.*")


def document_piece_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document to SentencePiece ids and decode them again; digests of both let runs be compared."""
    model = _tokenizer("piece_bpe_32k.model", tokenizer_dir)

    def digests(texts: pa.Array) -> pa.Array:
        codec, counts, of_ids, of_texts = piece_bpe.loaded(model), [], [], []
        for ids, ends in codec.encode(texts):
            counts.append(np.diff(ends, prepend=0))
            of_ids += [hashlib.sha256(b).hexdigest() for b in codec.decimals(ids, ends)]
            of_texts += [hashlib.sha256(t.encode()).hexdigest() for t in codec.decode(ids, ends)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int64()),
                                           pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())],
                                          names=["n_tokens", "ids_sha256", "decoded_sha256"])

    found = F.arrow_udf(digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")("text")
    return read_table(spark, data_dir, "documents").select("doc_id", found.alias("d")).select("doc_id", "d.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by its nearest labelled documents; a fifth of the documents is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(_fold(5) != 0)
    model = neighbours.fit_neighbour_vote(spark, docs, labels, "quality")
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all embedding vectors linked by a cosine of 0.95 or more."""
    return near_duplicate_vectors(spark, read_table(spark, data_dir, "embeddings"), cosine=0.95)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by the byte network; a fifth of the documents is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    model = recurrent.fit_language_model(spark, docs.where(_fold(5) != 0))
    return docs.select("doc_id", (_fold(5) == 0).alias("held_out"), model.predict("text").alias("p")).select(
        "doc_id", "held_out", "p.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of near duplicates."""
    groups = near_duplicate_groups(spark, read_table(spark, data_dir, "documents"), shingle_words=4, radius=4)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", extract_main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document and whether it passes the rules.

    A document fails with under 50 words, if repeated three-word runs hold over half of its
    words, or if repeated runs or lines cover too much of its characters.
    """
    measured = read_table(spark, data_dir, "documents").select("doc_id", repetition("text").alias("r")).select("doc_id", "r.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & ~F.col("repetitive")).drop("repetitive")


def document_packing(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the tokens of all documents into training sequences of 2048."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(spark, docs, word_tokenizer(tokenizer_dir), capacity=2048, end_id=1)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages that an earlier one, or an earlier part of it, has already."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = remove_repeated_passages(docs, count_col="n_removed")
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))
