"""Training-data jobs over the tables in a folder, one function per job.

Each function reads its tables under ``base_dir``, runs one operator over all of them
and returns compact results: digests, counts and labels next to the row's id.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changehouse.llm import byte_bpe
from changehouse.llm import language_id
from changehouse.llm import main_text as html_text
from changehouse.llm import packing
from changehouse.llm import repeated_passages as passages
from changehouse.llm import shingle_join
from changehouse.llm import simhash_dedup
from changehouse.llm import vector_search
from changehouse.llm import whitening
from changehouse.llm import word_tokens
from changehouse.session import pin
from changehouse.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    _small_batches(spark)
    return read_table(spark, base_dir, name)


def _small_batches(spark: SparkSession) -> None:
    """Send rows to Python in small batches, because a text can be very long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def language_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled three quarters of them."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.fit_languages(docs.where(~held_out))
    found = language_id.identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def byte_bpe_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes decoded from them."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    bpe = byte_bpe.ByteBpe(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    return byte_bpe.encode_and_decode(docs, bpe).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = _table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return vector_search.nearest(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector on the eight components of most variance, each scaled to variance one."""
    return whitening.whiten(read_table(spark, base_dir, "embeddings"))


def main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = _table(spark, base_dir, "pages").select("page_id", "url", "html")
    found = html_text.extract_main_text(pages)
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 4096) -> DataFrame:
    """Where each document's tokens go when all are packed into sequences of ``capacity``."""
    spark = docs.sparkSession
    _small_batches(spark)
    tokens = word_tokens.WordTokens(spark, tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    pieces = packing.cut_pieces(docs.select("doc_id", tokens.encode("text").alias("tokens")), F.col("tokens"), capacity, end_id=1)
    # Token ids are left behind here; what is kept is a few numbers a piece.
    narrow = pin(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return packing.pack(narrow, ["doc_id", "piece", "ids_crc32"], capacity)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens."""
    return pack_documents(_table(spark, base_dir, "documents").select("doc_id", "text"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the smallest id it is linked to by near copies."""
    return shingle_join.near_duplicates(_table(spark, base_dir, "documents").select("doc_id", "text"))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id it is linked to."""
    return simhash_dedup.near_copies(_table(spark, base_dir, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without 50-byte passages of earlier ones."""
    found = passages.find_repeats(_table(spark, base_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def keep_identified(docs: DataFrame) -> DataFrame:
    """Documents with a language the text gives away, labelled with it; the rest go.

    The languages are learned from the labels that the documents came with.  Without any
    label nothing can be told apart, and every document with a letter in it stays as it is.
    """
    _small_batches(docs.sparkSession)
    model = language_id.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = language_id.identify_language(rows, model).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return found.select(*[F.col("lang_pred" if c == "lang" else f"row.{c}").alias(c) for c in docs.columns])


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Of each group of near copies only the document with the smallest id.

    Rows that share that id are copies too, and one of them stays.  Documents without
    words are linked with nothing and stay; so do rows without an id, but for exact copies.
    """
    _small_batches(docs.sparkSession)
    found = shingle_join.near_duplicates(docs)
    leaders = found.where("doc_id = component_id or doc_id is null").select(F.col("doc_id").alias("leader")).distinct()
    kept = docs.join(leaders.hint("shuffle_hash"), docs["doc_id"].eqNullSafe(F.col("leader")), "left_semi")
    return kept.withColumn("_copy", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))).dropDuplicates(["doc_id", "_copy"]).drop("_copy")


def keep_new_text(docs: DataFrame) -> DataFrame:
    """Documents without passages of earlier ones; those with nothing left go.

    A character that a cut leaves incomplete goes as well, and ``n_chars`` is counted anew.
    """
    found = passages.find_repeats(docs)

    @F.pandas_udf("string")
    def whole_characters(kept: pd.Series) -> pd.Series:
        return kept.map(lambda raw: raw.decode("utf-8", "ignore"))

    # Without this the filter would be moved below the decoding and decode every text again.
    once = whole_characters.asNondeterministic()
    cleaned = found.withColumn("text", once("kept")).where("text != ''")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)
