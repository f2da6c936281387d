"""The corpus operators as queries over a folder of tables.

Each function takes a Spark session and the folder, applies one operator to its whole
table and derives digests from the operator's output where the output itself is large.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xmlredact.llm import exact_copies, markov, near_copies, packing, quality, resampling, sharding, shingle_join, token_files, tokens, vector_search
from xmlredact.llm.bpe import tokenizer_file
from xmlredact.llm.common import crc_fold, shared_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    path = tokenizer_file("byte_bpe_50k.json")
    both = tokens.decode(tokens.encode(_table(spark, folder, "documents"), path), path)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return tokens.count_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy of its text that stays and the size of its group."""
    return exact_copies.mark_copies(_table(spark, folder, "documents")).drop("row")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of up to 2,048 tokens."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return packing.with_steps(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard of 40 for every document; shards hold the same number of rows, give or take one."""
    placed = sharding.assign(_table(spark, folder, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read them back; a digest of each document's ids."""
    target = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    manifest = token_files.write(_table(spark, folder, "documents"), target, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_files.read(manifest).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 vectors nearest to every hundredth one, by exact integer inner product."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = _table(spark, folder, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    return vector_search.search(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document under a model of nine tenths of them."""
    return markov.score(_table(spark, folder, "documents"), held_out=crc_fold(F.col("doc_id"), 10) == 0)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels of two thirds of them."""
    docs = _table(spark, folder, "documents")
    held_out = crc_fold(F.col("doc_id"), 3) == 1
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.score("text", quality.fit(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its class of near copies and whether it is the one that stays."""
    return near_copies.mark_near_copies(_table(spark, folder, "documents"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the group that it is linked with by nine tenths of its three-word runs."""
    return shingle_join.linked_groups(_table(spark, folder, "documents"))


def target_like_draw(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words are like those of the benchmark."""
    return resampling.draw(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
