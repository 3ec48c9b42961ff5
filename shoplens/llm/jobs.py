"""One ``(spark, folder)`` entry point per text job, over a folder of Parquet tables.

The folder holds ``documents``, ``labels`` and ``embeddings``; vocabulary
files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import byte_bpe, class_model, copy_groups as copies, line_dedup, mixing, near_documents, quality, token_counts, vector_search
from shoplens.llm.chunks import vocabulary_file

#: The vocabulary of the token jobs, as ranks and as a ``tokenizers`` file.
RANKS, TOKENIZER = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
#: Tokens that fit a training sequence.
TOKEN_LIMIT = 1024


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def good_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of documents that are labelled as good text."""
    return table(spark, folder, "labels").where("quality = 1").select("doc_id")


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a class-based model that learned from six sevenths of them."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return class_model.learn_and_score(docs, ~held_out).withColumn("held_out", held_out)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weights takes from each document."""
    plan = mixing.mix_plan(table(spark, folder, "documents"))
    return plan.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds a training sequence."""
    counts = token_counts.count_tokens(table(spark, folder, "documents"), vocabulary_file(TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    encoded = byte_bpe.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), vocabulary_file(RANKS))
    decoded = byte_bpe.decode_tokens(encoded, vocabulary_file(RANKS))
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("tokens", " "), 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    measured = quality.measure(table(spark, folder, "documents"))
    return quality.judged(measured, good_ids(spark, folder)).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = table(spark, folder, "embeddings")
    found = vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"))
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that an earlier document or line has, exactly or nearly."""
    return line_dedup.drop_repeated_lines(table(spark, folder, "documents"), removed_col="n_removed").select("doc_id", "n_removed", "text")


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-copies that each document belongs to."""
    return near_documents.near_copies(table(spark, folder, "documents"))


def copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies, by three-word shingles, that each document belongs to."""
    return copies.copy_groups(table(spark, folder, "documents"))
