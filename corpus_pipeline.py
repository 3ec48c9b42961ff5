"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, folder) and returns the documents that it
keeps, with their columns; the last adds the token ids. Run it as
``python corpus_pipeline.py FOLDER OUTPUT``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import byte_bpe, line_dedup, mixing, near_documents, quality
from shoplens.llm.chunks import vocabulary_file
from shoplens.llm.jobs import RANKS, good_ids, table
from shoplens.session import build_session, staged


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs, good_ids(spark, folder))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that occur elsewhere, exactly or nearly, but for one."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return near_documents.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until sources have their target shares."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text."""
    return byte_bpe.encode_texts(docs, vocabulary_file(RANKS))


STAGES = [("quality rules", keep_good_texts), ("line dedup", drop_repeated_lines), ("near copies", drop_near_copies),
          ("source mix", mix_sources), ("token ids", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
