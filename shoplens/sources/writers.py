"""Writing tables: Parquet with descriptions, month-partitioned facts, run folders.

Writes always go to a folder no reader is using (a new run folder or a new
version), and a run is marked complete with a marker file written last.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame

COMPLETE_MARKER = "_RUN_COMPLETE"


def describe(df: DataFrame, columns: dict[str, str], table: str | None = None) -> DataFrame:
    """Attach descriptions as field metadata, which Parquet keeps with the schema.

    Each column gets ``comment`` (its own description, if any) and
    ``table_comment`` (the table's description, if any).
    """
    def meta(c: str) -> dict:
        m = {}
        if c in columns:
            m["comment"] = columns[c]
        if table is not None:
            m["table_comment"] = table
        return m

    return df.select(*[df[c].alias(c, metadata=meta(c)) for c in df.columns])


def write_table(df: DataFrame, path: str, description: str | None = None,
                columns: dict[str, str] | None = None, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet at ``path`` with optional table and column descriptions.

    Descriptions are stored in the schema kept in every file's footer
    (see :func:`describe`), so they cost no extra job and travel with the data.
    """
    writer = describe(df, columns or {}, description).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_text(spark, path: str, text: str) -> None:
    """Write one line of text as a small table of its own at ``path``.

    The path must be new: an existing folder is an error, never replaced.
    """
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(path)


def read_text(spark, path: str) -> str | None:
    """The text written by :func:`write_text`, or None if there is none."""
    from pyspark.errors import AnalysisException

    try:
        rows = spark.read.text(path).collect()
    except AnalysisException:
        return None
    return rows[0][0] if rows else None


def exists(spark, path: str) -> bool:
    return read_text(spark, path) is not None


def mark_complete(spark, folder: str, summary: dict | None = None) -> None:
    """Write the completion marker of a run folder; readers ignore folders without it."""
    write_text(spark, os.path.join(folder, COMPLETE_MARKER), json.dumps(summary or {}))
