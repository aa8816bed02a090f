"""Read CSV files with headers as numbered lines, the format used to validate and load uploads."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.errors import MissingInput
from lapsewatch.operators.joins import join_lookup_tables
from lapsewatch.session import checkpoint

_SOURCE_COLUMNS = (
    "value AS line_text",
    "_metadata.file_path",
    "_metadata.file_block_start",
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file, folder or glob pattern as ``file_id, line_no, line_text, file_path``."""
    try:
        text_df = spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingInput(f"there is nothing at {path}") from error
        raise
    if not text_df.inputFiles():
        raise MissingInput(f"there are no files at {path}")
    return number_lines(text_df.selectExpr(*_SOURCE_COLUMNS))


def stream_text(spark: SparkSession, path: str) -> DataFrame:
    """Stream the text files arriving in a folder. Apply ``number_lines`` to each micro-batch to add line numbers."""
    return spark.readStream.text(path).selectExpr(*_SOURCE_COLUMNS)


def number_lines(text_df: DataFrame) -> DataFrame:
    """Number each file's lines from 0, even if the file is split across tasks. ``file_id`` is a hash of its path.

    The text is never shuffled. Only per-block line counts are, to compute the starting line number of each block.
    """
    block_expr = "struct(file_path, file_block_start) AS block"
    indexed_df = checkpoint(
        text_df.selectExpr(
            "line_text", block_expr, "monotonically_increasing_id() AS read_order"
        )
    )
    blocks_df = indexed_df.groupBy("block").agg(
        F.count("*").alias("n_lines"), F.min("read_order").alias("first_read")
    )
    start_line_expr = "sum(n_lines) OVER (PARTITION BY block.file_path ORDER BY block.file_block_start) - n_lines"
    offsets_df = checkpoint(
        blocks_df.selectExpr("block", f"{start_line_expr} - first_read AS shift")
    )
    return join_lookup_tables(indexed_df, [offsets_df]).selectExpr(
        "shiftrightunsigned(xxhash64(block.file_path), 1) AS file_id",
        "read_order + shift AS line_no",
        "line_text",
        "block.file_path",
    )
