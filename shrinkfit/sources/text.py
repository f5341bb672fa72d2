"""Read and write directories of UTF-8 text files with one record per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, when

TEXT_SCHEMA = "line STRING"
# Split on LF only. A preceding CR is preserved, so rejected lines are stored exactly as received.
LINE_END = "\n"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory, optionally compressed, as ``file``, ``line_no`` and ``line``.

    ``line_no`` is a sort key that orders lines by file path and then by position in the file. Unlike
    consecutive line numbers, it needs no extra pass over the data.
    """
    text_df = spark.read.schema(TEXT_SCHEMA).text(path, lineSep=LINE_END)
    return text_df.selectExpr(
        "_metadata.file_name AS file",
        "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id()) AS line_no",
        "line",
    )


def write_lines(lines_df: DataFrame, path: str, keep_order: bool = False) -> None:
    """Write a DataFrame of ``line_no`` and ``line`` to a new directory of text files.

    With ``keep_order``, ``read_lines`` returns the lines in ``line_no`` order. This requires a sort.
    """
    if keep_order:
        lines_df = lines_df.repartitionByRange("line_no").sortWithinPartitions(
            "line_no"
        )
    is_first_line = expr(
        "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
    )
    lines_df.select(escape_leading_bom(is_first_line)).write.text(
        path, lineSep=LINE_END
    )


def escape_leading_bom(is_first_line: Column) -> Column:
    """Return ``line``, doubling a byte order mark (BOM) at the start of a file because readers strip one."""
    return concat_ws(
        "",
        when(
            is_first_line & col("line").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
        ),
        "line",
    )
