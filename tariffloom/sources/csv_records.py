"""Reassemble multiline CSV records across file splits.

Under RFC 4180 quotes come in pairs, so a line with an odd quote count is a record boundary, or
*edge*: alternately the first and the last line of a multiline record. A split alone cannot tell
which of the two it has, or whether a line that looks like a record is really inside a quoted field.
The number of edges in the preceding splits resolves both.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffloom.sources.workspace import materialize

MAX_LINES_PER_RECORD = 100_000

_HAS_ODD_QUOTE_COUNT = (
    """(octet_length(line) - octet_length(replace(line, '"'))) % 2 = 1"""
)
_PIECE = ["file_no", "piece_start"]
_LINE = ["file_no", "line_no"]


def merge_multiline_records(
    lines_df: DataFrame, max_lines: int = MAX_LINES_PER_RECORD
) -> DataFrame:
    """Merge a scan of ``line``, ``file`` and ``piece_start`` so each ``line`` is a full record.

    If any record spans multiple lines, all lines are materialized once to keep line numbers stable
    across retries. Only the lines of multiline records are grouped. A record longer than
    ``max_lines`` is assumed to come from an unmatched quote and raises an error.
    """
    if lines_df.where(_HAS_ODD_QUOTE_COUNT).isEmpty():
        return lines_df
    numbered_df = _add_line_numbers(lines_df)
    multiline_keys_df = materialize(
        _select_multiline_record_lines(numbered_df, max_lines), "csv-members"
    )
    concat_expr = (
        "array_join(sort_array(collect_list((line_no, line))).line, '\\n') AS line"
    )
    merged_df = (
        numbered_df.join(multiline_keys_df, _LINE)
        .groupBy("file", "record_no")
        .agg(F.expr(concat_expr), F.min("piece_start").alias("piece_start"))
    )
    single_line_df = numbered_df.join(multiline_keys_df, _LINE, "left_anti")
    return single_line_df.select(*lines_df.columns).union(
        merged_df.select(*lines_df.columns)
    )


def _add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add ``is_edge``, a per-file ``line_no`` and ``edges_before`` (edges in preceding splits)."""
    id_exprs = "xxhash64(file) AS file_no", "monotonically_increasing_id() AS serial"
    materialized_df = materialize(
        lines_df.selectExpr("*", *id_exprs, f"{_HAS_ODD_QUOTE_COUNT} AS is_edge"),
        "csv-lines",
    )
    cumulative_window = "OVER (PARTITION BY file_no ORDER BY piece_start)"
    split_offsets_df = (
        materialized_df.groupBy(*_PIECE)
        .agg(
            F.min("serial").alias("first"),
            F.count("*").alias("lines"),
            F.count_if("is_edge").alias("edges"),
        )
        .selectExpr(
            *_PIECE,
            f"sum(lines) {cumulative_window} - lines - first AS shift",
            f"sum(edges) {cumulative_window} - edges AS edges_before",
        )
    )
    joined_df = materialized_df.join(
        materialize(split_offsets_df, "csv-pieces"), _PIECE
    )
    return joined_df.withColumn("line_no", F.col("serial") + F.col("shift"))


def _select_multiline_record_lines(numbered_df: DataFrame, max_lines: int) -> DataFrame:
    """Return the line numbers from each file's first edge to its second, third to fourth, etc.

    An unpaired edge becomes a single-line record, which is later flagged as malformed.
    """
    edge_index = F.row_number().over(Window.partitionBy(*_PIECE).orderBy("line_no")) - 1
    records_df = (
        numbered_df.where("is_edge")
        .withColumn("record_no", F.shiftright(F.col("edges_before") + edge_index, 1))
        .groupBy("file", "file_no", "record_no")
        .agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
    )
    first, last = F.col("first"), F.col("last")
    message = F.format_string(
        "The quote in line %d of %s is not closed.", first + 1, "file"
    )
    line_range = F.when(last - first < max_lines, F.sequence(first, last))
    line_no = F.explode_outer(line_range.otherwise(F.raise_error(message)))
    return records_df.select("file_no", "record_no", line_no.alias("line_no"))
