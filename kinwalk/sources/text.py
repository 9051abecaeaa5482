"""Text I/O for the export's variable-length records, neighbor lists and similarity matrices.

IDs are written verbatim and unquoted, so an ID containing a comma or line break raises an error. Writers
never overwrite an existing directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kinwalk.functions.tag_lines import SEPARATOR
from kinwalk.operators.graph import parse_tag_lists

# Line formats for downstream consumers, shown for source a with neighbors b and c, and source z with none:
#   csv            a,b,c           z
#   csv_trailing   a,b,c           z,
#   list           List(a, b, c)   List(z)
LINE_STYLES = {
    "csv": "concat_ws(',', src, neighbors)",
    "csv_trailing": "concat(src, ',', concat_ws(',', neighbors))",
    "list": "concat('List(', concat_ws(', ', src, neighbors), ')')",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file or directory into a `line` column, including blank lines."""
    return spark.read.text(path).selectExpr("value AS line")


def write_lines(df: DataFrame, path: str, append: bool = False) -> None:
    """Write the `line` column to a directory of UTF-8 files without headers.

    Readers strip U+FEFF at the start of a file as a byte order mark, so it is doubled when it is part of the data.
    """
    indexed_df = df.selectExpr(
        "line", "monotonically_increasing_id() % shiftleft(1L, 33) AS place"
    )
    lines_df = indexed_df.selectExpr(
        "if(place = 0 AND startswith(line, '\ufeff'), '\ufeff' || line, line)"
    )
    lines_df.write.mode("append" if append else "error").option(
        "maxRecordsPerFile", 0
    ).text(path)


def read_tag_lists(
    spark: SparkSession,
    path: str,
    separator: str = SEPARATOR,
    keep_trailing_empty: bool = False,
) -> DataFrame:
    """Read lines `album,tag,tag,...` as `(album, tags)`, one row per line."""
    return parse_tag_lists(
        read_lines(spark, path), keep_trailing_empty, separator
    ).drop("line")


def format_neighbor_lists(neighbors_df: DataFrame, style: str = "csv") -> DataFrame:
    """Format `(src, neighbors)` rows as `(src, line)`."""
    if style not in LINE_STYLES:
        raise ValueError(f"style must be one of {sorted(LINE_STYLES)}, not {style!r}")
    return neighbors_df.selectExpr(
        "src", _validated_line_sql(LINE_STYLES[style], ids="src, neighbors")
    )


def write_neighbor_lists(
    neighbors_df: DataFrame, path: str, style: str = "csv"
) -> None:
    """Write one line per `(src, neighbors)` row: the source, followed by its neighbors in order."""
    write_lines(format_neighbor_lists(neighbors_df, style), path)


def write_similarity_matrix(matrix_df: DataFrame, path: str) -> None:
    """Write `(src, dst, cell, score)` as lines `src,id,score,id,score,...` in cell order."""
    rows_df = matrix_df.groupBy("src").agg(
        expr("sort_array(collect_list(struct(cell, dst, score))) AS cells")
    )
    fields = "transform(cells, cell -> concat(cell.dst, ',', string(cell.score)))"
    write_lines(
        rows_df.selectExpr(
            _validated_line_sql(f"concat_ws(',', src, {fields})", ids="src, cells.dst")
        ),
        path,
    )


def _validated_line_sql(line_sql: str, ids: str) -> str:
    error_sql = "raise_error('an id in the line of ' || src || ' holds a comma or a line break; write a table instead')"
    return (
        rf"if(concat_ws('', {ids}) RLIKE r'[,\r\n]', {error_sql}, {line_sql}) AS line"
    )


def read_similarity_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_similarity_matrix` as `(src, dst, cell, score)`."""
    return (
        read_lines(spark, path)
        .selectExpr("split(line, ',') AS fields")
        .selectExpr("fields", "explode(sequence(1, int(size(fields) DIV 2))) AS cell")
        .selectExpr(
            "fields[0] AS src",
            "fields[2 * cell - 1] AS dst",
            "cell",
            "double(fields[2 * cell]) AS score",
        )
    )
