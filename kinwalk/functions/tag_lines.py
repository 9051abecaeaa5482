"""Parse `album,tag,tag,...` lines without quote handling, trimming or case folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    length,
    lit,
    rtrim,
    size,
    split,
    substring_index,
)

# The export's field separator, and the sentinel it writes as the first tag of an untagged album.
SEPARATOR = ","
UNTAGGED = "-1"


def album_field(line_col: str, separator: str = SEPARATOR) -> Column:
    """Return the text before the first separator, or the whole line if there is none."""
    return substring_index(line_col, separator, 1)


def tag_fields(
    line_col: str, keep_trailing_empty: bool = False, separator: str = SEPARATOR
) -> Column:
    """Return the fields after the album, in their original order. Interior empty fields are always kept."""
    if len(separator) != 1:
        raise ValueError("the separator must be one character")
    text = col(line_col) if keep_trailing_empty else rtrim(line_col, lit(separator))
    fields = split(text, f"\\x{{{ord(separator):x}}}")
    return F.slice(fields, 2, length(line_col))


def is_tagged(tags_col: str, sentinel: str | None = UNTAGGED) -> Column:
    """Check that the tag array is non-empty and does not start with the sentinel."""
    if sentinel is None:
        return size(tags_col) > 0
    return (size(tags_col) > 0) & (get(tags_col, 0) != sentinel)
