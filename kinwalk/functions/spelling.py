"""Normalize tags so that equivalent spellings compare equal."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from kinwalk.functions.shipping import register_module_by_value

register_module_by_value(__name__)


def normalize_tag(tag_col: str) -> Column:
    """Normalize a tag to NFKC, lowercase it independently of locale, and trim leading and trailing spaces.

    Spark has no Unicode normalization, so this runs as a Python UDF. Apply it to distinct tags only.
    """
    return pandas_udf(_normalize_tags, "string")(tag_col)


def _normalize_tags(tags: pd.Series) -> pd.Series:
    return tags.map(
        lambda tag: unicodedata.normalize("NFKC", tag).lower().strip(" "),
        na_action="ignore",
    )
