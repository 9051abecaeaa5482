"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECONDS_PER_DAY = 24 * 60 * 60


def utc_day(timestamp_col: str) -> Column:
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / {SECONDS_PER_DAY})))"
    )
