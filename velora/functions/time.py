"""Time-of-day buckets on wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Daypart labels and the hours they cover: 6-11 morning, 12-17 afternoon, 18-23 evening, 0-5 night.
DAYPARTS = ("afternoon", "evening", "morning", "night")


def daypart(ts) -> Column:
    """Daypart label of a timestamp's hour; NULL for a NULL timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    h = F.hour(c)
    return (
        F.when(h.isNull(), F.lit(None).cast("string"))
        .when((h >= 6) & (h <= 11), F.lit("morning"))
        .when((h >= 12) & (h <= 17), F.lit("afternoon"))
        .when((h >= 18) & (h <= 23), F.lit("evening"))
        .otherwise(F.lit("night"))
    )
