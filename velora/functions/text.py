"""Tokenising the pipe-separated genre field."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def genre_tokens(genres) -> Column:
    """Distinct non-empty tokens of a ``|``-separated string, compared exactly (no trimming or case
    folding). A NULL string gives NULL, which ``explode`` turns into no rows."""
    c = F.col(genres) if isinstance(genres, str) else genres
    return F.array_distinct(F.filter(F.split(c, r"\|"), lambda t: t != F.lit("")))
