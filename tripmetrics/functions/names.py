"""Filesystem-safe directory names derived from column values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def folder_name(value: Column) -> Column:
    """Return a unique, portable directory name: the value itself if safe, otherwise a sanitized prefix and a hash."""
    prefix = F.regexp_replace(F.left(value, F.lit(40)), r"[^\w.-]", "_")
    hashed_name = F.concat(prefix, F.lit("~"), F.left(F.sha2(value, 256), F.lit(32)))
    return F.when(value.rlike(r"\A[a-z][a-z0-9_.-]{0,99}\z"), value).otherwise(
        hashed_name
    )
