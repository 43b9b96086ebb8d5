"""Column expressions on texts that several operations share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tab, line feed, vertical tab, form feed, carriage return and space.
WHITE_SPACE = " \t\n\u000b\f\r"


def words_of(text: Column) -> Column:
    """White-space separated words of a text; none for a missing or blank one."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))


def whole_row() -> Column:
    """All columns of a row packed into one, so that columns added beside it
    cannot clash with them; unpack with ``select("row.*")``."""
    return F.struct("*").alias("row")
