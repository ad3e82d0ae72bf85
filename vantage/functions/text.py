"""Text clean-up expressions and header normalisation."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space of any kind at either end of a value: Java's horizontal (\h)
# and vertical (\v) classes cover tabs, newlines and the Unicode spaces that
# Spark's trim leaves in place, without the slow Unicode-class regex mode.
_EDGE_SPACE = r"^[\h\v]+|[\h\v]+$"


def strip_text(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def normalize_text(col: Column | str) -> Column:
    """Strip surrounding white space and lower-case."""
    return F.lower(strip_text(col))


def iso_date(col: Column | str) -> Column:
    """The date of a ``yyyy-mm-dd`` text, white space around it aside; null for other text and days that don't exist."""
    text = strip_text(col)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))


def snake_case(name: str) -> str:
    """Trim, lower-case and join the parts of a header with underscores."""
    parts = re.split(r"[\s\-]+", name.strip().lower())
    return "_".join(part for part in parts if part)


def snake_case_names(names: list[str], overrides: dict[str, str] | None = None) -> list[str]:
    """New names for ``names``; ``overrides`` renames clashing headers first.

    Raises ``ValueError`` when two headers would still end up with the same
    name (Spark resolves columns case-insensitively, so a clash would make
    later references ambiguous).
    """
    overrides = overrides or {}
    result = [snake_case(overrides.get(name, name)) for name in names]
    seen: dict[str, str] = {}
    for raw, new in zip(names, result):
        if new in seen:
            raise ValueError(f"headers {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
    return result


def snake_case_columns(df: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """Rename every column of ``df`` to its normalised header."""
    return df.toDF(*snake_case_names(df.columns, overrides))
