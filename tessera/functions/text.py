"""Strict casts from delivered text, and the rescued-data record of failures.

A value is trimmed of spaces first.  NULL or empty text is a plain NULL; text
that does not have the expected shape is a failure, which the ingest keeps in
``_rescued_data`` instead of silently turning it into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Optional sign, digits, optional point and digits, optional exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _present(t: Column) -> Column:
    return t.isNotNull() & (t != F.lit(""))


def strict_integer_text(c, type_name: str = "int") -> tuple[Column, Column]:
    """Return ``(value, failed)`` for integer text; out-of-range values fail."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    value = F.when(t.rlike(INTEGER_TEXT), t.try_cast(type_name))
    failed = _present(t) & value.isNull()
    return value, failed


def strict_decimal_text(c, type_name: str = "double") -> tuple[Column, Column]:
    """Return ``(value, failed)`` for decimal-number text."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    value = F.when(t.rlike(DECIMAL_TEXT), t.try_cast(type_name))
    failed = _present(t) & value.isNull()
    return value, failed


def rescued_json(failures: list[tuple[str, Column, Column]]) -> Column:
    """JSON object of failed column names to their original text, or NULL.

    ``failures`` lists ``(name, failed, original_text)`` in column order; the
    object keeps that order and has no spaces, e.g. ``{"sales_amount":"N/A"}``.
    """
    any_failed = F.lit(False)
    fields = []
    for name, failed, original in failures:
        any_failed = any_failed | failed
        fields.append(F.when(failed, original).alias(name))
    return F.when(any_failed, F.to_json(F.struct(*fields)))
