"""Parsing of text fields into doubles with a fixed, explicit rule.

Accepted: the exact tokens NaN, Inf and -Inf, and signed decimal or scientific
numbers with optional surrounding spaces. Everything else (empty text, words,
lower-case nan or inf, non-ASCII signs, decimal commas, several dots) is null.
Values beyond double range become infinity of their sign.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal or scientific number, with optional spaces around it. ``\z`` is the very end; ``$`` would
# also match before a final line-end character such as U+0085.
NUMBER_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def parse_number_field(field: Column) -> Column:
    """Double value of a text field under the rule above; null when the text is not a number."""
    return (
        F.when(field == F.lit("NaN"), F.lit(float("nan")))
        .when(field == F.lit("Inf"), F.lit(float("inf")))
        .when(field == F.lit("-Inf"), F.lit(float("-inf")))
        .when(field.rlike(NUMBER_PATTERN), F.trim(field).try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def is_parsable_field(field: Column) -> Column:
    """True when the field is non-empty and parses under the rule above."""
    return field.isin("NaN", "Inf", "-Inf") | field.rlike(NUMBER_PATTERN)
