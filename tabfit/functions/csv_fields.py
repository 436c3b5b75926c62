"""Parse and inspect raw CSV lines before their field count and types have been validated."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

# Anchored patterns for validating id and numeric fields.
ID_PATTERN = r"\A[0-9]{1,18}\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Matches a quoted (with inner quotes doubled) or unquoted field and its trailing comma.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. The slower regex runs only on lines containing a quote."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def count_fields(line: Column) -> Column:
    """Count the fields :func:`split_fields` would return, avoiding its lambda, which disables whole-stage codegen."""
    match_count = regexp_count(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), match_count).otherwise(
        length(line) - length(replace(line, lit(","))) + 1
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def is_finite_decimal(field: Column) -> Column:
    """Check for a decimal number, with optional sign and exponent, that casts to a finite double."""
    return field.rlike(DECIMAL_PATTERN) & (
        F.abs(field.try_cast("double")) < float("inf")
    )


# Candidate types for schema inference, from narrowest to widest.
TYPE_PROMOTION_ORDER = ("int", "bigint", "double", "string")


def infer_type_index(field: Column) -> Column:
    """Return the index of the field's narrowest type in ``TYPE_PROMOTION_ORDER``, or null for an empty field."""
    integer_index = (
        when(field.try_cast("int").isNotNull(), 0)
        .when(field.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
    numeric_index = when(field.rlike(INTEGER_PATTERN), integer_index).otherwise(2)
    # Digits, signs and the decimal point sort before ":", so alphabetic values skip the regex.
    is_number = (field < ":") & field.rlike(DECIMAL_PATTERN)
    return (
        when(field == "", None)
        .when(is_number, numeric_index)
        .when(field == "NaN", 2)
        .otherwise(3)
    )
