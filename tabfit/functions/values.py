"""Column expressions for validating values and rows, packing features and bucketing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    log,
    rint,
    signum,
    when,
)

from tabfit import claims
from tabfit.functions import sql_text


def finite_sql(column: str) -> str:
    """Return a SQL predicate for finite values. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"abs(double({sql_text.name(column)})) < double('inf')"


def is_finite(column: str) -> Column:
    return expr(finite_sql(column))


def finite_or_null(column: str) -> Column:
    return when(is_finite(column), col(sql_text.name(column)))


def all_finite(array_col: str) -> Column:
    """Check that a numeric array contains no NaN or infinite values."""
    return (array_max(array_col) < float("inf")) & (
        array_min(array_col) > float("-inf")
    )


def _is_valid_sql(column: str) -> str:
    not_null_sql = f"{sql_text.name(column)} IS NOT NULL"
    return (
        not_null_sql
        if claims.is_category(column)
        else f"({not_null_sql} AND {finite_sql(column)})"
    )


def is_complete(columns: Sequence[str]) -> Column:
    """Check that all ``columns`` are non-null and the numeric ones are finite. Never evaluates to null."""
    return expr(" AND ".join(map(_is_valid_sql, columns)) or "true")


def find_invalid_columns(columns: Sequence[str]) -> Column:
    """Return the names of each row's null or non-finite columns, in input order."""
    name_exprs = (f"if({_is_valid_sql(c)}, NULL, {sql_text.text(c)})" for c in columns)
    return array_compact(expr(sql_text.array(name_exprs, "STRING")))


def codes_array(columns: Sequence[str]) -> Column:
    return expr(sql_text.array(map(sql_text.name, columns), "STRING"))


def numbers_array(columns: Sequence[str]) -> Column:
    return expr(
        sql_text.array((f"double({sql_text.name(c)})" for c in columns), "DOUBLE")
    )


def pack_features(columns: Sequence[str]) -> list[Column]:
    """Pack the categorical and numeric features into the array columns ``cats`` and ``conts``."""
    return [
        codes_array(claims.get_categorical_columns(columns)).alias("cats"),
        numbers_array(claims.get_numeric_columns(columns)).alias("conts"),
    ]


def bucketize_unit_interval(column: str, num_buckets: int) -> Column:
    """Return the equal-width bucket index over [0, 1], clipping out-of-range values; null if not finite."""
    clipped = greatest(
        lit(0.0), least(col(column) * num_buckets, lit(num_buckets - 1.0))
    )
    return when(is_finite(column), clipped.cast("int"))


def rounded_sort_key(value: Column) -> Column:
    """Return a sort key for ``value`` with a precision of about eleven significant digits.

    Floating-point rounding error depends on summation order, so it must not be allowed to break ties.
    """
    magnitude = log(F.abs(value)) + 750  # Positive for every non-zero double
    return coalesce(signum(value) * rint(magnitude * 1e11), lit(0.0))
