"""Column names, column roles and schemas for claims data.

Roles are inferred from column names alone, so the operators work on any table with an ``id``, some
``cat*`` columns, some numeric columns and, if it is labelled, a ``loss``.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CATEGORICAL_COLUMNS = tuple(f"cat{number}" for number in range(1, 117))
NUMERIC_COLUMNS = tuple(f"cont{number}" for number in range(1, 15))

# Default bin count, which limits the cardinality of categorical features in tree models.
MAX_BINS = 32
# Categorical columns with more than MAX_BINS distinct values, excluded from models by default.
HIGH_CARDINALITY_COLUMNS = ("cat109", "cat110", "cat112", "cat113", "cat116")

# Source metadata columns, which are not used as features.
_PROVENANCE_COLUMNS = (
    "origin",
    "file_name",
    "message_id",
    "sent_at",
    "received_at",
    "settled_at",
)
_TYPE_BY_ROLE = {
    "key": LongType(),
    "label": DoubleType(),
    "categorical": StringType(),
    "numeric": DoubleType(),
}


def get_column_role(column: str) -> str:
    """Return ``key``, ``label``, ``categorical`` or ``numeric``."""
    if column == "id":
        return "key"
    if column == "loss":
        return "label"
    return "categorical" if is_category(column) else "numeric"


def is_category(column: str) -> bool:
    return column.startswith("cat")


def get_feature_columns(columns: Iterable[str]) -> list[str]:
    """Return the categorical and numeric columns in input order, excluding provenance columns."""
    return [
        c
        for c in columns
        if get_column_role(c) in ("categorical", "numeric")
        and c not in _PROVENANCE_COLUMNS
    ]


def get_categorical_columns(columns: Iterable[str]) -> list[str]:
    return [c for c in columns if is_category(c)]


def get_numeric_columns(columns: Iterable[str]) -> list[str]:
    return [c for c in get_feature_columns(columns) if not is_category(c)]


def features(
    columns: Iterable[str], excluded: Iterable[str] = HIGH_CARDINALITY_COLUMNS
) -> list[str]:
    """Return the feature columns to train on, in input order, omitting those in ``excluded``."""
    excluded_set = set(excluded)
    return [c for c in get_feature_columns(columns) if c not in excluded_set]


def feature_name(column: str) -> str:
    """Return the column's feature name as used in models and reports."""
    return f"idx_{column}" if is_category(column) else column


def build_schema(columns: Iterable[str]) -> StructType:
    """Build a schema, deriving each column's data type from its role."""
    return StructType(
        [StructField(c, _TYPE_BY_ROLE[get_column_role(c)]) for c in columns]
    )


UNLABELLED_SCHEMA = build_schema(["id", *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS])
LABELLED_SCHEMA = build_schema(["id", *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS, "loss"])
FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("id", LongType()),
        StructField("sent_at", TimestampType()),
        StructField("received_at", TimestampType()),
        *build_schema([*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS]),
    ]
)
SETTLEMENT_SCHEMA = StructType(
    [
        StructField("settlement_id", LongType()),
        StructField("id", LongType()),
        StructField("settled_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("loss", DoubleType()),
    ]
)
