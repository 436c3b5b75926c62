"""Index the codes of categorical columns by descending frequency.

The cardinality of free-text columns grows with the data, so a vocabulary stays a distributed table.
Only a fixed number of each column's most frequent codes is ever collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit

from tabfit import claims
from tabfit.operators.cells import summarise_codes
from tabfit.operators.frames import (
    deduplicate_by_key,
    create_small_dataframe,
    top_per_group,
    union_all,
)
from tabfit.operators.running import running_sums
from tabfit.sources.committed import CommittedTable
from tabfit.sources.scratch import checkpointed

CODE_KEY = ["column_name", "code"]


def count_codes(
    dfs: Sequence[DataFrame],
    columns: Sequence[str] | None = None,
    one_scan: bool = False,
) -> DataFrame:
    """Return ``column_name``, ``code`` and ``n_rows`` for each non-null code. Defaults to all categorical columns."""

    def count_non_null(cells: DataFrame) -> DataFrame:
        return (
            cells.filter(col("code").isNotNull())
            .groupBy("column_no", "code")
            .agg(F.count("*").alias("n_rows"))
        )

    columns = (
        claims.get_categorical_columns(dfs[0].columns) if columns is None else columns
    )
    counts = union_all(
        summarise_codes(df, columns, count_non_null, one_scan=one_scan) for df in dfs
    )
    return (
        counts
        if len(dfs) == 1
        else counts.groupBy(*CODE_KEY).agg(F.sum("n_rows").alias("n_rows"))
    )


def rank_codes(counts: DataFrame, by: str = "n_rows") -> DataFrame:
    """Add a 0-based ``idx``, ordered by descending count and then code point, and the column's cardinality ``n_codes``."""
    ranked = running_sums(
        counts.withColumn("codes", lit(1)), ["column_name"], [desc(by), "code"], "codes"
    )
    return ranked.select(
        *counts.columns,
        (col("running_codes") - 1).cast("int").alias("idx"),
        col("total_codes").alias("n_codes")
    )


def build_vocabulary(dfs: Sequence[DataFrame]) -> DataFrame:
    """Return ``column_name``, ``code``, ``n_rows``, ``idx`` and ``n_codes``, scanning each column once."""
    return rank_codes(count_codes(dfs))


def get_most_frequent_codes(
    counts: DataFrame, columns: Sequence[str], count: int
) -> dict[str, list[str]]:
    """Return the ``count`` most frequent codes of each column, in index order."""
    top_codes = top_per_group(
        counts, ["column_name"], [desc("n_rows"), col("code")], count
    )
    codes = {column: [] for column in columns}
    for column, _, code in sorted(
        top_codes.select("column_name", "place", "code").collect()
    ):
        codes[column].append(code)
    return codes


def screen_columns(
    dfs: Sequence[DataFrame], max_bins: int = claims.MAX_BINS
) -> DataFrame:
    """Report the role and feature slot of each column in the first DataFrame. Columns with more codes than bins get no slot."""
    columns = dfs[0].columns
    cardinalities = dict(count_codes(dfs).groupBy("column_name").count().collect())
    high_cardinality_cols = [
        column for column, n_codes in cardinalities.items() if n_codes > max_bins
    ]
    slots = {
        column: slot
        for slot, column in enumerate(claims.features(columns, high_cardinality_cols))
    }
    rows = [
        (
            column,
            claims.get_column_role(column),
            cardinalities.get(column, 0) if claims.is_category(column) else None,
            column in slots,
            claims.feature_name(column) if column in slots else None,
            slots.get(column),
        )
        for column in columns
    ]
    schema = "column_name string, column_role string, n_codes bigint, kept boolean, feature_name string, slot int"
    return create_small_dataframe(dfs[0].sparkSession, rows, schema)


def initialise_vocabulary(table: CommittedTable, sources: Sequence[DataFrame]) -> None:
    """Create the vocabulary table from the codes in ``sources`` if it does not already exist."""
    if not table.exists():
        table.replace(
            build_vocabulary(sources).select(
                *CODE_KEY, "idx", lit(False).alias("is_new")
            )
        )


def extend_vocabulary(table: CommittedTable, feed: DataFrame) -> DataFrame:
    """Append the feed's new codes after each column's last index, so fitted models stay valid.

    Returns the full stored vocabulary with ``n_messages``, each code's count in this feed.
    """
    messages = deduplicate_by_key(
        feed.select("message_id", *claims.get_categorical_columns(feed.columns)),
        "message_id",
    )
    counts = checkpointed(count_codes([messages], one_scan=True))
    existing_codes = table.read()
    new_codes = rank_codes(counts.join(existing_codes, CODE_KEY, "left_anti"))
    if not new_codes.isEmpty():
        cardinalities = existing_codes.groupBy("column_name").agg(
            F.count("*").alias("n_stored")
        )
        idx = (col("idx") + coalesce("n_stored", lit(0))).cast("int")
        new_codes = new_codes.join(broadcast(cardinalities), "column_name", "left")
        table.append(
            new_codes.select(*CODE_KEY, idx.alias("idx"), lit(True).alias("is_new"))
        )
    with_counts = table.read().join(counts, CODE_KEY, "left")
    return with_counts.select(
        *CODE_KEY, "idx", "is_new", coalesce("n_rows", lit(0)).alias("n_messages")
    )
