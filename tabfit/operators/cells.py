"""Aggregate many columns at once by unpivoting them into one row per cell.

Cells are partially aggregated within each task, before any shuffle. The scan, unpivot and aggregation
run in a single whole-stage codegen loop unless a union separates them, so prefer summarising each
table separately.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, posexplode

from tabfit.functions import sql_text
from tabfit.functions.values import codes_array, numbers_array
from tabfit.operators.frames import union_all

# Spark disables vectorised reads and whole-stage codegen above 100 columns. Scanning a columnar
# table in column groups keeps both enabled, reads no extra bytes and halves the runtime.
COLUMNS_PER_SCAN = 29

Summary = Callable[[DataFrame], DataFrame]


def summarise_codes(
    frame: DataFrame,
    columns: Sequence[str],
    summarise: Summary,
    keep: Sequence[str] = (),
    one_scan: bool = False,
) -> DataFrame:
    """Unpivot string columns to (``*keep``, ``column_no``, ``code``) and apply ``summarise``.

    ``summarise`` must process each ``column_no`` independently and retain that column, which is
    replaced by ``column_name`` in the result. Set ``one_scan`` when column pruning saves no work,
    as with CSV files, after a shuffle or after a filter on every column.
    """
    return _summarise(frame, columns, codes_array, "code", summarise, keep, one_scan)


def summarise_numbers(
    frame: DataFrame,
    columns: Sequence[str],
    summarise: Summary,
    keep: Sequence[str] = (),
    one_scan: bool = False,
) -> DataFrame:
    """Like :func:`summarise_codes`, but unpivot numeric columns to (``*keep``, ``column_no``, ``value``)."""
    return _summarise(frame, columns, numbers_array, "value", summarise, keep, one_scan)


def count_cells(cells: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct cell as ``n``."""
    return cells.groupBy(*cells.columns).agg(count("*").alias("n"))


def split_column_groups(columns: Sequence[str]) -> list[Sequence[str]]:
    """Split columns into groups of at most ``COLUMNS_PER_SCAN``, always returning at least one group."""
    return [
        columns[start : start + COLUMNS_PER_SCAN]
        for start in range(0, len(columns) or 1, COLUMNS_PER_SCAN)
    ]


def with_column_names(summary_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``column_no``, an index into ``columns``, with a leading ``column_name`` column."""
    column_name = expr(f"{sql_text.texts(columns)}[column_no]").alias("column_name")
    return summary_df.select(column_name, "*").drop("column_no")


def _summarise(
    frame: DataFrame,
    columns: Sequence[str],
    to_array: Callable[[Sequence[str]], Column],
    value_column: str,
    summarise: Summary,
    keep: Sequence[str],
    one_scan: bool,
) -> DataFrame:
    summaries = []
    for group in [columns] if one_scan else split_column_groups(columns):
        array_df = frame.select(*keep, to_array(group).alias("_cells"))
        cells = array_df.select(
            *keep, posexplode("_cells").alias("column_no", value_column)
        )
        summaries.append(with_column_names(summarise(cells), group))
    return union_all(summaries)
