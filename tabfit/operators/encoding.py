"""Categorical encoding: indexing, one-hot encoding, rare-code pooling and target encoding."""

from collections.abc import Mapping, Sequence
from itertools import accumulate, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    flatten,
    lit,
    when,
)

from tabfit import claims
from tabfit.functions import sql_text
from tabfit.functions.draws import assign_modulo_fold
from tabfit.functions.values import is_finite
from tabfit.operators.cells import split_column_groups, summarise_codes
from tabfit.operators.frames import union_all, union_with_origin
from tabfit.operators.lookup import join_lookup
from tabfit.operators.vocabulary import (
    CODE_KEY,
    build_vocabulary,
    get_most_frequent_codes,
    count_codes,
)
from tabfit.sources.scratch import checkpointed

# Up to this cardinality, searching a frequency-ordered array literal is faster than a join.
MAX_INLINE_CODES = 64
UNKNOWN_POLICIES = ("null", "keep", "skip", "error")


class CategoryIndexer:
    """Encodes categorical columns using a vocabulary from :func:`build_vocabulary`."""

    def __init__(self, vocabulary: DataFrame, columns: Sequence[str]):
        self.columns = list(columns)
        self.vocabulary = checkpointed(vocabulary)
        self.sizes = dict.fromkeys(self.columns, 0)
        self._first_codes = {column: [] for column in self.columns}
        inline_df = self.vocabulary.filter(col("idx") < MAX_INLINE_CODES).select(
            "column_name", "idx", "code", "n_codes"
        )
        for column, _, code, n_codes in sorted(inline_df.collect()):
            self.sizes[column] = n_codes
            self._first_codes[column].append(code)

    @classmethod
    def fit(cls, *dfs: DataFrame) -> "CategoryIndexer":
        """Fit a shared vocabulary on all categorical columns of the given DataFrames."""
        return cls(
            build_vocabulary(dfs), claims.get_categorical_columns(dfs[0].columns)
        )

    def index(
        self, df: DataFrame, keep: Sequence[str], unknown: str = "null"
    ) -> DataFrame:
        """Return the ``keep`` columns, ``cat_indexes`` in column order, and ``n_unknown``.

        ``unknown`` sets the policy for nulls and out-of-vocabulary codes: ``null`` assigns a null index,
        ``keep`` assigns an extra index equal to the column's vocabulary size, ``skip`` drops the row,
        and ``error`` fails the job with the column name.
        """
        if unknown not in UNKNOWN_POLICIES:
            raise ValueError(
                f"unknown must be one of {', '.join(UNKNOWN_POLICIES)}, not {unknown!r}"
            )
        indexed_df = self._indexes(df, keep, [0] * len(self.columns))
        indexed_df = indexed_df.withColumn(
            "n_unknown", expr("size(filter(cat_indexes, idx -> idx IS NULL))")
        )
        if unknown == "null":
            return indexed_df
        if unknown == "skip":
            return indexed_df.filter(col("n_unknown") == 0)
        if unknown == "keep":
            unknown_indexes = sql_text.array(map(str, self.sizes.values()), "INT")
            fallback_sql = f"zip_with(cat_indexes, {unknown_indexes}, (idx, spare) -> coalesce(idx, spare))"
        else:
            error_sql = "raise_error('unknown code in column ' || name)"
            fallback_sql = f"zip_with(cat_indexes, {sql_text.texts(self.columns)}, (idx, name) -> coalesce(idx, {error_sql}))"
        return indexed_df.withColumn(
            "cat_indexes", expr(f"if(n_unknown = 0, cat_indexes, {fallback_sql})")
        )

    def one_hot(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and a sparse one-hot vector: size ``n_slots``, active indexes ``hot_slots``."""
        *offsets, n_slots = accumulate(self.sizes.values(), initial=0)
        return self._indexes(df, keep, offsets).select(
            *keep,
            lit(n_slots).cast("int").alias("n_slots"),
            array_compact("cat_indexes").alias("hot_slots"),
        )

    def _indexes(
        self, df: DataFrame, keep: Sequence[str], offsets: Sequence[int]
    ) -> DataFrame:
        """Index consecutive low-cardinality columns into arrays first, keeping rows narrow for the lookup joins."""
        offset_map = dict(zip(self.columns, offsets, strict=True))
        join_columns = {
            column: f"_idx_{column}"
            for column in self.columns
            if self.sizes[column] > MAX_INLINE_CODES
        }
        inline_exprs, segments = [], []
        for needs_join, run in groupby(self.columns, join_columns.__contains__):
            if needs_join:
                segments.append(
                    sql_text.array(
                        (
                            f"{sql_text.name(join_columns[c])} + {offset_map[c]}"
                            for c in run
                        ),
                        "INT",
                    )
                )
            else:
                segments.append(f"_run_{len(segments)}")
                indexes = sql_text.array(
                    (self._inline_sql(c, offset_map[c]) for c in run), "INT"
                )
                inline_exprs.append(f"{indexes} AS {segments[-1]}")
        narrow_df = df.selectExpr(
            *map(sql_text.name, dict.fromkeys([*keep, *join_columns])), *inline_exprs
        )
        if join_columns:
            narrow_df = join_lookup(
                narrow_df,
                self.vocabulary.withColumnRenamed("idx", "entry"),
                join_columns,
            )
        return narrow_df.select(
            *keep,
            flatten(expr(sql_text.array(segments, "ARRAY<INT>"))).alias("cat_indexes"),
        )

    def _inline_sql(self, column: str, offset: int) -> str:
        index_array = sql_text.array(
            ["int(NULL)", *map(str, range(offset, offset + self.sizes[column]))], "INT"
        )
        return f"get({index_array}, int({sql_text.position(column, self._first_codes[column])}))"


def pool_rare_codes(
    df: DataFrame, columns: Sequence[str], num_bins: int = claims.MAX_BINS
) -> DataFrame:
    """Add ``bin_<column>``: the index of a frequent code, or the last bin for rare codes and nulls."""
    frequent_codes = get_most_frequent_codes(
        count_codes([df], columns), columns, num_bins - 1
    )
    return df.withColumns(
        {
            f"bin_{c}": expr(
                f"int(pmod({sql_text.position(c, frequent_codes[c])} - 1, {num_bins}))"
            )
            for c in columns
        }
    )


def target_encode(
    train_df: DataFrame,
    test_df: DataFrame,
    columns: Sequence[str],
    num_folds: int = 10,
    smoothing: float = 20,
) -> DataFrame:
    """Return ``origin``, ``id`` and ``enc_<column>``, the code's mean loss smoothed towards the global mean.

    ``smoothing`` is the weight of the prior, in rows. Training rows are encoded out-of-fold to
    prevent target leakage, while test rows use all folds. Duplicate rows are dropped first.
    """
    is_labelled = col("origin") == "train"
    df = union_with_origin(
        train=train_df.select("id", "loss", *columns),
        test=test_df.select("id", *columns),
    ).distinct()
    df = checkpointed(
        df.withColumn(
            "fold",
            when(is_labelled, assign_modulo_fold(num_folds)).otherwise(num_folds),
        )
    )
    labelled_df = df.filter(is_finite("loss"))
    agg_exprs = [count("*").alias("n"), F.sum("loss").alias("s")]
    # Out-of-fold count and sum for each fold, plus a final pair over all folds for test rows.
    oof_stats = [
        (f"sum(if(fold = {fold}, 0L, n))", f"sum(if(fold = {fold}, 0D, s))")
        for fold in range(num_folds + 1)
    ]
    means = (
        labelled_df.groupBy("fold")
        .agg(*agg_exprs)
        .selectExpr(*(f"try_divide({s}, {n})" for n, s in oof_stats))
        .first()
    )
    priors = [
        "double(NULL)" if mean is None else sql_text.number(mean) for mean in means
    ]

    weight = sql_text.number(smoothing)
    encodings = (
        f"({s} + {weight} * {prior}) / ({n} + {weight})"
        for (n, s), prior in zip(oof_stats, priors, strict=True)
    )

    def encode_codes(cells: DataFrame) -> DataFrame:
        fold_stats_df = cells.groupBy("column_no", "code", "fold").agg(*agg_exprs)
        return fold_stats_df.groupBy("column_no", "code").agg(entry)

    entry = expr(sql_text.array(encodings, "DOUBLE")).alias("entry")
    lookup_df = checkpointed(
        summarise_codes(
            labelled_df, columns, encode_codes, keep=["fold", "loss"], one_scan=True
        )
    )
    joined_df = join_lookup(
        df,
        lookup_df,
        {column: f"enc_{column}" for column in columns},
        entry_bytes=8 * len(oof_stats) + 16,
    )
    prior = expr(f"{sql_text.array(priors, 'DOUBLE')}[fold]")
    return joined_df.select(
        "origin",
        "id",
        *(
            coalesce(col(f"enc_{c}")[col("fold")], prior).alias(f"enc_{c}")
            for c in columns
        ),
    )


def find_unseen_codes(
    reference_df: DataFrame, dfs_by_origin: Mapping[str, DataFrame]
) -> DataFrame:
    """Find codes in ``dfs_by_origin`` that are absent from the same column of ``reference_df``.

    Returns the distinct claim count and minimum ID per origin, column and code. Frequent known codes
    are filtered out map-side, so only rare codes are shuffled.
    """
    columns = claims.get_categorical_columns(reference_df.columns)
    counts_df = checkpointed(count_codes([reference_df]))
    frequent_codes = get_most_frequent_codes(counts_df, columns, MAX_INLINE_CODES)

    def select_rare_cells(df: DataFrame, group: Sequence[str]) -> DataFrame:
        frequent_sql = sql_text.array(
            (sql_text.texts(frequent_codes[column]) for column in group),
            "ARRAY<STRING>",
        )
        is_rare = (
            f"code IS NOT NULL AND NOT array_contains({frequent_sql}[column_no], code)"
        )
        return summarise_codes(
            df, group, lambda cells: cells.filter(is_rare), keep=["id"]
        )

    rare_df = union_all(
        select_rare_cells(df, group).withColumn("origin", lit(origin))
        for origin, df in dfs_by_origin.items()
        for group in split_column_groups(columns)
    )
    candidates = rare_df.groupBy("origin", *CODE_KEY)
    candidates = candidates.agg(
        count_distinct("id").alias("n_claims"), F.min("id").alias("first_id")
    )
    return candidates.join(counts_df, CODE_KEY, "left_anti").select(*candidates.columns)
