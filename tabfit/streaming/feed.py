"""Tables that summarise the claim feed: current claims, code counts, daily intake and weekly drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    unix_micros,
)

from tabfit import claims
from tabfit.functions.utc import SECONDS_PER_DAY, utc_day, utc_week
from tabfit.functions.values import codes_array, is_complete, bucketize_unit_interval
from tabfit.operators.cells import count_cells, with_column_names, summarise_codes
from tabfit.operators.frames import null_safe_join_condition, union_all
from tabfit.operators.settlements import latest_messages
from tabfit.operators.vocabulary import CODE_KEY, rank_codes
from tabfit.sources.committed import CommittedTable
from tabfit.streaming.job import UpsertJob
from tabfit.streaming.repeats import deduplicate_stream


class CurrentClaims(UpsertJob):
    """Maintains the latest message for each claim.

    Duplicates and arrival order do not affect the result, so no streaming state is needed.
    """

    def __init__(self, feed: DataFrame, folder: str):
        super().__init__(feed, folder, ["id"])

    def combine(self, df: DataFrame) -> DataFrame:
        return latest_messages(df)


class FeedVocabulary(UpsertJob):
    """Tracks each code's message count and first arrival time, and flags columns with cardinality over ``max_bins``."""

    def __init__(self, feed: DataFrame, folder: str, max_bins: int = claims.MAX_BINS):
        self.columns = claims.get_categorical_columns(feed.columns)
        self.max_bins = max_bins
        messages = deduplicate_stream(
            feed.select(
                "message_id", "received_at", codes_array(self.columns).alias("codes")
            )
        )
        super().__init__(messages, folder, CODE_KEY)

    def changes(self, batch_df: DataFrame) -> DataFrame:
        exploded = batch_df.select(
            "received_at", posexplode("codes").alias("column_no", "code")
        )
        by_code = exploded.filter(col("code").isNotNull()).groupBy("column_no", "code")
        counts = by_code.agg(
            count("*").alias("n_messages"), F.min("received_at").alias("first_received")
        )
        return with_column_names(counts, self.columns)

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(
            F.sum("n_messages").alias("n_messages"),
            F.min("first_received").alias("first_received"),
        )

    def result(self) -> DataFrame:
        ranked = rank_codes(self.table.read(), by="n_messages")
        return ranked.withColumn("over_bins", col("n_codes") > self.max_bins).drop(
            "n_codes"
        )


class DailyIntake(UpsertJob):
    """Counts rows, distinct messages, incomplete messages and messages over a day late, grouped by day sent."""

    COUNTS = ("n_rows", "n_messages", "n_incomplete", "n_late")

    def __init__(self, feed: DataFrame, folder: str):
        delay_micros = unix_micros("received_at") - unix_micros("sent_at")
        flagged = feed.select(
            "message_id",
            utc_day("sent_at").alias("sent_day"),
            lit(1).alias("n_messages"),
            (~is_complete(claims.features(feed.columns)))
            .cast("int")
            .alias("n_incomplete"),
            (delay_micros > SECONDS_PER_DAY * 1_000_000).cast("int").alias("n_late"),
        )
        raw_rows = flagged.select("sent_day", lit(1).alias("n_rows"))
        super().__init__(
            union_all([raw_rows, deduplicate_stream(flagged)]), folder, ["sent_day"]
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in self.COUNTS)
        )


class FeatureDrift(UpsertJob):
    """Computes the total variation distance between the feed and the labelled claims per week and feature.

    The baseline distribution of the labelled claims is computed on the first run only.
    """

    def __init__(
        self,
        feed: DataFrame,
        labelled: DataFrame,
        folder: str,
        n_bins: int = claims.MAX_BINS,
    ):
        self.features = claims.features(feed.columns)
        self.bands = n_bins
        messages = self._bucketed(feed.filter(col("sent_at").isNotNull())).select(
            "message_id",
            utc_week("sent_at").alias("week_start"),
            codes_array(self.features).alias("codes"),
        )
        super().__init__(
            deduplicate_stream(messages), folder, ["week_start", *CODE_KEY]
        )
        self.baseline = CommittedTable(self.spark, f"{folder}/baseline")
        if not self.baseline.exists():
            counts = summarise_codes(
                self._bucketed(labelled), self.features, count_cells
            )
            self.baseline.replace(
                counts.select(
                    *CODE_KEY, (col("n") / labelled.count()).alias("usual_share")
                )
            )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        exploded = batch_df.select(
            "week_start", posexplode("codes").alias("column_no", "code")
        )
        return with_column_names(count_cells(exploded), self.features)

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(F.sum("n").alias("n"))

    def result(self) -> DataFrame:
        counts = self.table.read()
        baseline = self.baseline.read()
        group_key = ["week_start", "column_name"]
        totals = counts.groupBy(*group_key).agg(F.sum("n").alias("n_messages"))
        joined = counts.join(
            baseline, null_safe_join_condition(counts, baseline, CODE_KEY), "left"
        )
        joined = joined.select(counts["*"], "usual_share")
        # Both distributions sum to 1, so the positive differences add up to half the L1 distance.
        share_diff = col("n") / col("n_messages") - coalesce("usual_share", lit(0.0))
        distance = least(F.sum(greatest(share_diff, lit(0.0))), lit(1.0))
        return (
            joined.join(totals, group_key)
            .groupBy(*group_key, "n_messages")
            .agg(distance.alias("distance"))
        )

    def _bucketed(self, df: DataFrame) -> DataFrame:
        """Bucketize numeric features into string codes so that all features are categorical."""
        numeric_columns = claims.get_numeric_columns(self.features)
        return df.withColumns(
            {
                column: bucketize_unit_interval(column, self.bands).cast("string")
                for column in numeric_columns
            }
        )
