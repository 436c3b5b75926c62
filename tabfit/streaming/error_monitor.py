"""Track each stored model's daily error as settlements arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    pmod,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tabfit.functions import metrics
from tabfit.functions.utc import utc_day
from tabfit.functions.values import is_finite
from tabfit.models.stored import StoredModel, predictions_by_model
from tabfit.operators.frames import deduplicate_by_key, union_all
from tabfit.operators.lookup import broadcast_if_small
from tabfit.operators.running import running_maxima
from tabfit.sources.committed import CommittedTable, KeyedTable
from tabfit.sources.scratch import checkpointed
from tabfit.streaming.job import StreamJob

# Number of hash buckets for claim IDs. Bounds the size of the IN list in each batch's pushdown filter.
ID_BUCKETS = 2**16


def build_claim_events(
    feed: DataFrame, settlements: DataFrame, models: list[StoredModel]
) -> DataFrame:
    """Union predictions for timestamped messages with finite-loss settlements, using ``at`` as the event time."""
    message_events = feed.filter(col("sent_at").isNotNull()).select(
        "id",
        col("sent_at").alias("at"),
        "message_id",
        predictions_by_model(models).alias("predictions"),
    )
    settlement_events = settlements.filter(is_finite("loss")).selectExpr(
        "id", "settled_at AS at", "settlement_id", "loss"
    )
    return union_all([message_events, settlement_events]).withColumn(
        "bucket", pmod(F.hash("id"), lit(ID_BUCKETS))
    )


def match_settlements(events: DataFrame) -> DataFrame:
    """As-of join each settlement to the predictions for its claim's latest message, dropping unmatched settlements.

    The latest message is forward-filled within each claim to avoid a many-to-many join.
    """
    message = when(
        col("message_id").isNotNull(), struct("at", "message_id", "predictions")
    )
    deduplicated = deduplicate_by_key(events, "message_id", "settlement_id")
    timeline = deduplicated.select(
        "id", "at", "message_id", "settlement_id", "loss", message.alias("message")
    )
    filled = running_maxima(
        timeline,
        ["id"],
        ["at", asc_nulls_first("settlement_id"), "message_id"],
        "message",
    )
    matched = filled.filter("settlement_id IS NOT NULL AND running_message IS NOT NULL")
    return matched.select(
        "settlement_id",
        utc_day("at").alias("settled_day"),
        "loss",
        "running_message.predictions",
    )


def compute_daily_errors(matches: DataFrame) -> DataFrame:
    by_model = matches.select("settled_day", "loss", inline("predictions"))
    return by_model.groupBy("model_name", "settled_day").agg(
        count("*").alias("n_settlements"),
        avg("loss").alias("mean_loss"),
        avg("prediction").alias("mean_prediction"),
        metrics.mae("loss").alias("mae"),
        metrics.rmse("loss").alias("rmse"),
    )


class ErrorMonitor(StreamJob):
    """Maintains three narrow tables: event history, settlement matches, and error metrics per model and day.

    Each batch rematches only the claims it contains and recomputes metrics only for their settlement
    days, so late messages correct historical results. Events are sorted by claim bucket and matches by
    settlement day, which lets reads skip unaffected data.
    """

    def __init__(
        self,
        feed: DataFrame,
        settlements: DataFrame,
        models: list[StoredModel],
        folder: str,
    ):
        super().__init__(feed.sparkSession, folder)
        self.stream = build_claim_events(feed, settlements, models)
        self.events = CommittedTable(
            self.spark, f"{folder}/events", sorted_by=["bucket"]
        )
        match_key = ["settled_day", "settlement_id"]
        self.matches = KeyedTable(
            self.spark, f"{folder}/matches", match_key, sorted_by=["settled_day"]
        )
        self.errors = KeyedTable(
            self.spark, f"{folder}/errors", ["model_name", "settled_day"]
        )

    def writer(self) -> DataStreamWriter:
        return self.stream.writeStream.foreachBatch(self.store)

    def result(self) -> DataFrame:
        return self.errors.read()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently apply one micro-batch from :func:`build_claim_events` to all three tables."""
        self.events.append(batch_df, batch_id)
        self.matches.upsert(match_settlements(self.affected_events(batch_id)), batch_id)
        self.errors.upsert(
            compute_daily_errors(self.affected_matches(batch_id)), batch_id
        )

    def affected_events(self, batch_id: int) -> DataFrame:
        """Return the full event history of the claims in the latest batch."""
        new_events = self.events.read_commit(batch_id)
        if batch_id == 0:
            return new_events
        # Checkpointing gives the IDs a separate shuffle for the join, which lets Spark split skewed partitions.
        claim_ids = broadcast_if_small(checkpointed(new_events.select("id").distinct()))
        return self.events.read(_build_pushdown_filter(new_events, "bucket")).join(
            claim_ids, "id", "left_semi"
        )

    def affected_matches(self, batch_id: int) -> DataFrame:
        """Return all matches for the settlement days updated by the latest batch."""
        return self.matches.read(
            _build_pushdown_filter(self.matches.read_commit(batch_id), "settled_day")
        )


def _build_pushdown_filter(df: DataFrame, column: str) -> Column:
    """Build an IN predicate on the distinct buckets or dates in ``df`` that can be pushed down to a Parquet scan."""
    data_type = df.schema[column].dataType.simpleString()
    distinct_rows = df.select(col(column).cast("string")).dropna().distinct().collect()
    literals = [f"{data_type}('{value}')" for (value,) in distinct_rows]
    return expr(f"{column} IN ({', '.join(literals)})" if literals else "false")
