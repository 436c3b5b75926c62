"""Compare the reserves for claims open at the start of each week with their final settled losses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, lead, least, lit, struct, when

from tabfit.functions.utc import utc_week
from tabfit.functions.values import is_finite
from tabfit.sources.scratch import written


def weekly_reserves(
    feed: DataFrame, settlements: DataFrame, prediction: Column
) -> DataFrame:
    """Return one snapshot per ``cutoff_day`` (the Monday after any arrival), based on records received before it.

    A claim is open from its first message until its first settlement with a finite loss, and its
    reserve is ``prediction`` for its latest message. ``n_open`` and ``total_reserve`` cover all open
    claims; ``n_settled_later``, ``later_reserve`` and ``later_loss`` cover those that were eventually settled.
    """
    cutoff = date_add(utc_week("received_at"), 7).alias("cutoff_day")
    settlements = settlements.filter(is_finite("loss"))
    cutoffs = written(
        feed.select(cutoff).union(settlements.select(cutoff)).dropna().distinct()
    )
    outcomes = settlements.groupBy("id").agg(
        F.min(cutoff).alias("closed_day"),
        F.max(struct("settled_at", "settlement_id", "loss"))["loss"].alias("loss"),
    )

    # Keep only the latest message per claim and week; each is valid for an interval of cutoffs.
    message = struct("sent_at", "message_id", prediction.alias("reserve"))
    messages = feed.select("id", cutoff, message.alias("message"))
    weekly_latest = (
        messages.dropna(subset="cutoff_day")
        .groupBy("id", "cutoff_day")
        .agg(F.max("message").alias("message"))
    )
    claim_window = Window.partitionBy("id").orderBy("cutoff_day")
    end_of_data = lit(cutoffs.agg(date_add(F.max("cutoff_day"), 7)).first()[0])
    intervals = weekly_latest.join(outcomes.hint("merge"), "id", "left").select(
        col("cutoff_day").alias("first_day"),
        least(lead("cutoff_day").over(claim_window), "closed_day", end_of_data).alias(
            "end_day"
        ),
        F.max("message").over(claim_window)["reserve"].alias("reserve"),
        "loss",
    )

    # Aggregate by interval before exploding into weeks, to avoid one row per claim and week.
    agg_exprs = {
        "n_open": count("*"),
        "total_reserve": F.sum("reserve"),
        "n_settled_later": count("loss"),
        "later_reserve": F.sum(when(col("loss").isNotNull(), col("reserve"))),
        "later_loss": F.sum("loss"),
    }
    by_interval = intervals.filter("first_day < end_day").groupBy(
        "first_day", "end_day"
    )
    by_interval = by_interval.agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    by_week = by_interval.withColumn(
        "cutoff_day",
        F.expr("explode(sequence(first_day, end_day - 7, INTERVAL 7 DAYS))"),
    )
    totals = by_week.groupBy("cutoff_day").agg(
        *(F.sum(name).alias(name) for name in agg_exprs)
    )
    return cutoffs.join(totals, "cutoff_day", "left").fillna(0)
