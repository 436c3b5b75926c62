"""Jobs that read ``claim_feed`` and ``claim_settlements`` as streams.

Each job processes all available files and returns its result table. Rerunning with the same ``output``
processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from tabfit import claims
from tabfit.functions.values import is_complete, pack_features
from tabfit.models.ensembles import Forest, TreeModel
from tabfit.models.examples import stage_examples
from tabfit.models.features import FeatureSpace
from tabfit.models.stored import load_model, load_models
from tabfit.sources.scratch import create_scratch_folder
from tabfit.sources.tables import read_table, stream_table
from tabfit.streaming.error_monitor import ErrorMonitor
from tabfit.streaming.feed import (
    CurrentClaims,
    DailyIntake,
    FeatureDrift,
    FeedVocabulary,
)
from tabfit.streaming.scoring import FittedModelScoring, StoredModelScoring


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "claim_feed", claims.FEED_SCHEMA)


def _resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or create_scratch_folder(spark, "stream")


def stream_score_claims(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each incoming message once with the stored boosted model."""
    model = load_model(read_table(spark, data_dir, "tree_nodes"), "boosted")
    return StoredModelScoring(
        _read_feed_stream(spark, data_dir), model, _resolve_output_folder(spark, output)
    ).catch_up()


def stream_score_fitted_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a random forest on the complete labelled claims, then score each incoming message with it."""

    def fit_forest() -> TreeModel:
        train = read_table(spark, data_dir, "claims_train")
        complete_claims = train.filter(
            is_complete([*claims.features(train.columns), "loss"])
        )
        space = FeatureSpace.learn([complete_claims], one_scan=True)
        return Forest().fit(space, stage_examples(space, train).filter("usable"))

    return FittedModelScoring(
        _read_feed_stream(spark, data_dir),
        fit_forest,
        _resolve_output_folder(spark, output),
    ).catch_up()


def stream_current_claims(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest version of each claim, handling late and duplicate messages."""
    current_claims = CurrentClaims(
        _read_feed_stream(spark, data_dir), _resolve_output_folder(spark, output)
    ).catch_up()
    return current_claims.select(
        "id", "message_id", "sent_at", *pack_features(current_claims.columns)
    )


def stream_category_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count category codes in the feed and flag columns whose cardinality exceeds the bin limit."""
    return FeedVocabulary(
        _read_feed_stream(spark, data_dir), _resolve_output_folder(spark, output)
    ).catch_up()


def stream_daily_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count duplicate, late and unscorable messages per day."""
    return DailyIntake(
        _read_feed_stream(spark, data_dir), _resolve_output_folder(spark, output)
    ).catch_up()


def stream_feature_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track weekly drift of each feature in the feed relative to the training data."""
    train = read_table(spark, data_dir, "claims_train")
    return FeatureDrift(
        _read_feed_stream(spark, data_dir), train, _resolve_output_folder(spark, output)
    ).catch_up()


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join settlements to each stored model's point-in-time predictions and track the daily error."""
    settlements = stream_table(
        spark, data_dir, "claim_settlements", claims.SETTLEMENT_SCHEMA
    )
    models = load_models(read_table(spark, data_dir, "tree_nodes"))
    return ErrorMonitor(
        _read_feed_stream(spark, data_dir),
        settlements,
        models,
        _resolve_output_folder(spark, output),
    ).catch_up()
