"""Score the claim feed, writing one result per message."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when
from pyspark.sql.streaming import DataStreamWriter

from tabfit.models.ensembles import TreeModel
from tabfit.models.examples import encode
from tabfit.models.stored import StoredModel
from tabfit.sources.committed import SNAPSHOT, CommitLog
from tabfit.streaming.job import StreamJob
from tabfit.streaming.repeats import deduplicate_stream


class _PredictionLog(StreamJob):
    """Appends scored messages to a Parquet table. Deduplication runs after scoring, when rows are narrow."""

    def __init__(self, scored: DataFrame, folder: str):
        super().__init__(scored.sparkSession, folder)
        self.scored = scored
        self.path = f"{folder}/predictions"

    def writer(self) -> DataStreamWriter:
        return (
            deduplicate_stream(self.scored)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.scored.schema).parquet(self.path)


class StoredModelScoring(_PredictionLog):
    """Scores every message with a stored tree model, including messages with missing values."""

    def __init__(self, feed: DataFrame, model: StoredModel, folder: str):
        super().__init__(
            feed.select(
                "message_id", "id", "sent_at", model.prediction().alias("prediction")
            ),
            folder,
        )


class FittedModelScoring(_PredictionLog):
    """Scores messages with a model that is trained by ``fit_model`` on the first run and reloaded on later runs."""

    def __init__(
        self, feed: DataFrame, fit_model: Callable[[], TreeModel], folder: str
    ):
        self.model = _load_or_fit_model(feed.sparkSession, f"{folder}/model", fit_model)
        super().__init__(score_messages(self.model, feed), folder)


def score_messages(model: TreeModel, feed: DataFrame) -> DataFrame:
    """Return each message's ``outcome`` (incomplete, unseen_code or ok) and ``prediction`` (null if incomplete)."""
    encoded = encode(
        model.space,
        feed,
        "message_id",
        (size(model.space.unknown_columns()) > 0).alias("unseen"),
    )
    is_usable = col("usable")
    return model.transform(encoded).select(
        "message_id",
        "id",
        when(~is_usable, "incomplete")
        .when(col("unseen"), "unseen_code")
        .otherwise("ok")
        .alias("outcome"),
        when(is_usable, col("prediction")).alias("prediction"),
    )


def _load_or_fit_model(
    spark: SparkSession, path: str, fit_model: Callable[[], TreeModel]
) -> TreeModel:
    commit_log = CommitLog(spark, path)
    commit_log.commit(
        lambda folder: fit_model().save(spark, folder), SNAPSHOT, version=0
    )
    return TreeModel.load(spark, commit_log.live_commits()[-1].folder)
