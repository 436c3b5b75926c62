"""Tests that streaming jobs match batch results regardless of arrival order, batching and restarts."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tabfit import claims
from tabfit.models.ensembles import Forest
from tabfit.models.examples import prepare
from tabfit.models.stored import Node, StoredModel, Tree
from tabfit.plans.feeds import jobs
from tabfit.sources.committed import MAX_PARTS
from tabfit.sources.tables import read_table, read_tables, stream_table
from tabfit.streaming.error_monitor import ErrorMonitor, build_claim_events
from tabfit.streaming.feed import DailyIntake
from tabfit.streaming.repeats import deduplicate_stream
from tabfit.streaming.scoring import FittedModelScoring, score_messages
from tests.made_up import add_file, make_edge_case_rows
from tests.support import (
    FEATURES,
    SQL_STATEMENTS,
    assert_same_rows,
    load_complete_claims,
    load_rows,
    rows_scanned,
    run_sql,
    settings,
)

ROWS = make_edge_case_rows()


def simulate_crash_before_commit(folder: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    latest_commit = max((folder / "position/commits").glob("[0-9]"))
    for path in latest_commit.parent.glob(f"*{latest_commit.name}*"):
        path.unlink()


@pytest.mark.parametrize(
    "name", [name for name in SQL_STATEMENTS if hasattr(jobs, name)]
)
def test_job_recovers_from_crash_without_data_loss_or_duplicates(spark, tmp_path, name):
    data = tmp_path / "data"
    output = tmp_path / "output"
    for table in ("claims_train", "tree_nodes"):
        add_file(data, table, ROWS[table])
    add_file(data, "claim_feed", ROWS["claim_feed"][:70])
    add_file(data, "claim_settlements", ROWS["claim_settlements"][:100])
    getattr(jobs, name)(spark, str(data), str(output))

    simulate_crash_before_commit(output)
    add_file(data, "claim_feed", ROWS["claim_feed"][70:])
    add_file(data, "claim_settlements", ROWS["claim_settlements"][100:])
    assert_same_rows(
        getattr(jobs, name)(spark, str(data), str(output)),
        run_sql(SQL_STATEMENTS[name], str(data)),
    )


def test_running_job_processes_new_files(spark, tmp_path):
    add_file(tmp_path, "claim_feed", ROWS["claim_feed"][:50])
    feed_df = stream_table(
        spark, str(tmp_path), "claim_feed", claims.FEED_SCHEMA, bytes_per_batch=1
    )
    job = DailyIntake(feed_df, str(tmp_path / "output"))
    query = job.start(every="1 second")
    try:
        query.processAllAvailable()
        add_file(tmp_path, "claim_feed", ROWS["claim_feed"][50:100])
        add_file(tmp_path, "claim_feed", ROWS["claim_feed"][100:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.table.last_version() == 2
    assert_same_rows(
        job.result(), run_sql(SQL_STATEMENTS["stream_daily_intake"], str(tmp_path))
    )


def test_small_batch_scans_only_affected_claims_and_days_after_many_batches(
    spark, odd_tables, tmp_path
):
    feed_df, settlements_df = read_tables(
        spark, odd_tables, "claim_feed", "claim_settlements"
    )
    models = [StoredModel("flat", [Tree(1.0, {1: Node("leaf", 10.0)})])]

    def make_events(first_id: int, n_claims: int):
        df = spark.range(first_id, first_id + n_claims, numPartitions=1).selectExpr(
            "id", "timestamp(id * 100) AS at"
        )
        batch_messages_df = df.selectExpr("id", "id AS message_id", "at AS sent_at")
        batch_settlements_df = df.selectExpr(
            "id", "id AS settlement_id", "at AS settled_at", "4D AS loss"
        )
        return build_claim_events(batch_messages_df, batch_settlements_df, models)

    monitor = ErrorMonitor(feed_df, settlements_df, models, str(tmp_path))
    monitor.store(make_events(100, 300_000), 0)
    for batch_id in range(1, 41):
        monitor.events.append(
            make_events(batch_id, 1).where("message_id IS NOT NULL"), batch_id
        )
    monitor.store(make_events(7, 1), 41)

    assert len(monitor.events.live_commits()) <= MAX_PARTS + 1
    assert monitor.result().agg(F.sum("n_settlements"), F.max("mae")).first() == (
        300_001,
        6,
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert 0 < rows_scanned(monitor.affected_events(41)) < 50_000
        assert 0 < rows_scanned(monitor.affected_matches(41)) < 100_000


def test_most_duplicates_are_dropped_before_shuffle(spark, odd_tables, tmp_path):
    deduped_df = deduplicate_stream(
        stream_table(spark, odd_tables, "claim_feed", claims.FEED_SCHEMA).select(
            "message_id"
        )
    )
    query = deduped_df.writeStream.trigger(availableNow=True).start(
        format="noop", checkpointLocation=str(tmp_path)
    )
    query.awaitTermination()
    [state_operator] = query.lastProgress.stateOperators
    n_messages = len({row["message_id"] for row in ROWS["claim_feed"]})
    assert state_operator.numRowsTotal == n_messages
    assert (
        state_operator.customMetrics["numDroppedDuplicateRows"]
        < (len(ROWS["claim_feed"]) - n_messages) / 5
    )


def test_fitted_model_is_reused_after_restart_and_matches_batch_scoring(
    spark, odd_tables, tmp_path
):
    def run_scoring(rows: list[dict], fit_model):
        add_file(tmp_path, "claim_feed", rows)
        feed_df = stream_table(spark, str(tmp_path), "claim_feed", claims.FEED_SCHEMA)
        return FittedModelScoring(
            feed_df, fit_model, str(tmp_path / "output")
        ).catch_up()

    model = Forest().fit(*prepare(read_table(spark, odd_tables, "claims_train")))
    run_scoring(ROWS["claim_feed"][:70], lambda: model)
    scored_df = run_scoring(
        ROWS["claim_feed"][70:], lambda: pytest.fail("the model was fitted again")
    )
    assert_same_rows(
        scored_df,
        score_messages(model, read_table(spark, odd_tables, "claim_feed")).distinct(),
    )


def test_outcome_flags_incomplete_messages_and_unseen_categories(spark, odd_tables):
    train_pdf = load_complete_claims(odd_tables, "claims_train")
    feed_pdf = load_complete_claims(odd_tables, "claim_feed")
    cat_columns = claims.get_categorical_columns(FEATURES)
    all_seen = (
        feed_pdf[cat_columns]
        .isin({column: set(train_pdf[column]) for column in cat_columns})
        .all(axis=1)
    )
    expected = {
        row["message_id"]: "incomplete" for row in load_rows(odd_tables, "claim_feed")
    }
    expected.update(
        zip(
            feed_pdf.message_id,
            all_seen.map({True: "ok", False: "unseen_code"}),
            strict=True,
        )
    )
    assert set(expected.values()) == {"incomplete", "unseen_code", "ok"}

    scored_pdf = jobs.stream_score_fitted_forest(spark, odd_tables).toPandas()
    assert sorted(
        zip(scored_pdf.message_id, scored_pdf.outcome, strict=True)
    ) == sorted(expected.items())
    assert scored_pdf.prediction.between(
        train_pdf.loss.min(), train_pdf.loss.max()
    ).equals(scored_pdf.outcome != "incomplete")
