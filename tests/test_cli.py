"""Tests for the command-line interface."""

import pandas as pd
import pytest

from tabfit import cli
from tabfit.severity.scoring import UnseenCodesError
from tabfit.sources.committed import CommittedTable
from tabfit.sources.csv_files import MANY_FILES_SETTING, write_predictions
from tests.made_up import make_narrow_claims
from tests.support import read_prediction_file, settings


@pytest.fixture
def tabfit(spark, tmp_path, monkeypatch):
    """Return a CLI runner on the test session. ``@`` expands to a directory with ``train.csv`` and ``test.csv``."""
    make_narrow_claims(300).to_csv(tmp_path / "train.csv", index=False)
    make_narrow_claims(50, first_id=1_000).drop(columns="loss").to_csv(
        tmp_path / "test.csv", index=False
    )
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda line: cli.main(
        [arg.replace("@", str(tmp_path)) for arg in line.split()]
    )


@pytest.mark.parametrize(
    "command",
    [
        "forest --max-depth 2 --max-bins 8 --num-trees 2,3",
        "boosted --max-depth 1 --max-iter 2,3",
        "linear --penalties 0.1,0.5",
    ],
)
def test_saved_model_reproduces_predictions(tabfit, tmp_path, command):
    paths = "--train @/train.csv --test @/test.csv --output @/first --save-model @/model --save-report @/report.txt"
    tabfit(f"{command} --num-folds 2 {paths}")
    tabfit("score --model @/model --test @/test.csv --output @/second")
    first, second = (
        read_prediction_file(tmp_path / name).set_index("id").loss.to_dict()
        for name in ("first", "second")
    )
    assert len(first) == 50
    assert first == second
    assert command.split()[-1] in (tmp_path / "report.txt").read_text()


def test_scoring_logs_unseen_codes_or_raises_in_strict_mode(tabfit, tmp_path, caplog):
    tabfit("linear --train @/train.csv --test @/test.csv --save-model @/model")
    make_narrow_claims(9).assign(cat2=["new", "newer", *"A" * 7]).to_csv(
        tmp_path / "later.csv", index=False
    )
    with pytest.raises(UnseenCodesError, match="2 in cat2"):
        tabfit("score --model @/model --test @/later.csv --output @/out --strict")
    tabfit("score --model @/model --test @/later.csv --output @/out")
    assert "2 in cat2" in caplog.text
    assert len(read_prediction_file(tmp_path / "out")) == 9


def test_linear_regression_scores_sampled_test_set(tabfit, tmp_path):
    tabfit(
        "linear --train @/train.csv --test @/test.csv --output @/out --penalties 0.1,1 --test-sample 0.5"
    )
    assert 10 < len(read_prediction_file(tmp_path / "out")) < 40


def test_ingest_quarantines_file_with_wrong_header(tabfit, spark, tmp_path):
    (tmp_path / "landing/train").mkdir(parents=True)
    make_narrow_claims(4).to_csv(tmp_path / "landing/train/narrow.csv", index=False)
    tabfit("ingest --landing @/landing --output @/tables")
    quarantine_df = CommittedTable(spark, str(tmp_path / "tables/quarantine")).read()
    assert quarantine_df.groupBy("file_name", "reason").count().collect() == [
        ("train/narrow.csv", "wrong_header", 5)
    ]


def test_builtin_job_writes_result(tabfit, odd_tables, tmp_path):
    tabfit(
        f"run submission_export --data-dir {odd_tables} --output @/export --result @/result"
    )
    assert (
        len(pd.read_parquet(tmp_path / "result"))
        == len(read_prediction_file(tmp_path / "export/predictions"))
        == 80
    )


@pytest.mark.parametrize(("flag", "n_files"), [("", 1), ("--many-files", 4)])
def test_many_files_flag_controls_prediction_file_count(
    tabfit, spark, tmp_path, monkeypatch, flag, n_files
):
    def export(spark, data_dir, output):
        return write_predictions(
            spark.range(0, 40, numPartitions=4).selectExpr(
                "id", "id / 2 AS prediction"
            ),
            output,
        )

    monkeypatch.setattr(cli, "ready_made_jobs", lambda: {"export": export})
    with settings(spark, {MANY_FILES_SETTING: "false"}):
        tabfit(f"run export --data-dir @ --output @/out --result @/result {flag}")
    assert len(list((tmp_path / "out").glob("*.csv"))) == n_files
    assert len(pd.read_parquet(tmp_path / "result")) == 40


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("forest --train a", "required: --test"),
        ("forest --train a --test b --num-trees 3,many", "--num-trees: invalid"),
        ("forest --train a --test b --max-depth 40", "max_depth must be"),
        (
            "boosted --train a --test b --train-sample 2",
            "train_sample must lie between",
        ),
        ("boosted --train a --test b --num-folds 1", "num_folds must be"),
        (
            "forest --train a --test b --s3-access-key alone",
            "both the access key and the secret key",
        ),
        ("run no_such_job --data-dir a", "invalid choice"),
        ("run column_profile --data-dir a --output b", "takes no --output"),
        ("run model_save_and_score --data-dir a", "needs an --output"),
    ],
)
def test_invalid_options_exit_with_error_message(tabfit, capsys, line, complaint):
    with pytest.raises(SystemExit, match="2"):
        tabfit(line)
    assert complaint in capsys.readouterr().err
