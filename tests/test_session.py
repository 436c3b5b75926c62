"""Tests for Spark session configuration and concurrent actions."""

from types import SimpleNamespace

import pytest

from tabfit.concurrency import run_concurrently
from tabfit.session import S3A_FILE_SYSTEM, object_store_settings, set_if_missing
from tabfit.sources.scratch import get_scratch_root
from tests.support import settings


def test_object_store_credentials_are_optional():
    assert object_store_settings() == {}
    # These are dummy credentials.
    conf = object_store_settings("made-up-access", "made-up-secret")
    assert conf["spark.hadoop.fs.s3.impl"] == S3A_FILE_SYSTEM
    assert conf["spark.hadoop.fs.s3a.access.key"] == "made-up-access"
    assert conf["spark.hadoop.fs.s3a.secret.key"] == "made-up-secret"


def test_set_if_missing_preserves_existing_settings(spark):
    with settings(spark, {"spark.tabfit.test.chosen": "mine"}):
        set_if_missing(
            spark,
            {
                "spark.tabfit.test.chosen": "default",
                "spark.tabfit.test.open": "default",
            },
        )
        assert [
            spark.conf.get(f"spark.tabfit.test.{name}") for name in ("chosen", "open")
        ] == ["mine", "default"]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_actions_preserve_result_order_and_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("tabfit.test", "inherited")
    assert run_concurrently(
        spark, [lambda: 1, lambda: context.getLocalProperty("tabfit.test")]
    ) == [1, "inherited"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
