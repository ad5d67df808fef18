"""Tests for intermediate tables, session settings and concurrent jobs."""

import sys
import zipfile
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlake import workspace
from marketlake.concurrency import run_each
from marketlake.operators.components import find_connected_components
from marketlake.session import settings, get_shuffle_settings
from marketlake.shipping import ship_library


def make_fake_cluster_session(**values):
    """Return a stub SparkSession with a YARN master and the given configuration."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=values, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session(
        **{"spark.checkpoint.dir": "hdfs://cluster/shared/"}
    )
    assert workspace.make_unique_path(session, "lake").startswith(
        "hdfs://cluster/shared/marketlake-"
    )


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_fake_cluster_session())


def test_snapshot_materializes_rows_and_discards_only_its_own_dir(spark):
    snapshot = workspace.Snapshot(
        spark.range(50).select(F.uuid().alias("x")), least=F.min("x")
    )
    assert snapshot.rows.agg(F.min("x")).head()[0] == snapshot.metrics["least"]

    snapshot.discard()
    snapshot_dir = Path(snapshot.path.removeprefix("file:"))
    assert not snapshot_dir.exists() and snapshot_dir.parent.exists()


def test_iterative_result_survives_loss_of_shuffle_output_and_cache(spark):
    edges_df = spark.range(12).selectExpr(
        "id DIV 2 AS member", "(id + 1) DIV 2 AS club"
    )
    components_df = find_connected_components(edges_df, "member", "club")
    components_df.collect()

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)

    assert sorted(components_df.collect()) == [(member, 0) for member in range(6)]


def test_library_is_shipped_to_executors_once(spark):
    for _ in range(2):
        ship_library(spark)

    def list_archived_modules(batches):
        for archive in (entry for entry in sys.path if "marketlake-code-" in entry):
            yield pa.record_batch({"name": zipfile.ZipFile(archive).namelist()})

    modules_df = spark.range(1, numPartitions=1).mapInArrow(
        list_archived_modules, "name STRING"
    )
    assert modules_df.filter("name = 'marketlake/workspace.py'").count() == 1


def test_settings_are_restored_after_a_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": 3, "marketlake.example": "on"}
    with pytest.raises(InterruptedError), settings(spark, overrides):
        raise InterruptedError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark):
    assert get_shuffle_settings(spark, 2**20) == {}
    scaled_settings = get_shuffle_settings(spark, 2**40)
    assert list(scaled_settings.values()) == [8_192]
    with settings(spark, dict.fromkeys(scaled_settings, 100)):
        assert get_shuffle_settings(spark, 2**40) == {}


def test_failed_job_does_not_cancel_other_jobs(spark):
    results = []

    def append_reciprocal(number):
        results.append(1 / number)

    with pytest.raises(ZeroDivisionError):
        run_each(spark, append_reciprocal, range(20))
    assert len(results) == 19
