"""Tests for materializing intermediate results in the cluster's shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from logmill.storage.scratch import (
    SMALL_RESULT_MAX_ROWS,
    materialize,
    materialize_small,
    release,
    get_checkpoint_dir,
)


def make_fake_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_requires_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session({}))


def test_materialized_rows_are_read_from_checkpoint_dir_without_recomputation(spark):
    df = materialize(spark.range(3).select(F.current_timestamp().alias("computed_at")))
    assert df.collect() == df.collect()
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in df.inputFiles()
    )


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    first_df = materialize(input_df, replacing=input_df)
    second_df = materialize(first_df, replacing=first_df)
    release(input_df, first_df, second_df.select("id"))
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in first_df.inputFiles()
    )
    assert input_df.count() == second_df.count() == 3


def test_materialize_small_skips_write_within_limit_and_keeps_all_rows_above_it(spark):
    small_df, large_df = (
        materialize_small(spark.range(count))
        for count in (SMALL_RESULT_MAX_ROWS, SMALL_RESULT_MAX_ROWS + 2)
    )
    assert (small_df.count(), small_df.inputFiles()) == (SMALL_RESULT_MAX_ROWS, [])
    assert large_df.count() == SMALL_RESULT_MAX_ROWS + 2
