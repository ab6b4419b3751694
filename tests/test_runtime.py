from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from gradatlas.runtime.scratch import (
    materialize,
    materialize_result,
    release,
    materialize_if_large,
    scratch_scope,
    get_scratch_dir,
)
from gradatlas.runtime.session import run_concurrently


def local(uri: str) -> Path:
    return Path(urlparse(uri).path)


def make_mock_session(master: str, conf: dict):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir_for_scratch():
    assert (
        get_scratch_dir(
            make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///a/"})
        )
        == "hdfs:///a"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(make_mock_session(master, {}))


def test_scratch_scope_cleans_up_only_its_own_tables_across_threads(spark):
    def write_scratch_file():
        return local(materialize(spark.range(3)).inputFiles()[0])

    unscoped_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, [write_scratch_file]),
        ]
        assert all(path.exists() for path in scoped_files)
    assert not any(path.exists() for path in scoped_files)
    assert unscoped_file.exists() and unscoped_file.is_relative_to(
        local(get_scratch_dir(spark))
    )


def test_small_dataframe_is_not_materialized(spark):
    assert not materialize_if_large(spark.range(3)).inputFiles()


def test_large_dataframe_is_materialized(spark, as_if_large):
    assert materialize_if_large(spark.range(3)).inputFiles()


def test_materialize_result_deletes_intermediates_and_keeps_result_until_released(
    spark,
):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0]

    result_df = materialize_result(spark, compute)
    intermediate_file, result_file = (
        local(df.inputFiles()[0]) for df in (intermediate_dfs[0], result_df)
    )
    assert result_df.count() == 3 and not intermediate_file.exists()
    release(result_df)
    assert not result_file.exists()
