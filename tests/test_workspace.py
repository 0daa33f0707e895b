"""Tests for shared scratch storage and cleanup of each job's temporary resources."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from listing_lake import workspace
from listing_lake.queries import all_queries
from listing_lake.session import fitting_defaults, run_concurrently


@pytest.fixture
def shared(spark, tmp_path, monkeypatch) -> Path:
    """Return an empty root directory for all scratch and temporary directories."""
    workspace.shared_root(spark)
    monkeypatch.setattr(workspace, "shared_root", lambda _: str(tmp_path))
    return tmp_path


def session_stub(master, checkpoint_dir):
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_folder_uses_configured_checkpoint_dir():
    cluster_session = session_stub("yarn", "hdfs:///shared/")
    assert workspace.scratch_folder(cluster_session, "feed").startswith(
        "hdfs:///shared/feed-"
    )
    assert cluster_session.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert "listing-lake-" in workspace.shared_root(session_stub("local[2]", None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(session_stub("yarn", None))


def test_temporary_folder_deletes_only_its_own_directory_on_failure(spark, shared):
    (shared / "work-of-others").mkdir()
    with pytest.raises(ZeroDivisionError), workspace.temporary_folder(
        spark, "work"
    ) as temp_dir:
        spark.range(3).write.parquet(f"{temp_dir}/rows")
        assert len(list(shared.iterdir())) == 2
        raise ZeroDivisionError
    assert [path.name for path in shared.iterdir()] == ["work-of-others"]


@pytest.mark.parametrize("name", ["load_feed", "stream_feed_load"])
def test_query_cleans_up_everything_except_result_table(spark, data_dirs, shared, name):
    result_df = all_queries()[name](spark, data_dirs["small"])
    assert [path.name.split("-")[0] for path in shared.iterdir()] == ["listings"]
    assert not result_df.isEmpty()


def test_cached_dataframe_is_unpersisted_on_exit(spark):
    with workspace.cached(spark.range(3)) as df:
        assert df.storageLevel.useDisk
    assert not df.storageLevel.useDisk


def test_session_defaults_preserve_user_config_and_reset_on_exit(spark, configure):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    configure({configured_key: 3})
    with fitting_defaults(spark):
        assert spark.conf.get(configured_key) == "3" and spark.conf.get(unset_key, None)
    assert (
        spark.conf.get(configured_key) == "3"
        and spark.conf.get(unset_key, None) is None
    )


def test_concurrent_steps_inherit_local_properties_and_finish_before_error_is_raised(
    spark,
):
    spark_context, results = spark.sparkContext, []
    spark_context.setLocalProperty("team", "listings")
    assert run_concurrently(
        spark, lambda: spark_context.getLocalProperty("team"), int
    ) == ["listings", 0]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
