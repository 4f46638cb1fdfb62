"""Tests for shared storage, table overwrites, and append and upsert sinks."""

from dataclasses import replace
from contextlib import ExitStack
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, raise_error, when

from starwharf import storage
from starwharf.errors import IncompleteTableError, RowCountError, SharedFolderError
from starwharf.session import default_settings, run_in_parallel
from starwharf.sources import sinks
from starwharf.sources.sinks import AppendTable, UpsertTable
from starwharf.sources.warehouse import require_row_count
from tests.support import get_parquet_mtimes, create_dataframe, rows


def pairs(*records):
    return create_dataframe("key string, n int", records)


def cluster_session(checkpoint_dir):
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = cluster_session("hdfs:///shared")
    assert storage.make_unique_path(session, "work").startswith("hdfs:///shared/")
    session.conf.get.assert_called_with("spark.checkpoint.dir", None)


def test_cluster_never_falls_back_to_local_dir():
    with pytest.raises(SharedFolderError, match="spark.checkpoint.dir"):
        storage.shared_folder(cluster_session(None))


def test_only_temp_dir_is_removed_at_exit(monkeypatch, tmp_path):
    with ExitStack() as exit_stack:
        monkeypatch.setattr(storage.atexit, "register", exit_stack.callback)
        sessions = [cluster_session(None), cluster_session(str(tmp_path))]
        for session in sessions:
            session.sparkContext.master = "local[2]"
        temp_dir, configured_dir = (
            Path(storage.shared_folder(session)) for session in sessions
        )
        assert temp_dir.exists()
    assert configured_dir.exists() and not temp_dir.exists()


def test_staging_dir_is_removed_after_use():
    with storage.staged(pairs(("a", 1)), "test") as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file:")).parent
        assert staging_dir.exists()
        assert rows(staged_df) == [("a", 1)]
    assert not staging_dir.exists()


def test_default_settings_respect_session_config_and_are_reverted(spark):
    defaults = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.minPartitionNum": "3",
    }
    with default_settings(spark, defaults):
        assert [spark.conf.get(name, None) for name in defaults] == ["8", "3"]
    assert [spark.conf.get(name, None) for name in defaults] == ["8", None]


def test_run_in_parallel_preserves_result_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, spark.range(3).count, lambda: "x") == [3, "x"]
    with pytest.raises(RowCountError):
        run_in_parallel(spark, lambda: None, lambda: require_row_count("t", 1, 2))


def test_read_raises_after_failed_write(spark, warehouse):
    warehouse.replace("gold/t", spark.range(3))
    with pytest.raises(Exception, match="executor lost"):
        failing_expr = when(col("id") > 1, raise_error("executor lost")).otherwise(1)
        warehouse.replace("gold/t", spark.range(3).withColumn("id", failing_expr))
    with pytest.raises(IncompleteTableError):
        warehouse.read("gold/t")


def test_replace_removes_stale_partitions(warehouse, settings):
    settings("spark.sql.sources.partitionOverwriteMode", "dynamic")
    warehouse.replace("t", pairs(("a", 1)), ["n"])
    assert rows(warehouse.replace("t", pairs(("b", 2)), ["n"])) == [("b", 2)]


def test_table_is_built_once_per_run(spark, warehouse):
    def build_and_count(run_id, num_rows):
        return (
            replace(warehouse, run_id=run_id)
            .build("t", lambda: spark.range(num_rows))
            .count()
        )

    attempts = [("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 5)]
    assert [build_and_count(*attempt) for attempt in attempts] == [1, 1, 3, 4, 5]


def test_append_is_idempotent_per_batch_id(warehouse):
    sink = AppendTable(warehouse, "log")
    assert not sink.exists()
    for batch_id, n in [(0, 1), (1, 2), (1, 3), (0, 4)]:
        sink.append(pairs(("a", n)), batch_id)
    assert rows(sink.read()) == [("a", 1, 0), ("a", 2, 1)]


def test_uncommitted_batch_is_invisible_and_rewritten_on_retry(warehouse):
    sink = AppendTable(warehouse, "log")
    sink.append(pairs(("a", 1)), 0)
    sink.append(pairs(("half", 2)), 1)
    # Simulate a writer crash while committing the second batch.
    storage.write_json(warehouse.spark, f"{sink.path}/_progress-0.json", {})
    assert rows(sink.read(), "key") == [("a",)]
    sink.append(pairs(("b", 2)), 1)
    assert rows(sink.read(), "key") == [("a",), ("b",)]


def test_read_json_returns_none_for_truncated_file(spark, tmp_path):
    (tmp_path / "note.json").write_text('{"sequence": ')
    assert storage.read_json(spark, str(tmp_path / "note.json")) is None


def test_upsert_updates_inserts_and_deletes_without_rewriting_files(warehouse):
    sink = UpsertTable(warehouse, "current", ["key"])
    sink.upsert(pairs(("a", 1), ("b", 1), ("c", 1), (None, 1)), 0)
    initial_mtimes = get_parquet_mtimes(sink.path)
    sink.upsert(pairs(("b", 2), ("c", -1), ("d", 2), (None, 2)), 1, keep=col("n") > 0)
    assert rows(sink.read()) == [("a", 1), ("b", 2), ("d", 2), (None, 2)]
    assert rows(sink.read_part(lambda df: df.where("key IN ('b', 'c')"))) == [("b", 2)]
    sink.upsert(pairs(("c", 3), ("d", 3)), 2)
    assert rows(sink.read()) == [("a", 1), ("b", 2), ("c", 3), ("d", 3), (None, 2)]
    assert initial_mtimes.items() <= get_parquet_mtimes(sink.path).items()


def test_upsert_ignores_older_versions_even_after_compaction(spark, warehouse):
    sink = UpsertTable(warehouse, "current", ["key"], version=["n"])
    sink.upsert(pairs(("a", None), ("b", 5)), 0)
    sink.upsert(pairs(("a", 7), ("b", 4)), 1)
    assert rows(spark.read.parquet(sink.compact()), "key", "n") == [("a", 7), ("b", 5)]
    sink.upsert(pairs(("a", 6), ("b", 6)), 2)
    assert rows(sink.read()) == [("a", 7), ("b", 6)]


@pytest.mark.parametrize(
    ("share", "most"), [(0.25, 99), (99, 2)], ids=["by weight", "by number"]
)
def test_pending_batches_are_compacted_automatically(
    warehouse, monkeypatch, share, most
):
    monkeypatch.setattr(sinks, "COMPACT_AFTER_BATCHES", 2)
    monkeypatch.setattr(sinks, "COMPACT_AFTER_SHARE", share)
    monkeypatch.setattr(sinks, "MOST_PENDING_BATCHES", most)
    sink = UpsertTable(warehouse, "current", ["key"])
    for batch_id, key in enumerate("abacbd"):
        sink.upsert(pairs((key, batch_id)), batch_id)
    assert rows(sink.read()) == [("a", 2), ("b", 4), ("c", 3), ("d", 5)]
    assert all("snapshot" in path for path in sink.read().inputFiles())
