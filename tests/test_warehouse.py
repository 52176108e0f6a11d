"""Tests that commits are atomic and that compaction does not change upsert results."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyrail.sources import warehouse as storage
from tallyrail.sources.files import Folder
from tallyrail.sources.layout import SumByKey, Clustering, KeepLatest, Table
from tallyrail.sources.scratch import IterationState, materialize, get_shared_folder
from tallyrail.sources.warehouse import ConcurrentWriteError, Warehouse
from tests.support import LONG_MAX, as_dict

SCHEMA = "k string, v bigint"
PLAIN_TABLE = Table("plain", SCHEMA)
SUM_TABLE = Table("sums", SCHEMA, SumByKey(["k"]))
LATEST_TABLE = Table("latest", SCHEMA, KeepLatest(["k"]))
PARTITIONED_TABLE = Table("by_key", SCHEMA, partition_by="k")
CLUSTERED_TABLE = Table(
    "clustered", SCHEMA, SumByKey(["k"]), clustering=Clustering.by_hash("k")
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "with space"))


@pytest.fixture
def rows(spark):
    def make_df(**values):
        values_sql = ", ".join(f"('{key}', {value}L)" for key, value in values.items())
        return spark.sql(f"select * from values {values_sql} as t (k, v)").coalesce(1)

    return make_df


def read_raw_files(warehouse, path):
    """Read a folder's Parquet files into a dict, bypassing the commit log."""
    return as_dict(
        warehouse.spark.read.parquet(warehouse.folder.resolve(path)), "k", "v"
    )


def test_unwritten_table_is_empty(warehouse):
    assert warehouse.read(SUM_TABLE).dtypes == [("k", "string"), ("v", "bigint")]
    assert warehouse.read(SUM_TABLE).isEmpty()


def test_failed_commit_is_rolled_back(warehouse, rows):
    with warehouse.commit() as commit:
        commit.replace(PLAIN_TABLE, rows(a=1))
    with pytest.raises(RuntimeError), warehouse.commit() as commit:
        commit.replace(PLAIN_TABLE, rows(a=2))
        commit.append(PARTITIONED_TABLE, rows(a=2))
        commit.notes["seen"] = True
        raise RuntimeError
    with warehouse.commit() as commit:
        commit.append(PARTITIONED_TABLE, rows(a=3))
    assert as_dict(warehouse.read(PLAIN_TABLE)) == {"a": 1}
    assert as_dict(warehouse.read(PARTITIONED_TABLE)) == {"a": 3}
    assert warehouse.notes() == {}
    assert (
        read_raw_files(warehouse, "plain"),
        read_raw_files(warehouse, "by_key"),
    ) == ({"a": 1}, {"a": 3})


def test_replaced_rows_are_moved_to_retired_folder(warehouse, rows):
    for values in ({"a": 1}, {"b": 2}):
        with warehouse.commit() as commit:
            commit.replace(PLAIN_TABLE, rows(**values))
            assert as_dict(commit.read(PLAIN_TABLE)) == values
    assert (
        as_dict(warehouse.read(PLAIN_TABLE))
        == read_raw_files(warehouse, "plain")
        == {"b": 2}
    )
    assert read_raw_files(warehouse, "_retired/plain") == {"a": 1}


@pytest.mark.parametrize("moves_done", range(4))
def test_interrupted_commit_is_completed_on_next_access(
    spark, folder, rows, moves_done
):
    with Warehouse(spark, folder).commit() as commit:
        commit.replace(PARTITIONED_TABLE, rows(a=1, b=1))
    move_fns = iter(
        [Folder.move] * moves_done + [Mock(side_effect=OSError("power cut"))]
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        with Warehouse(spark, folder).commit() as commit:
            commit.replace(PARTITIONED_TABLE, rows(b=2, c=2))
            patch.setattr(Folder, "move", lambda *args: next(move_fns)(*args))
    warehouse = Warehouse(spark, folder)
    assert (
        as_dict(warehouse.read(PARTITIONED_TABLE))
        == read_raw_files(warehouse, "by_key")
        == {"b": 2, "c": 2}
    )


def test_commit_file_size_and_scan_path_count_stay_constant(spark, folder, rows):
    for n in range(20):
        with Warehouse(spark, folder).commit() as commit:
            commit.append(PARTITIONED_TABLE, rows(a=n, b=n))
    earlier_size, later_size = (
        Path(folder, "_commits", f"{n}.json").stat().st_size for n in (10, 20)
    )
    df = Warehouse(spark, folder).read(PARTITIONED_TABLE)
    assert (earlier_size, df.count()) == (later_size, 40)
    assert "(1 paths)" in df._jdf.queryExecution().executedPlan().toString()


def test_concurrent_write_rejects_second_committer(warehouse, rows):
    with pytest.raises(ConcurrentWriteError), warehouse.commit() as slow_commit:
        slow_commit.append(PLAIN_TABLE, rows(slow=1))
        with warehouse.commit() as quick_commit:
            quick_commit.append(PLAIN_TABLE, rows(quick=1))
    assert as_dict(warehouse.read(PLAIN_TABLE)) == {"quick": 1}


def test_replace_partitions_preserves_other_partitions(warehouse, rows):
    for values in ({"a": 1, "b": 1}, {"b": 2, "c": 2}):
        with warehouse.commit() as commit:
            commit.replace_partitions(PARTITIONED_TABLE, rows(**values))
    assert as_dict(warehouse.read(PARTITIONED_TABLE)) == {"a": 1, "b": 2, "c": 2}
    assert read_raw_files(warehouse, "by_key") == {"a": 1, "b": 2, "c": 2}


def test_compaction_preserves_rows_and_limits_folder_count(
    spark, folder, rows, monkeypatch
):
    monkeypatch.setattr(storage, "FOLD_SIZE", 3)
    for n in range(1, 14):
        with Warehouse(spark, folder).commit() as commit:
            for table in (SUM_TABLE, LATEST_TABLE, CLUSTERED_TABLE):
                commit.upsert(table, rows(always=-n, **({"early": n} if n < 3 else {})))
    warehouse = Warehouse(spark, folder)
    assert as_dict(warehouse.read(SUM_TABLE)) == {"always": -91, "early": 3}
    assert as_dict(warehouse.read(LATEST_TABLE)) == {"always": -13, "early": 2}
    assert (
        len({Path(file).parent for file in warehouse.read(SUM_TABLE).inputFiles()}) == 3
    )
    assert as_dict(warehouse.read(CLUSTERED_TABLE, rows(early=0))) == {"early": 3}


def test_overflow_fails_upsert_and_leaves_table_readable(warehouse, rows):
    for values in ({"a": LONG_MAX}, {"b": LONG_MAX}):
        with warehouse.commit() as commit:
            commit.upsert(SUM_TABLE, rows(**values))
    with pytest.raises(
        Exception, match="ARITHMETIC_OVERFLOW"
    ), warehouse.commit() as commit:
        commit.upsert(SUM_TABLE, rows(a=1))
    assert as_dict(warehouse.read(SUM_TABLE)) == {"a": LONG_MAX, "b": LONG_MAX}


def test_materialize_writes_to_shared_folder(spark, rows):
    (file,) = materialize(rows(a=1), "probe").inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = Mock(conf={})
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_iteration_state_retains_only_latest_version(spark, rows):
    state = IterationState(spark, "probe")
    first_df = state.save("table", rows(a=1))
    (old_file,) = first_df.inputFiles()
    second_df = state.save("table", first_df.selectExpr("k", "v + 1 as v"))
    assert as_dict(second_df) == {"a": 2}
    assert not Path(old_file.removeprefix("file://")).exists()
