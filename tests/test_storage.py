from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from packetloom.storage import scratch
from packetloom.storage.tables import AppendTable, SnapshotTable
from tests.comparison import assert_same_rows
from tests.tables import frame

SCHEMA = "value BIGINT, day DATE"
FIRST, SECOND, THIRD = (date(2017, 3, day) for day in (1, 2, 3))


def inject_task_failure(df):
    return df.withColumn(
        "value", raise_error(lit("executor lost")).cast("long")
    ).repartition(2)


def test_append_is_idempotent_for_replayed_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA, "day")
    assert table.read().isEmpty()
    table.append(frame(spark, SCHEMA, [(1, FIRST)]), 0)
    table.append(frame(spark, SCHEMA, [(1, FIRST), (2, SECOND)]), 0)
    table.append(frame(spark, SCHEMA, [(3, SECOND)]))
    assert_same_rows(table.read(), [(1, FIRST), (2, SECOND), (3, SECOND)])
    assert_same_rows(table.read([SECOND, THIRD], before_batch=1), [(2, SECOND)])


def test_bucketed_append_is_complete_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA, "day", lots=4)
    rows = [
        (value, date(2017, 3, day)) for day in range(1, 8) for value in range(day)
    ] * 2
    table.append(frame(spark, SCHEMA, []), 0)
    for _ in range(2):
        table.append(frame(spark, SCHEMA, rows), 1)
    assert_same_rows(table.read(), rows)


def test_snapshots_rewrite_only_changed_partitions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA, "day")
    table.replace(frame(spark, SCHEMA, [(1, FIRST), (2, SECOND), (3, THIRD)]), load="a")
    original_df = table.read()
    original_location = table.locations()[str(FIRST)]
    for value in (4, 5):
        table.replace(frame(spark, SCHEMA, [(value, SECOND)]), emptied=[THIRD])
    reopened = SnapshotTable(spark, str(tmp_path), SCHEMA, "day")
    assert_same_rows(reopened.read(), [(1, FIRST), (5, SECOND)])
    assert reopened.locations()[str(FIRST)] == original_location and reopened.notes == {
        "load": "a"
    }
    assert original_df.count() == 3
    assert reopened.superseded() == [f"file:{tmp_path}/snapshot=2"]


def test_failed_replace_leaves_data_and_metadata_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA, "day")
    df = frame(spark, SCHEMA, [(1, FIRST)])
    table.replace(df, load="a")
    with pytest.raises(PySparkException, match="executor lost"):
        table.replace(inject_task_failure(df), load="b")
    assert_same_rows(table.read(), df)
    assert table.notes == {"load": "a"}


def test_scratch_space_uses_configured_shared_folder(spark):
    stored = scratch.store(spark.range(5))
    assert stored.rows.count() == 5
    assert str(stored.folder).startswith(
        f"file:{spark.conf.get(scratch.SHARED_FOLDER_SETTING)}/"
    )
    stored.release()
    assert not stored.folder.exists() and scratch.shared_root(spark).exists()


def test_scratch_scope_releases_data_unless_retained_for_parent_scope(spark):
    with scratch.scratch_scope():
        with scratch.scratch_scope() as inner_scope:
            temporary = scratch.store(spark.range(1))
            retained = inner_scope.keep(scratch.store(spark.range(2)))
        assert not temporary.folder.exists() and retained.rows.count() == 2
    assert not retained.folder.exists()


def test_cleanup_discards_only_snapshots_from_current_run(spark, tmp_path):
    df = frame(spark, SCHEMA, [(1, FIRST)])
    SnapshotTable(spark, str(tmp_path), SCHEMA).replace(df)
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    for _ in range(3):
        table.replace(df)
    table.discard_own_superseded(spared=1)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "snapshot=1",
        "snapshot=3",
        "snapshot=4",
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.shared_root(SimpleNamespace(conf={}, sparkContext=context))
