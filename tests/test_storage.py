"""Test output directory publishing, keyed tables and scratch workspaces."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error

from lapsewatch.sources import keyed_table, sinks
from lapsewatch.sources.day_table import DayPartitionedTable
from lapsewatch.sources.keyed_table import KeyedTable
from lapsewatch.sources.location import Location
from lapsewatch.sources.scratch import new_workspace
from tests.support import (
    Crash,
    inject_failure_once,
    day,
    read_sorted_lines,
    frame,
    killed_before_moving_to,
    rows,
    snapshot_folder,
    write_lines,
)

SCHEMA = "key int, line string"


def test_replaced_directory_is_backed_up_for_rollback(spark, tmp_path):
    target = write_lines(tmp_path / "scores", ["old"])
    sinks.replace_text(frame(spark, SCHEMA, [(1, "new")]), target)
    assert read_sorted_lines(target) == ["new"]
    assert [
        read_sorted_lines(backup) for backup in (tmp_path / "_previous").iterdir()
    ] == [["old"]]


def test_failed_write_leaves_files_unchanged(spark, tmp_path):
    target = write_lines(tmp_path / "scores", ["old"])
    before = snapshot_folder(tmp_path)
    failing_df = spark.range(1).select(
        raise_error("task failed").cast("string").alias("line")
    )
    with pytest.raises(Exception, match="task failed"):
        sinks.replace_text(failing_df, target)
    assert snapshot_folder(tmp_path) == before


def test_failed_swap_restores_previous_directory(spark, tmp_path, monkeypatch):
    target = write_lines(tmp_path / "scores", ["old"])
    before = snapshot_folder(tmp_path)
    inject_failure_once(monkeypatch, Location, "move_to", on_call=2)
    with pytest.raises(Crash):
        sinks.replace_text(frame(spark, SCHEMA, [(1, "new")]), target)
    assert snapshot_folder(tmp_path) == before


@pytest.mark.parametrize(("step", "published"), [("scores", "old"), ("scores-", "new")])
def test_interrupted_replace_is_recovered_on_restart(spark, tmp_path, step, published):
    target = write_lines(tmp_path / "scores", ["old"])
    with killed_before_moving_to(step):
        sinks.replace_text(frame(spark, SCHEMA, [(1, "new")]), target)
    sinks.recover_target(Location(spark, target))
    assert read_sorted_lines(target) == [published]
    assert not list(tmp_path.glob("_previous/*.replacing"))


def test_recovery_restores_interrupted_partition_but_not_emptied_partition(spark, root):
    sinks.replace_partitions(
        frame(spark, SCHEMA, [(1, "a"), (2, "b")]), root, "key", "12"
    )
    with killed_before_moving_to("key=2"):
        sinks.replace_partitions(frame(spark, SCHEMA, [(2, "new")]), root, "key", "12")
    result_df = sinks.replace_partitions(
        frame(spark, SCHEMA, [(3, "c")]), root, "key", "3"
    )
    assert rows(result_df) == [(2, "b"), (3, "c")]


def test_append_batch_is_idempotent(spark, root):
    assert rows(sinks.read_batches(root, SCHEMA)) == []
    for batch_id in (0, 1, 1):
        sinks.append_batch(frame(spark, SCHEMA, [(batch_id, "x")]), root, batch_id)
    assert rows(sinks.read_batches(root, SCHEMA)) == [(0, "x"), (1, "x")]


def test_keyed_table_applies_changes_in_order_and_compacts_segments(spark, root):
    table = KeyedTable(root, SCHEMA, ["key"], max_segments=3)
    expected = {}
    for step in range(6):
        upsert_row = (step % 4, f"step {step}")
        delete_row = ((step + 2) % 4, None)
        table.upsert(
            frame(spark, SCHEMA, [upsert_row]),
            frame(spark, SCHEMA, [delete_row]),
            step=step,
        )
        expected.update([upsert_row])
        expected.pop(delete_row[0], None)
        assert rows(table.read()) == sorted(expected.items())
        assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) < 3
    assert KeyedTable(root, SCHEMA, ["key"]).progress == {"step": 5}


def test_small_upserts_are_compacted_without_rewriting_base_segment(spark, root):
    table = KeyedTable(root, SCHEMA, ["key"], max_segments=3)
    table.replace(
        spark.range(5000).selectExpr("int(id) AS key", "md5(string(id)) AS line")
    )
    base_files = set(table.read().inputFiles())
    for key in range(3):
        table.upsert(
            frame(spark, SCHEMA, [(key, "new")]),
            frame(spark, SCHEMA, [(key + 3, None)]),
        )
    assert base_files < set(table.read().inputFiles())
    assert rows(table.read().where("key < 6")) == [(0, "new"), (1, "new"), (2, "new")]


@pytest.mark.parametrize("max_keys", [0, 10])
def test_lookups_filter_keys_before_merging_segments(
    shuffling, tmp_path, monkeypatch, capsys, max_keys
):
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_KEYS", max_keys)
    table = KeyedTable(Location(shuffling, str(tmp_path)), SCHEMA, ["key"])
    table.upsert(
        frame(shuffling, SCHEMA, [(key, "due") for key in range(3)] + [(3, "other")])
    )
    table.upsert(
        frame(shuffling, SCHEMA, [(1, "done")]), frame(shuffling, SCHEMA, [(2, None)])
    )
    by_key_df = table.matching(
        frame(shuffling, SCHEMA, [(1, "x"), (1, "y"), (2, "x"), (9, "x")])
    )
    by_value_df = table.where(col("line") == "due")
    for result_df in (by_key_df, by_value_df):
        result_df.explain()
        above_window, _, below_window = capsys.readouterr().out.partition("Window [")
        assert "LeftSemi" not in above_window
        before_scan = below_window.partition("LeftSemi")[2].partition("FileScan")[0]
        assert before_scan and ("Exchange" in before_scan) == (max_keys == 0)
    assert (rows(by_key_df), rows(by_value_df)) == ([(1, "done")], [(0, "due")])


def test_day_partitioned_table_reads_selected_days_and_compacts_parts(
    spark, root, tmp_path
):
    def make_batch_df(*records):
        return frame(
            spark, "day date, n int", [(day(offset), n) for offset, n in records]
        )

    DayPartitionedTable(root, "day date, n int", "day").append(
        make_batch_df((0, 0), (1, 0), (-9000, 0), (-9001, 0))
    )
    previous_run_contents = set(snapshot_folder(tmp_path).values())
    table = DayPartitionedTable(root, "day date, n int", "day", max_parts=3)
    for n in range(1, 6):
        table.append(make_batch_df((1, n)))
    assert root.names("2*") == ["2000-01-01", "2017-01-01", "2017-01-02"]
    assert len((root / "2017-01-02").names("0*")) < 3
    assert rows(table.on_days_of(make_batch_df((1, None), (7, None))), "n") == [
        (n,) for n in range(6)
    ]

    table.drop_before(day(1))
    assert rows(table.read(), "day") == [(day(1),)] * 6
    assert previous_run_contents <= set(snapshot_folder(tmp_path).values())


def test_rows_and_progress_are_committed_atomically(spark, root, monkeypatch):
    table = KeyedTable(root, SCHEMA, ["key"])
    table.replace(frame(spark, SCHEMA, [(1, "old")]), load=1)
    inject_failure_once(monkeypatch, Location, "move_to")
    with pytest.raises(Crash):
        table.upsert(frame(spark, SCHEMA, [(1, "new")]), load=2)
    assert (rows(table.read()), table.progress) == ([(1, "old")], {"load": 1})


def test_keyed_table_preserves_files_from_previous_runs(spark, root, tmp_path):
    KeyedTable(root, SCHEMA, ["key"]).replace(
        frame(spark, SCHEMA, [(1, "earlier run")])
    )
    previous_run_files = snapshot_folder(tmp_path)
    table = KeyedTable(root, SCHEMA, ["key"])
    for _ in range(4):
        table.replace(frame(spark, SCHEMA, [(1, "this run")]))
    assert previous_run_files.items() <= snapshot_folder(tmp_path).items()
    assert len(root.names("rows-*")) == 3


def test_workspace_is_created_in_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    first = new_workspace(spark, "trial")
    second = new_workspace(spark, "trial")
    assert str(first.parent) == str(Location(spark, checkpoint_dir))
    assert first.exists() and not first.overlaps(second)


def test_workspace_on_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_workspace(SimpleNamespace(sparkContext=context, conf={}), "trial")
