"""Tests for atomic table commits, atomic file writes and the shared scratch directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from footfall.schemas import DEVICES, Table
from footfall.sources.files import write_text_atomically
from footfall.sources.scratch import materialize, scratch_space, get_checkpoint_dir
from footfall.sources.tables import literal_rows
from tests.support import (
    TaskFailure,
    inject_task_failure,
    get_input_files,
    populate_table,
    make_df,
    collect_sorted,
    save,
)

OTHER_TABLE = Table("other", DEVICES.columns)
DAILY_TABLE = Table("daily", {"day": "date", "n": "bigint"}, partition_by=("day",))


def test_update_is_visible_only_after_commit(spark, store):
    update = store.update()
    update.append(DEVICES, make_df(spark, DEVICES, [(1, "a")]))
    update.append(OTHER_TABLE, make_df(spark, DEVICES, [(2, "b")]))
    assert collect_sorted(update.read(DEVICES)) == [(1, "a")]
    assert (
        collect_sorted(store.read(DEVICES))
        == collect_sorted(store.read(OTHER_TABLE))
        == []
    )
    update.commit()
    assert collect_sorted(store.read(DEVICES).union(store.read(OTHER_TABLE))) == [
        (1, "a"),
        (2, "b"),
    ]


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    with store.update() as update:
        update.append(DEVICES, make_df(spark, DEVICES, [(1, "a")]))
    with pytest.raises(TaskFailure), store.update() as update:
        update.append(OTHER_TABLE, make_df(spark, DEVICES, [(2, "b")]))
        update.replace(
            DEVICES,
            inject_task_failure(
                make_df(spark, DEVICES, [(3, "c"), (4, "d")]), "id = 4"
            ),
        )
    assert collect_sorted(store.read(DEVICES).union(store.read(OTHER_TABLE))) == [
        (1, "a")
    ]
    assert len(store.unused_folders(OTHER_TABLE)) == 1


def test_second_concurrent_commit_is_rejected(spark, store):
    first_update = store.update()
    second_update = store.update()
    first_update.append(DEVICES, make_df(spark, DEVICES, [(1, "a")]))
    second_update.append(DEVICES, make_df(spark, DEVICES, [(1, "b")]))
    first_update.commit()
    with pytest.raises(FileExistsError):
        second_update.commit()
    assert collect_sorted(store.read(DEVICES)) == [(1, "a")]


def test_partition_overwrite_leaves_other_partitions_unchanged(spark, store):
    monday = date(2025, 9, 15)
    tuesday = date(2025, 9, 16)
    with store.update() as update:
        original_df = update.append(
            DAILY_TABLE,
            literal_rows(spark, DAILY_TABLE, [(monday, 1), (tuesday, 2), (None, 3)]),
        )
    with store.update() as update:
        update.replace(
            DAILY_TABLE,
            literal_rows(spark, DAILY_TABLE, [(tuesday, 4)]),
            [tuesday, None],
        )
    assert collect_sorted(store.read(DAILY_TABLE)) == [(monday, 1), (tuesday, 4)]
    assert get_input_files(update.read(DAILY_TABLE, [monday])) < get_input_files(
        original_df
    )
    assert original_df.count() == 3 and store.unused_folders(DAILY_TABLE) == []


def test_reads_all_commits_and_compacts_small_appends(store):
    rows = [(n, "a") for n in range(9)]
    for row in rows:
        populate_table(store, DEVICES, [row])
    assert len(get_input_files(store.read(DEVICES))) == 9
    store.compact(DEVICES)
    assert collect_sorted(store.read(DEVICES)) == rows
    assert (
        len(get_input_files(store.read(DEVICES))),
        len(store.unused_folders(DEVICES)),
    ) == (1, 9)


def test_updating_seeded_table_does_not_modify_source(spark, store, tmp_path):
    data_dir = save(tmp_path / "data", DEVICES, [(1, "a")])
    source_bytes = Path(data_dir, "device_lookup.parquet").read_bytes()
    with store.start_from(data_dir, DEVICES).update() as update:
        update.replace(
            DEVICES, update.read(DEVICES).selectExpr("id", "upper(name) AS name")
        )
    assert collect_sorted(store.start_from(data_dir, DEVICES).read(DEVICES)) == [
        (1, "A")
    ]
    assert Path(data_dir, "device_lookup.parquet").read_bytes() == source_bytes


def test_missing_source_is_not_registered(store, tmp_path):
    with pytest.raises(FileNotFoundError):
        store.start_from(str(tmp_path / "mistyped"), DEVICES)
    assert not store.snapshot().has(DEVICES)


def test_atomic_write_can_overwrite_file_but_not_directory(spark, tmp_path):
    report_path = tmp_path / "new" / "report.txt"
    write_text_atomically(spark, str(report_path), "один\n")
    write_text_atomically(spark, str(report_path), "два\n", replace=True)
    for path, replace in ((report_path, False), (report_path.parent, True)):
        with pytest.raises(FileExistsError):
            write_text_atomically(spark, str(path), "три\n", replace=replace)
    assert report_path.read_text(encoding="utf-8") == "два\n"
    assert sorted(tmp_path.rglob("*")) == [report_path.parent, report_path]


def test_scratch_space_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    [unscoped_file] = get_input_files(materialize(spark.range(0, 3, 1, 1)))
    with scratch_space(spark):
        [scoped_file] = get_input_files(materialize(spark.range(0, 3, 1, 1)))
        assert scoped_file.exists()
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in (unscoped_file, scoped_file)
    )
    assert unscoped_file.exists() and not scoped_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
