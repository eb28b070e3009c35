"""Tests for atomic target writes and the shared workspace folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgerloom.schemas import LONG, layout
from ledgerloom.sources import target as targets
from ledgerloom.workspace import materialize, shared_folder
from tests.support import make_df, values

ID_SCHEMA = layout(id=LONG)


def test_missing_target_reads_as_empty_only_with_schema(target):
    assert (
        target.start_from(f"{target.path}-absent", ID_SCHEMA)
        .read(schema=ID_SCHEMA)
        .count()
        == 0
    )
    with pytest.raises(FileNotFoundError):
        target.read()


def test_changes_are_not_visible_before_commit(spark, target):
    change = target.begin()
    change.append(spark.range(3))
    change.append(spark.range(1), "rejects")
    change.marks["step"] = 1
    assert (
        change.read().count(),
        target.read(schema=ID_SCHEMA).count(),
        target.marks,
    ) == (3, 0, {})
    change.commit()
    assert (target.read().count(), target.read("rejects").count(), target.marks) == (
        3,
        1,
        {"step": 1},
    )


def test_failed_write_leaves_target_unchanged(spark, target):
    target.replace(spark.range(2))
    with pytest.raises(Exception, match="refused"), target.begin() as change:
        change.overwrite(spark.range(5))
        change.append(
            spark.range(8).selectExpr("IF(id = 7, raise_error('refused'), id) AS id")
        )
    assert values(target.read(), "id") == [0, 1]


def test_conflicting_concurrent_commit_is_rejected(spark, target):
    first_change = target.begin()
    second_change = target.begin()
    first_change.append(spark.range(1))
    second_change.append(spark.range(2))
    first_change.commit()
    with pytest.raises(FileExistsError):
        second_change.commit()
    assert target.read().count() == 1


def test_writes_to_cloned_target_do_not_modify_source(spark, target, tmp_path):
    source_dir = tmp_path / "source"
    spark.range(2).write.parquet(str(source_dir))
    paths_before = sorted(source_dir.iterdir())
    with target.start_from(str(source_dir), ID_SCHEMA).begin() as change:
        change.append(make_df(spark, "id bigint, run_id string", (9, "r")))
    assert values(target.start_from(str(source_dir), ID_SCHEMA).read()) == [
        (0, None),
        (1, None),
        (9, "r"),
    ]
    assert values(target.replace(target.read().filter("id = 1")), "id") == [1]
    assert sorted(source_dir.iterdir()) == paths_before


def test_append_rejects_column_type_change(spark, target):
    target.replace(spark.range(1))
    with pytest.raises(TypeError):
        target.begin().append(make_df(spark, "id string", ("a",)))


def test_upserts_survive_compaction(spark, target, monkeypatch):
    monkeypatch.setattr(targets, "MAX_UPSERT_FOLDERS", 3)
    for step, key in enumerate(["a", None, "b", "a", None, "c"]):
        with target.begin() as change:
            change.upsert(make_df(spark, "key string, step int", (key, step)), ["key"])
    assert values(target.read()) == [(None, 4), ("a", 3), ("b", 2), ("c", 5)]
    assert len({Path(path).parent for path in target.read().inputFiles()}) == 3


def test_compaction_preserves_rows_and_marks_old_folders_unused(spark, target):
    with target.begin() as change:
        for month in ("2024-01", "2024-01", "2024-02"):
            change.append(
                make_df(spark, "id int, month string", (1, month)),
                partition_by=["month"],
            )
    rows_before = values(target.read())
    old_folders = sorted(map(str, Path(target.path, "rows").iterdir()))
    assert change.unused_folders() == []
    with target.begin() as change:
        change.compact()
    assert values(target.read()) == rows_before and len(target.read().inputFiles()) == 2
    assert change.unused_folders() == old_folders


def test_begin_reads_latest_of_many_commits(target):
    for step in range(20):
        with target.begin() as change:
            assert change.marks.get("step", 0) == step
            change.marks["step"] = step + 1


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn", {}))


def test_local_session_falls_back_to_single_temp_folder():
    local_session = make_fake_session("local[2]", {})
    assert (
        shared_folder(local_session) == shared_folder(local_session)
        and Path(shared_folder(local_session)).is_dir()
    )
