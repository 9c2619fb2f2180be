from unittest.mock import Mock

import pytest

from remitwatch.errors import DataError
from remitwatch.storage import (
    Scratch,
    fingerprint_files,
    exists,
    new_scratch_path,
    read_json,
    get_checkpoint_root,
    store,
    write_json,
    write_reports,
)


def _mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(_mock_session(master, None))


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = _mock_session("yarn", "hdfs:///shared/")
    first_path = new_scratch_path(session, "features")
    second_path = new_scratch_path(session, "features")
    assert first_path != second_path and first_path.startswith(
        "hdfs:///shared/remitwatch/"
    )
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_write_json_overwrites_file_and_leaves_no_temp_file(spark, tmp_path):
    path = f"{tmp_path}/notes/note.json"
    assert read_json(spark, path) is None
    write_json(spark, path, {"text": "é" * 1000})
    write_json(spark, path, {"threshold": 0.1 + 0.2})
    assert read_json(spark, path) == {"threshold": 0.1 + 0.2}
    assert not list(tmp_path.rglob("*draft*"))


def test_fingerprint_changes_when_file_is_added(spark, tmp_path):
    (tmp_path / "day=1").mkdir()
    before = fingerprint_files(spark, str(tmp_path))
    (tmp_path / "day=1/new.csv").write_text("a,b")
    assert fingerprint_files(spark, str(tmp_path)) != before


def test_fingerprint_changes_after_same_size_edit(spark, tmp_path):
    (tmp_path / "log.csv").write_text("label\n0")
    before = fingerprint_files(spark, str(tmp_path))
    assert fingerprint_files(spark, str(tmp_path)) == before
    (tmp_path / "log.csv").write_text("label\n1")
    assert fingerprint_files(spark, str(tmp_path)) != before


def test_scratch_deletes_only_its_own_tables_and_preserves_session_config(
    spark, tmp_path
):
    def files_exist(df) -> list[bool]:
        return [exists(spark, file) for file in df.inputFiles()]

    codec = spark.conf.get("spark.sql.parquet.compression.codec")
    scratch = Scratch(spark, "trial")
    external_df = store(spark.range(3), f"{tmp_path}/foreign")
    first_df = scratch.keep(external_df)
    second_df = scratch.keep_only(first_df.distinct())
    scratch.release(external_df)
    assert (
        all(files_exist(external_df))
        and not any(files_exist(first_df))
        and second_df.count() == 3
    )
    assert spark.conf.get("spark.sql.parquet.compression.codec") == codec


@pytest.mark.parametrize("write", [store, write_reports])
@pytest.mark.parametrize("target", ["logs [2024]", "logs [2024]/march/transfers.csv"])
def test_write_refuses_to_overwrite_unmanaged_files(spark, tmp_path, write, target):
    log_path = tmp_path / "logs [2024]/march/transfers.csv"
    log_path.parent.mkdir(parents=True)
    log_path.write_text("amount\n1")
    with pytest.raises(DataError, match="transfers.csv"):
        write(spark.range(3), f"{tmp_path}/{target}")
    assert log_path.read_text() == "amount\n1"


def test_store_refuses_to_overwrite_table_from_another_spark_job(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/log")
    with pytest.raises(DataError, match="no earlier output"):
        store(spark.range(3), f"{tmp_path}/log")
    assert spark.read.parquet(f"{tmp_path}/log").count() == 5
