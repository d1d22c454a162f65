"""Test that Python workers process files in small batches, regardless of how many files a task is assigned."""

import re

import pytest
from pyspark.sql import functions as F

from tallyfold import cli
from tallyfold.plans.load.folder import OutputFolder, load_workbooks
from tallyfold.sources import staging
from tallyfold.sources.folders import FolderWatcher, read_folder, restore_archive
from tallyfold.sources.workbooks import scan_workbooks, validate_workbooks
from tallyfold.streaming.loading import load_arriving_workbooks, watch_and_load
from tests.spreadsheets import lookup_workbook

FILES, FILE_BYTES = 40, 300_000


@pytest.fixture
def archive(spark, settings, monkeypatch):
    """Return a single-partition DataFrame of files and patch ``mapInArrow`` to fail on oversized batches."""
    settings({"spark.sql.shuffle.partitions": "1"})
    # The synthetic files contain only spaces, so they are rejected as unreadable.
    files_df = spark.range(FILES, numPartitions=1).selectExpr(
        "id AS file_id",
        "concat(id, '.xlsx') AS file_name",
        f"binary(space(int({FILE_BYTES} - id))) AS content",
    )
    original_map_in_arrow = type(files_df).mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 8 * FILE_BYTES:
            raise MemoryError(f"{len(batch)} files in one batch")
        return batch

    def map_with_size_check(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(files_df), "mapInArrow", map_with_size_check)
    return files_df


def test_files_are_restored_and_decoded_in_small_batches(spark, archive, tmp_path):
    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    scan = scan_workbooks(
        read_folder(spark, str(tmp_path), restore_archive(archive, str(tmp_path)))
    )
    assert [file.status for file in scan.verdicts.collect()] == ["unreadable"] * FILES
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )


def test_cli_validates_and_loads_files_in_small_batches(spark, archive, tmp_path):
    folder, lookup_path, output = (
        tmp_path / name for name in ("input", "lookup.xlsx", "output")
    )
    restore_archive(archive, str(folder))
    lookup_path.write_bytes(lookup_workbook([("Tienda", "A", "B")]))
    assert (
        cli.main(
            ["validate", f"--input={folder}", f"--output={tmp_path / 'validation'}"],
            spark,
        )
        == 0
    )
    assert (
        cli.main(
            [
                "load",
                f"--input={folder}",
                f"--lookup={lookup_path}",
                f"--output={output}",
            ],
            spark,
        )
        == 0
    )
    assert OutputFolder(spark, str(output)).files.read().count() == FILES


def test_watch_limits_batch_size_in_streaming_session(spark, archive, tmp_path):
    folder = str(tmp_path / "input")
    output = OutputFolder(spark, str(tmp_path / "output"))
    restore_archive(archive, folder)
    lookup_df = spark.createDataFrame(
        [("Tienda", "A", "B")], "tipologia string, canal string, sub_canal string"
    )
    watch_and_load(folder, lookup_df, None, output)
    assert output.files.read().count() == FILES


@pytest.fixture
def one_file(tmp_path):
    """Write a readable workbook with no sales sheets to an empty folder and return its path."""
    (tmp_path / "input").mkdir()
    path = tmp_path / "input" / "_50% #1.xlsx"
    path.write_bytes(lookup_workbook([("Tienda", "A", "B")]))
    return path


def test_read_and_decode_use_one_python_worker_per_task(
    spark, one_file, tmp_path, monkeypatch, capsys
):
    original_stage = staging.stage
    operator_counts = []

    def count_python_operators(df_or_query) -> int:
        df_or_query.explain()
        return len(re.findall("MapInArrow|EvalPython", capsys.readouterr().out))

    def stage_spy(df, purpose):
        operator_counts.append(count_python_operators(df))
        return original_stage(df, purpose)

    monkeypatch.setattr(staging, "stage", stage_spy)
    folder = str(one_file.parent)
    output = OutputFolder(spark, str(tmp_path / "output"))
    lookup_df = spark.createDataFrame(
        [("Tienda", "A", "B")], "tipologia string, canal string, sub_canal string"
    )
    load_workbooks(read_folder(spark, folder), lookup_df, None, output)
    stream_df = FolderWatcher(spark, folder, str(tmp_path / "arrivals")).files()
    query = (
        load_arriving_workbooks(stream_df, lookup_df, None, output)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert (operator_counts, count_python_operators(query)) == ([1, 1], 0)
    assert [file.status for file in output.files.read().collect()] == [
        "missing_sheet"
    ] * 2


def test_folder_content_can_be_collected_replaced_and_unioned(spark, one_file):
    def get_statuses(df) -> list[str]:
        return [file.status for file in validate_workbooks(df).collect()]

    files_df = read_folder(spark, str(one_file.parent))
    assert [file.content for file in files_df.collect()] == [one_file.read_bytes()]
    # Simulate corruption by truncating the content to its first few bytes.
    assert get_statuses(
        files_df.withColumn("content", F.expr("substring(content, 1, 9)"))
    ) == ["unreadable"]
    archived_df = spark.createDataFrame(
        [(1, "1.xlsx", one_file.read_bytes())], ["file_id", "file_name", "content"]
    )
    assert (
        get_statuses(files_df.unionByName(archived_df, allowMissingColumns=True))
        == ["missing_sheet"] * 2
    )
