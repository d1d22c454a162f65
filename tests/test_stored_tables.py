import pytest
from pyspark.errors import PySparkException

from tallyfold.sources.staging import create_temp_folder
from tallyfold.sources.stored import StoredTable
from tests.comparing import assert_same_rows, to_tuples


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(
        records, "key string, amount int"
    ).coalesce(1)


def read_reopened_table(table):
    return to_tuples(StoredTable(table.spark, table.path).read())


def test_reading_unwritten_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_matches_columns_by_name_and_preserves_existing_files(
    table, rows, tmp_path
):
    table.append(rows(("a", 1)))
    original_files = {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }
    table.append(rows(("a", 1)).select("amount", "key"))
    table.append(rows(("b", 2)).drop("amount"))
    assert_same_rows(read_reopened_table(table), [("a", 1), ("a", 1), ("b", None)])
    assert all(path.read_bytes() == content for path, content in original_files.items())


def test_append_rejects_column_not_in_schema(table, rows):
    table.append(rows(("a", 1)))
    with pytest.raises(ValueError, match="surplus"):
        table.append(rows(("b", 2)).selectExpr("*", "1 AS surplus"))
    assert read_reopened_table(table) == [("a", 1)]


def test_later_loads_supersede_earlier_rows_with_snapshot_isolation(table, rows):
    table.append(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    snapshot_df = table.read()
    table.upsert(rows(("a", 6), (None, 7)), ["key"])
    table.replace(rows(), rows(("b", 0)), ["key"])
    table.replace(rows(("d", 8)), rows(("any", 4)), ["amount"])
    table.append(rows(("b", 4)))
    expected = [("a", 6), (None, 7), ("d", 8), ("b", 4)]
    assert_same_rows(read_reopened_table(table), expected)
    assert snapshot_df.count() == 5

    table.compact()
    assert len(table.live_loads()) == 1
    assert_same_rows(read_reopened_table(table), expected)


def test_append_with_same_label_is_idempotent(table, rows):
    table.append(rows(("a", 1)), "batch-0")
    StoredTable(table.spark, table.path).append(rows(("a", 1)), "batch-0")
    assert read_reopened_table(table) == [("a", 1)]


def test_failed_load_leaves_table_unchanged(table, rows):
    table.append(rows(("a", 1)))
    failing_df = rows(("a", 2)).selectExpr(
        "key", "int(raise_error('disk full')) AS amount"
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(failing_df, rows(("a", 0)), ["key"], "fix")
    assert read_reopened_table(table) == [("a", 1)]
    table.replace(rows(("a", 2)), rows(("a", 0)), ["key"], "fix")
    assert read_reopened_table(table) == [("a", 2)]


def test_reads_only_latest_version_of_requested_partitions(table, rows):
    for amount in range(6):
        table.rewrite_partitions(
            rows(("a", amount)).selectExpr("*", "amount % 4 AS partition"), [amount % 4]
        )
    table.rewrite_partitions(rows().selectExpr("*", "0 AS partition"), [2])
    assert_same_rows(read_reopened_table(table), [("a", 3), ("a", 4), ("a", 5)])
    result_df = table.read_partitions([1, 2, 9])
    assert (to_tuples(result_df), len(result_df.inputFiles())) == ([("a", 5)], 1)
    assert to_tuples(table.read_partitions([9])) == []
    with pytest.raises(ValueError, match="by partitions"):
        table.append(rows(("b", 1)))


def test_reader_detects_load_committed_out_of_order(table, rows, tmp_path):
    for amount in range(3):
        table.append(rows(("a", amount)))
    log_entry_path = tmp_path / "table" / "log" / "2.json"
    reader = StoredTable(table.spark, table.path)
    uncommitted_path = log_entry_path.rename(log_entry_path.with_suffix(".draft"))
    assert reader.read().count() == 2
    uncommitted_path.rename(log_entry_path)
    assert reader.read().count() == 3


def test_temp_folders_are_created_under_checkpoint_dir(spark):
    first_dir = create_temp_folder(spark, "test")
    second_dir = create_temp_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_dir != second_dir
    assert checkpoint_dir in first_dir
