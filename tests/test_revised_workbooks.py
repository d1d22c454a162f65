"""A micro-batch recomputes only its own workbooks and copies the others in the same partitions unchanged."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tallyfold.sources.stored import StoredTable
from tallyfold.sources.tables import SHEET_ROWS_SCHEMA
from tallyfold.streaming import allocation, batches
from tests.builders import purchase, make_row_table, street
from tests.comparing import assert_same_rows, to_tuples


@pytest.fixture
def revise(spark, tmp_path, monkeypatch):
    """Stream two workbooks, then a late row for the first; return the workbook IDs passed to a step and the result."""

    def run(step_name: str, job):
        original_step = getattr(allocation, step_name)
        processed_ids = []

        def record_workbook_ids(sums_df, *args):
            processed_ids.append(
                {
                    workbook_id
                    for (workbook_id,) in sums_df.select("workbook_id").collect()
                }
            )
            return original_step(sums_df, *args)

        monkeypatch.setattr(allocation, step_name, record_workbook_ids)
        landing_dir = tmp_path / "landing"
        table = StoredTable(spark, str(tmp_path / "result"))
        landing_dir.mkdir()
        writer = job(
            spark.readStream.schema(SHEET_ROWS_SCHEMA).parquet(str(landing_dir)), table
        )
        on_time_rows = [
            purchase(),
            purchase(cop=7, workbook_id=2),
            street(workbook_id=2),
        ]
        for batch_id, rows in enumerate([on_time_rows, [street()]]):
            pq.write_table(make_row_table(rows), landing_dir / f"{batch_id}.parquet")
            writer.trigger(availableNow=True).start().awaitTermination()
        return processed_ids, table.read()

    return run


def test_allocation_recomputes_only_workbooks_in_batch(revise):
    processed_ids, result_df = revise(
        "allocate_by_type",
        lambda df, table: allocation.maintain_allocation(df, None, table),
    )
    assert processed_ids == [{1, 2}, {1}]
    assert_same_rows(
        to_tuples(result_df.select("workbook_id", "venta_neta_cop")),
        [(1, 10.0), (2, 7.0)],
    )


def test_reconciliation_recomputes_only_workbooks_in_batch(spark, revise):
    lookup_df = spark.createDataFrame(
        [("Tienda", "A", "B")], "tipologia string, canal string, sub_canal string"
    )
    processed_ids, report_df = revise(
        "condensed_purchase_facts",
        lambda df, table: allocation.maintain_reconciliation(
            df, None, lookup_df, table
        ),
    )
    assert processed_ids == [{1, 2}, {1}]
    net_sales_df = report_df.where("variable = 'VENTA_NETA_COP'").drop("variable")
    assert_same_rows(to_tuples(net_sales_df), [(1, 10.0, 10.0), (2, 7.0, 7.0)])


@pytest.fixture
def shuffles_of_the_sums(monkeypatch, capsys):
    """Record the hash exchanges in the physical plan of each write to the agent_sums table."""
    original_write = DataFrameWriter.parquet
    shuffles = []

    def record_shuffles(writer, path, *args, **kwargs):
        if "/agent_sums/" in path:
            writer._df.explain()
            shuffles.append(
                [
                    line
                    for line in capsys.readouterr().out.splitlines()
                    if "Exchange hash" in line
                ]
            )
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles)
    return shuffles


def test_batch_aggregation_and_write_share_one_shuffle(
    spark, revise, shuffles_of_the_sums
):
    lookup_df = spark.createDataFrame(
        [("Tienda", "A", "B")], "tipologia string, canal string, sub_canal string"
    )
    revise(
        "condensed_purchase_facts",
        lambda df, table: allocation.maintain_reconciliation(
            df, None, lookup_df, table
        ),
    )
    assert [len(shuffles) for shuffles in shuffles_of_the_sums] == [1, 1]


def test_skewed_range_is_rebalanced_without_changing_sums(
    spark, tmp_path, monkeypatch, shuffles_of_the_sums
):
    monkeypatch.setattr(batches, "CROWDED_RANGE_ROWS", 3)
    table = StoredTable(spark, str(tmp_path / "agent_sums"))
    on_time_rows = [
        (1, "a", 1),
        (1, None, 2),
        (2, "a", 4),
        (100, "a", 8),
        (100, "a", 8),
    ]
    late_rows = [(1, "a", 16), (1, None, 32), (100, None, 64), (100, "a", 128)]
    for batch_id, rows in enumerate([on_time_rows, late_rows]):
        df = spark.createDataFrame(
            rows, "workbook_id bigint, item string, amount bigint"
        )
        updated_df = batches.WorkbookBatch(df, str(batch_id)).fold_sums(
            table, df, ["workbook_id", "item"], ["amount"]
        )
    expected = [(1, "a", 17), (1, None, 34), (100, "a", 144), (100, None, 64)]
    assert_same_rows(to_tuples(updated_df), expected)
    assert_same_rows(to_tuples(table.read()), [*expected, (2, "a", 4)])
    assert ["REBALANCE" in "".join(shuffles) for shuffles in shuffles_of_the_sums] == [
        False,
        True,
    ]
