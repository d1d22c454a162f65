"""Check that streaming output is unaffected by arrival order, batch size and failures."""

import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from tallyfold.plans.inputs import PipelineInputs
from tallyfold.sources.filesystem import Location
from tallyfold.sources.stored import StoredTable
from tallyfold.streaming import allocation, batches, monitoring
from tests.builders import (
    EDGE_CASE_RULES,
    START_TIME,
    make_edge_case_rows,
    purchase,
    make_row_table,
    street,
)
from tests.comparing import assert_same_rows, to_tuples, run_statement

JOBS = {
    "stream_allocation": lambda df, inputs, table: allocation.maintain_allocation(
        df, inputs.recode_rules, table
    ),
    "stream_reconcile": lambda df, inputs, table: allocation.maintain_reconciliation(
        df, inputs.recode_rules, inputs.lookup, table
    ),
    "stream_unmatched_purchases": lambda df, inputs, table: allocation.maintain_unmatched_purchases(
        df, inputs.recode_rules, table
    ),
    "stream_daily_intake": lambda df, _, table: monitoring.maintain_daily_intake(
        df, table
    ),
    "stream_workbook_readiness": lambda df, _, table: monitoring.maintain_workbook_readiness(
        df, table
    ),
    "stream_latest_delivery": lambda deliveries_df, inputs, table: monitoring.maintain_latest_deliveries(
        deliveries_df, inputs.sheet_rows, table
    ),
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    rules = [
        (column, old, new)
        for column, mapping in EDGE_CASE_RULES.items()
        for old, new in mapping.items()
    ]
    deliveries = [
        (i, f"file {i % 3}", START_TIME + timedelta(days=i % 4)) for i in range(1, 16)
    ]
    channels = [
        ("Hotel", "A", "B"),
        ("Hotel", "C", None),
        ("Agente Comercial", "D", "E"),
    ]
    tables_by_name = {
        "sheet_rows": make_row_table(make_edge_case_rows()),
        "recode_rules": pa.table(
            list(zip(*rules)), ["column_name", "old_value", "new_value"]
        ),
        "workbooks": pa.table(
            list(zip(*deliveries)), ["workbook_id", "file_name", "received_at"]
        ),
        "outlet_channels": pa.table(
            list(zip(*channels)), ["tipologia", "canal", "sub_canal"]
        ),
    }
    for name, table in tables_by_name.items():
        pq.write_table(table, tables_dir / f"{name}.parquet")
    return str(tables_dir)


@pytest.mark.parametrize("name", JOBS)
def test_stream_handles_out_of_order_rows_and_mid_batch_failure(
    spark, tables, tmp_path, monkeypatch, name
):
    source_name = "workbooks" if name == "stream_latest_delivery" else "sheet_rows"
    source_table = pq.read_table(f"{tables}/{source_name}.parquet")
    inputs = PipelineInputs(spark, tables)
    indices = random.Random(7).sample(range(len(source_table)), len(source_table))
    (tmp_path / "landing").mkdir()
    for batch_id, batch_indices in enumerate(
        (indices[::2], indices[1::4], indices[3::4])
    ):
        pq.write_table(
            source_table.take(batch_indices),
            tmp_path / "landing" / f"{batch_id}.parquet",
        )

    def run_stream():
        reader = spark.readStream.schema(getattr(inputs, source_name).schema).option(
            "maxFilesPerTrigger", 1
        )
        table = StoredTable(spark, str(tmp_path / "result"))
        writer = JOBS[name](reader.parquet(str(tmp_path / "landing")), inputs, table)
        writer.trigger(availableNow=True).start().awaitTermination()
        return table

    original_publish = Location.publish_text

    def fail_after_first_write_of_second_batch(location, text):
        original_publish(location, text)
        if "batch-1" in text:
            raise ConnectionError("lost")

    monkeypatch.setattr(batches, "MAX_LIVE_LOADS", 2)
    monkeypatch.setattr(batches, "WORKBOOKS_PER_RANGE", 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(Location, "publish_text", fail_after_first_write_of_second_batch)
        run_stream()
    expected = run_statement(name, tables)
    assert len(expected) > 0
    assert_same_rows(
        to_tuples(run_stream().read().select(expected.column_names)),
        to_tuples(expected),
    )


@pytest.fixture
def deliver(spark, tables, tmp_path):
    """Write rows to the landing directory, run a job incrementally and return its output table."""
    landing_dir = tmp_path / "landing"
    inputs = PipelineInputs(spark, tables)
    landing_dir.mkdir()

    def run(name: str, rows: list[dict]) -> StoredTable:
        pq.write_table(
            make_row_table(rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        table = StoredTable(spark, str(tmp_path / "result"))
        writer = JOBS[name](
            spark.readStream.schema(inputs.sheet_rows.schema).parquet(str(landing_dir)),
            inputs,
            table,
        )
        writer.trigger(availableNow=True).start().awaitTermination()
        return table

    return run


@pytest.mark.parametrize(
    "name",
    [
        "stream_allocation",
        "stream_reconcile",
        "stream_unmatched_purchases",
        "stream_workbook_readiness",
    ],
)
def test_files_read_per_batch_stays_constant_as_unrelated_history_grows(
    deliver, monkeypatch, tmp_path, name
):
    original_read = DataFrameReader.parquet
    files_read = []

    def record_input_files(reader, *paths):
        df = original_read(reader, *paths)
        files_read.extend(file for file in df.inputFiles() if "/result/" in file)
        return df

    def run_batch_and_count_reads(*workbook_ids: int) -> int:
        files_read.clear()
        row_specs = ((purchase, "1"), (street, "1"), (purchase, "2"))
        deliver(
            name,
            [
                make_row(code, workbook_id=wb_id)
                for wb_id in workbook_ids
                for make_row, code in row_specs
            ],
        )
        return len(files_read)

    monkeypatch.setattr(DataFrameReader, "parquet", record_input_files)
    run_batch_and_count_reads(1)
    baseline_reads = run_batch_and_count_reads(1)
    run_batch_and_count_reads(*range(1, 20_000, 2_000))
    assert 0 < run_batch_and_count_reads(1) == baseline_reads
    assert not (tmp_path / "result" / "checkpoint" / "state").exists()


def test_stream_with_missing_checkpoint_fails_instead_of_skipping_rows(
    deliver, tmp_path
):
    table = deliver("stream_daily_intake", [purchase()])
    (tmp_path / "result" / "checkpoint").rename(tmp_path / "lost")
    with pytest.raises(
        StreamingQueryException, match=f"{table.path} was filled by another stream"
    ):
        deliver("stream_daily_intake", [purchase()])
