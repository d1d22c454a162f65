"""Test scan counts and edge-case row handling in allocation and reconciliation micro-batches."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyfold.schema import DIMENSIONS, MEASURES
from tallyfold.sources.stored import StoredTable
from tallyfold.sources.tables import SHEET_ROWS_SCHEMA
from tallyfold.streaming import allocation, batches
from tests.builders import lookup, purchase, row, make_row_table, street
from tests.comparing import assert_same_rows, to_tuples
from tests.scans import count_scanned_rows

CHANNEL_LOOKUP = [
    ("Tienda", "A", "B"),
    ("Agente Comercial", "C", "D"),
    ("Agente Comercial", "E", None),
]


def allocating(rows, table):
    return allocation.maintain_allocation(rows, None, table)


def reconciling(rows, table):
    return allocation.maintain_reconciliation(
        rows, None, lookup(rows.sparkSession, CHANNEL_LOOKUP), table
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that runs a streaming job on each input batch in turn and returns the stored result."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_batches(job, *input_batches: list[dict]):
        table = StoredTable(spark, str(tmp_path / "result"))
        writer = job(
            spark.readStream.schema(SHEET_ROWS_SCHEMA).parquet(str(landing_dir)), table
        )
        for batch_index, rows in enumerate(input_batches):
            pq.write_table(make_row_table(rows), landing_dir / f"{batch_index}.parquet")
            writer.trigger(availableNow=True).start().awaitTermination()
        return table.read()

    return run_batches


@pytest.fixture
def sums_read(monkeypatch):
    """Record, per batch, the row count of each ``agent_sums`` scan needed to compute the result."""
    original_store = batches.WorkbookBatch.store
    scan_row_counts = []

    def store_spy(batch, table, rows):
        scan_row_counts.append(count_scanned_rows(rows, "/agent_sums/"))
        original_store(batch, table, rows)

    monkeypatch.setattr(batches.WorkbookBatch, "store", store_spy)
    return scan_row_counts


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_discounts_and_source_totals_share_one_scan(
    deliver, sums_read, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    deliver(reconciling, [purchase(disc=3), street()])
    # The allocation accounts for the other two scans: one for purchases and one for weights.
    assert [len(scans) for scans in sums_read] == [3]


def test_null_duplicate_and_unmatched_purchases_are_reconciled(deliver):
    null_row = purchase(workbook_id=3, **dict.fromkeys((*DIMENSIONS, *MEASURES)))
    duplicate_row = purchase(None, disc=3, formato=None, row_id=1)
    on_time_rows = [
        duplicate_row,
        duplicate_row,
        purchase("7", cop=5, disc=1),
        street(workbook_id=2),
        null_row,
    ]
    report_df = deliver(reconciling, [], on_time_rows, [street(None)])
    # Discounts are loaded twice, as the lookup has two entries for the agents' own outlet type.
    expected = [
        (1, "VENTA_NETA_COP", 20.0, 25.0),
        (1, "DCTOS_ACT", 14.0, 7.0),
        (3, "VENTA_NETA_COP", 0.0, 0.0),
        (3, "DCTOS_ACT", 0.0, 0.0),
    ]
    assert_same_rows(
        to_tuples(report_df.where("variable IN ('VENTA_NETA_COP', 'DCTOS_ACT')")),
        expected,
    )


@pytest.mark.parametrize("job", [allocating, reconciling])
def test_batch_is_not_rescanned_to_detect_skewed_ranges(spark, tmp_path, job):
    (tmp_path / "landing").mkdir()
    pq.write_table(
        make_row_table([purchase(), street()]), tmp_path / "landing" / "0.parquet"
    )
    stream_df = spark.readStream.schema(SHEET_ROWS_SCHEMA).parquet(
        str(tmp_path / "landing")
    )
    query = (
        job(stream_df, StoredTable(spark, str(tmp_path / "result")))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # Expect three passes: counting rows, cleaning purchases and cleaning street sales.
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3 * 2


def test_non_agent_rows_do_not_update_any_workbook(deliver, sums_read):
    non_agent_rows = [row("GC"), row(None), row("Digital", workbook_id=None)]
    duplicate_row = purchase(None, row_id=1)
    result_df = deliver(
        allocating,
        non_agent_rows,
        [duplicate_row, duplicate_row, street(None, None)],
        non_agent_rows,
    )
    assert to_tuples(
        result_df.select("cod_cliente", "tipologia", "venta_neta_cop")
    ) == [("nan", "nan", 20.0)]
    assert sum(sums_read[-1]) == 0


def test_agent_row_with_null_workbook_id_fails_stream(deliver):
    with pytest.raises(StreamingQueryException, match="a row has no workbook_id"):
        deliver(allocating, [purchase(), street(workbook_id=None)])


def test_unchanged_sums_are_not_rescanned_until_their_workbook_is_updated(
    deliver, sums_read
):
    other_workbook_rows = [purchase(str(code), workbook_id=2) for code in range(5)]
    report_df = deliver(
        reconciling,
        other_workbook_rows,
        [purchase(), street()],
        [street("0", workbook_id=2)],
    )
    assert [max(scans) for scans in sums_read] == [5, 2, 6]
    net_sales_df = report_df.where("variable = 'VENTA_NETA_COP'").drop("variable")
    assert_same_rows(to_tuples(net_sales_df), [(1, 10.0, 10.0), (2, 10.0, 50.0)])


def test_replayed_batch_finds_its_rows_in_load_without_markers(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "sums"))
    stored_df = spark.createDataFrame(
        [(None, 5, 0), (2, 7, 0)], "workbook_id bigint, amount bigint, partition bigint"
    )
    table.rewrite_partitions(stored_df, [0], "first")
    batch_df = stored_df.where("workbook_id IS NULL").drop("partition")
    assert to_tuples(
        batches.WorkbookBatch(batch_df, "first").fold_sums(
            table, batch_df, ["workbook_id"], ["amount"]
        )
    ) == [(None, 5)]
