"""Test queries over archived workbooks against a reference reader that loads each file fully into memory."""

import re
import zipfile
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyfold.plans.load import queries
from tallyfold.plans.maintenance.queries import refresh_channels
from tallyfold.plans.steps.queries import rename_columns, union_batches
from tallyfold.schema import (
    AGENT_SHEETS,
    CODE_COLUMNS,
    DIMENSIONS,
    KNOWN_SHEETS,
    MEASURES,
    PRODUCT_CODE_COLUMNS,
    PURCHASE_SHEET,
    STANDARD_HEADERS,
)
from tallyfold.sources.decoding import NA_VALUES
from tallyfold.streaming.queries import stream_workbook_files
from tests.builders import cleaned
from tests.comparing import assert_same_rows, to_tuples, run_statement
from tests.spreadsheets import read_all_cells


def as_text(value):
    return str(int(value)) if isinstance(value, float) else value


def is_bad_measure(value) -> bool:
    return isinstance(value, str) and not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value)


def parse_sheet_records(sheet: dict) -> dict[int, dict]:
    columns = {
        col_index: STANDARD_HEADERS.get(header)
        for col_index, header in sheet.get(1, {}).items()
    }
    return {
        row_num: {
            columns.get(col_index): value
            for col_index, value in sorted(sheet.get(row_num, {}).items(), reverse=True)
            if value not in NA_VALUES
        }
        for row_num in range(2, max(sheet, default=1) + 1)
    }


def get_expected_status(workbook: dict, sheets, required_sheets) -> str:
    present_sheets = [workbook[name] for name in sheets if name in workbook]
    if not set(required_sheets) <= workbook.keys():
        return "missing_sheet"
    if any(
        set(CODE_COLUMNS) - set(map(STANDARD_HEADERS.get, sheet.get(1, {}).values()))
        for sheet in present_sheets
    ):
        return "missing_column"
    cells = (
        record.get(name)
        for sheet in present_sheets
        for record in parse_sheet_records(sheet).values()
        for name in MEASURES
    )
    return "bad_measure" if any(map(is_bad_measure, cells)) else "ok"


def build_expected_rows(workbooks: dict, sheets, required_sheets) -> list[tuple]:
    return [
        (
            file_id,
            sheet,
            row_num,
            *(as_text(record.get(name)) for name in DIMENSIONS),
            *(float(record[name]) if name in record else None for name in MEASURES),
        )
        for file_id, workbook in workbooks.items()
        if get_expected_status(workbook, sheets, required_sheets) == "ok"
        for sheet in sheets
        for row_num, record in parse_sheet_records(workbook.get(sheet, {})).items()
    ]


@pytest.fixture(scope="module")
def archive(data_dir):
    return pq.read_table(f"{data_dir}/workbook_files.parquet").to_pylist()


@pytest.fixture(scope="module")
def opened(archive):
    workbooks, statuses = {}, {}
    for file in archive:
        if file["file_name"].startswith("~$") or not file["file_name"].lower().endswith(
            ".xlsx"
        ):
            statuses[file["file_id"]] = "skipped"
            continue
        try:
            workbooks[file["file_id"]] = read_all_cells(file["content"])
            statuses[file["file_id"]] = get_expected_status(
                workbooks[file["file_id"]], KNOWN_SHEETS, AGENT_SHEETS
            )
        except zipfile.BadZipFile:
            statuses[file["file_id"]] = "unreadable"
    return workbooks, statuses


@pytest.fixture(scope="module")
def new_lookup(data_dir):
    first_sheet, *_ = read_all_cells(
        pq.read_table(f"{data_dir}/lookup_workbook.parquet")["content"][0].as_py()
    ).values()
    rows = [first_sheet.get(row_num, {}) for row_num in range(2, max(first_sheet) + 1)]
    columns = {
        header.lower(): [row.get(col_index) for row in rows]
        for col_index, header in first_sheet[1].items()
    }
    return pa.table(
        {
            name: [None if v in NA_VALUES else v for v in values]
            for name, values in columns.items()
        }
    )


@pytest.fixture(scope="module")
def extracted(opened, new_lookup, data_dir, tmp_path_factory) -> str:
    """Write the valid workbooks and the new lookup as Parquet tables so the SQL statements can query them."""
    columns = ("workbook_id", "sheet", "extracted_at", *DIMENSIONS, *MEASURES)
    rows = [
        dict(zip(columns, values))
        for values in build_expected_rows(opened[0], KNOWN_SHEETS, AGENT_SHEETS)
    ]
    for row_id, row in enumerate(rows):
        row.update(
            {name: cleaned(row[name]) for name in PRODUCT_CODE_COLUMNS}, row_id=row_id
        )
    folder = tmp_path_factory.mktemp("extracted")
    pq.write_table(pa.Table.from_pylist(rows), folder / "sheet_rows.parquet")
    pq.write_table(new_lookup, folder / "outlet_channels.parquet")
    pq.write_table(
        pq.read_table(f"{data_dir}/recode_rules.parquet"),
        folder / "recode_rules.parquet",
    )
    return str(folder)


def test_validation_statuses_match_reference(spark, data_dir, opened):
    assert (
        dict(
            to_tuples(
                queries.validate_workbook_files(spark, data_dir).select(
                    "file_id", "status"
                )
            )
        )
        == opened[1]
    )


def test_workbook_scan_matches_reference(spark, data_dir, opened):
    assert_same_rows(
        to_tuples(queries.workbook_scan(spark, data_dir)),
        build_expected_rows(opened[0], KNOWN_SHEETS, AGENT_SHEETS),
    )


def test_union_batches_combines_extracted_and_archived_workbooks(
    spark, data_dir, opened
):
    expected = [
        (None, row[0], row[1], *row[3:])
        for row in build_expected_rows(opened[0], KNOWN_SHEETS, AGENT_SHEETS)
    ]
    for row in pq.read_table(
        f"{data_dir}/sheet_rows.parquet", filters=[("sheet", "in", KNOWN_SHEETS)]
    ).to_pylist():
        dimension_values = (
            None if row[name] is None else str(row[name]) for name in DIMENSIONS
        )
        expected.append(
            (
                row["workbook_id"],
                None,
                row["sheet"],
                *dimension_values,
                *map(row.get, MEASURES),
            )
        )
    union_df = union_batches(spark, data_dir).select(
        "workbook_id", "file_id", "sheet", *DIMENSIONS, *MEASURES
    )
    assert_same_rows(to_tuples(union_df), expected)


def test_sheet_scan_matches_reference(spark, data_dir, opened):
    expected = build_expected_rows(opened[0], [PURCHASE_SHEET], [PURCHASE_SHEET])
    assert_same_rows(to_tuples(queries.sheet_scan(spark, data_dir)), expected)


def test_rename_columns_matches_reference(spark, data_dir, opened):
    expected = [
        (file_id, row_num, *(as_text(record.get(name)) for name in DIMENSIONS))
        for file_id, workbook in opened[0].items()
        for row_num, record in parse_sheet_records(
            workbook.get(PURCHASE_SHEET, {})
        ).items()
    ]
    assert_same_rows(
        to_tuples(rename_columns(spark, data_dir).drop(*MEASURES)), expected
    )


def test_control_totals_match_reference(spark, data_dir, opened):
    def compute_totals(workbook):
        if PURCHASE_SHEET not in workbook:
            return (False, *[None] * 10)
        records = parse_sheet_records(workbook[PURCHASE_SHEET]).values()
        columns = [[record.get(name, 0.0) for record in records] for name in MEASURES]
        sums = (
            sum((float(cell) for cell in cells if not is_bad_measure(cell)), 0.0)
            for cells in columns
        )
        return (
            True,
            len(records),
            sum(is_bad_measure(cell) for cells in columns for cell in cells),
            *sums,
        )

    expected = [
        (file_id, *compute_totals(workbook)) for file_id, workbook in opened[0].items()
    ]
    assert_same_rows(to_tuples(queries.sheet_scan_totals(spark, data_dir)), expected)


def test_rename_headers_matches_reference(spark, data_dir, opened):
    file_ids_by_header = defaultdict(set)
    for file_id, workbook in opened[0].items():
        for sheet in KNOWN_SHEETS:
            for header in workbook.get(sheet, {}).get(1, {}).values():
                file_ids_by_header[sheet, header].add(file_id)
    expected = [
        (
            sheet,
            header,
            STANDARD_HEADERS.get(header, header),
            header in STANDARD_HEADERS,
            len(ids),
            min(ids),
        )
        for (sheet, header), ids in file_ids_by_header.items()
    ]
    assert_same_rows(to_tuples(queries.rename_headers(spark, data_dir)), expected)


def test_lookup_scan_matches_reference(spark, data_dir, new_lookup):
    expected = [tuple(map(cleaned, entry)) for entry in to_tuples(new_lookup)]
    assert_same_rows(to_tuples(queries.lookup_scan(spark, data_dir)), expected)


def test_consolidated_facts_match_sql(spark, data_dir, extracted):
    actual_df = queries.consolidate_workbook_files(spark, data_dir)
    assert_same_rows(
        to_tuples(actual_df), to_tuples(run_statement("consolidate", extracted))
    )


def test_reconciliation_report_matches_sql(spark, data_dir, extracted):
    actual_df = queries.load_and_reconcile_folder(spark, data_dir)
    assert_same_rows(
        to_tuples(actual_df), to_tuples(run_statement("reconcile_purchases", extracted))
    )


def test_streaming_load_reports_status_and_totals_per_file(
    spark, data_dir, opened, extracted
):
    totals_by_file = {file_id: [0, 0.0, 0.0, 0.0] for file_id in opened[1]}
    for fact in run_statement("consolidate", extracted).to_pylist():
        totals_by_file[fact["workbook_id"]][0] += 1
        totals_by_file[fact["workbook_id"]][
            1 + ["Compañia", "Compra", "Calle"].index(fact["tipo_venta"])
        ] += fact["venta_neta_cop"]
    expected = [
        (file_id, status, *totals_by_file[file_id])
        for file_id, status in opened[1].items()
    ]
    assert_same_rows(to_tuples(stream_workbook_files(spark, data_dir)), expected)


def test_refresh_channels_applies_new_lookup(spark, data_root, new_lookup, tmp_path):
    small_data_dir = data_root / "sf0.001"
    for name in ("sheet_rows.parquet", "recode_rules.parquet"):
        pq.write_table(pq.read_table(small_data_dir / name), tmp_path / name)
    pq.write_table(new_lookup, tmp_path / "outlet_channels.parquet")
    totals_by_channel = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for lookup_version, tables_dir in enumerate((small_data_dir, tmp_path)):
        for fact in run_statement("consolidate", str(tables_dir)).to_pylist():
            totals = totals_by_channel[
                fact["tipo_venta"], fact["canal"], fact["sub_canal"]
            ]
            totals[lookup_version] += 1
            totals[2 + lookup_version] += fact["venta_neta_cop"]
    expected = [(*channel, *sums) for channel, sums in totals_by_channel.items()]
    assert_same_rows(to_tuples(refresh_channels(spark, str(small_data_dir))), expected)
