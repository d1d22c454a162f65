"""Tests for reading and validating workbooks. The corrupt files are synthetic."""

import re

import pytest
from pyspark.errors import SparkRuntimeException

from tallyfold.operators.columns import rename_columns
from tallyfold.operators.recode import rules_from_mapping
from tallyfold.plans.load.facts import build_facts
from tallyfold.plans.load.folder import OutputFolder, load_and_reconcile
from tallyfold.plans.load.normalize import normalize_sheets
from tallyfold.schema import (
    CODE_COLUMNS,
    PURCHASE_SHEET,
    STANDARD_HEADERS,
    STREET_SHEET,
)
from tallyfold.sources.workbooks import (
    RejectedWorkbookError,
    summarize_header_usage,
    scan_lookup,
    scan_workbooks,
    read_raw_sheet,
    compute_sheet_totals,
    validate_workbooks,
)
from tests.builders import (
    EXAMPLE_LOOKUP,
    EXAMPLE_ROWS,
    EXAMPLE_RULES,
    lookup,
    purchase,
    row,
    sheet_rows,
)
from tests.comparing import assert_same_table, to_tuples
from tests.spreadsheets import HEADERS, lookup_workbook, make_sales_sheets, xlsx


def make_files_df(spark, contents: dict[str, bytes]):
    files = [
        (file_id, name, content)
        for file_id, (name, content) in enumerate(contents.items())
    ]
    return spark.createDataFrame(
        files, "file_id bigint, file_name string, content binary"
    )


def test_validation_reports_status_and_detail_for_each_error(spark):
    valid_sheets = make_sales_sheets([purchase()])
    without_nif = [header for header in HEADERS if header != "NIF"]
    invalid_duplicate = {
        **valid_sheets,
        "GC": [[*HEADERS, HEADERS[-1]], [*valid_sheets[PURCHASE_SHEET][1], "mucho"]],
    }
    misnamed_sheets = {PURCHASE_SHEET: [without_nif], "AC - Calle ": [HEADERS]}
    cases = {
        "sound.XLSX": (xlsx({**valid_sheets, "Notas": "<row><broken"}), "ok", ""),
        "text measure.xlsx": (
            xlsx(make_sales_sheets([purchase(cop="-12.5", kg="N/A")])),
            "ok",
            "",
        ),
        "~$open.xlsx": (xlsx(valid_sheets), "skipped", "lock"),
        "notes.txt": (b"hello", "skipped", "xlsx"),
        "empty.xlsx": (b"", "unreadable", "empty"),
        "cut.xlsx": (xlsx(valid_sheets)[:-40], "unreadable", "zip"),
        "broken sheet.xlsx": (
            xlsx({**valid_sheets, "GC": "<row><broken"}),
            "unreadable",
            "Parse",
        ),
        "misnamed.xlsx": (xlsx(misnamed_sheets), "missing_sheet", STREET_SHEET),
        "no nif.xlsx": (
            xlsx({**invalid_duplicate, "Digital": [without_nif]}),
            "missing_column",
            "Digital.*NIF",
        ),
        "blank sheet.xlsx": (
            xlsx({**valid_sheets, STREET_SHEET: []}),
            "missing_column",
            "Calle.*Marca_Clave",
        ),
        "header in row 2.xlsx": (
            xlsx({**valid_sheets, "GC": [[], HEADERS]}),
            "missing_column",
            "GC",
        ),
        "comma.xlsx": (
            xlsx(make_sales_sheets([row("GC", venta_neta_kg="1,5")])),
            "bad_measure",
            "GC.*venta_neta_kg.*1,5",
        ),
        "exponent.xlsx": (
            xlsx(make_sales_sheets([purchase(dctos_act="1E3")])),
            "bad_measure",
            "dctos_act",
        ),
        "line break.xlsx": (
            xlsx(make_sales_sheets([purchase(dctos_act="12\n")])),
            "bad_measure",
            "dctos_act",
        ),
        "twin column.xlsx": (xlsx(invalid_duplicate), "bad_measure", "mucho"),
    }
    results = validate_workbooks(
        make_files_df(spark, {name: content for name, (content, *_) in cases.items()})
    ).collect()
    assert {result.file_name: result.status for result in results} == {
        name: case[1] for name, case in cases.items()
    }
    for result in results:
        assert (
            result.detail is None
            if result.status == "ok"
            else re.search(cases[result.file_name][2], result.detail)
        )


def test_scan_matches_columns_by_header_and_preserves_interior_blank_rows(spark):
    code_headers = [
        header for header in HEADERS if STANDARD_HEADERS[header] in CODE_COLUMNS
    ]
    raw_rows = [
        ["Linea", "Comentario", "Línea", HEADERS[-1], *code_headers],
        ["left", "x", "right", "007.50"],
        [],
        ["NULL", None, "right", 0.1],
        [None, "only a comment"],
        ["", None],
    ]
    content = xlsx(
        {STREET_SHEET: [code_headers], PURCHASE_SHEET: raw_rows}, shared_strings=False
    )
    df = scan_workbooks(make_files_df(spark, {"a.xlsx": content})).rows.select(
        "row_no", "linea", "dctos_act", "mes"
    )
    nulls = (None, None, None)
    assert sorted(to_tuples(df)) == [
        (2, "left", 7.5, None),
        (3, *nulls),
        (4, "right", 0.1, None),
        (5, *nulls),
    ]


def test_corruption_at_end_of_long_sheet_excludes_entire_file(spark):
    xml = (
        '<row><c t="inlineStr"><is><t>NIF</t></is></c></row>'
        + "<row><c><v>1234567</v></c></row>" * 9000
    )
    files_df = make_files_df(
        spark,
        {
            name: xlsx({"GC": xml + end})
            for name, end in (("a.xlsx", "<row><"), ("b.xlsx", ""))
        },
    )
    assert validate_workbooks(files_df).where("status = 'unreadable'").select(
        "file_id"
    ).collect() == [(0,)]
    header_map_df = spark.createDataFrame(
        STANDARD_HEADERS.items(), "raw_header string, column_name string"
    )
    assert to_tuples(summarize_header_usage(files_df, header_map_df)) == [
        ("GC", "NIF", "nif", True, 1, 1)
    ]
    assert to_tuples(
        read_raw_sheet(files_df, "GC", STANDARD_HEADERS).groupBy("file_id").count()
    ) == [(1, 9000)]


@pytest.mark.parametrize("spellings", [["Linea", "Línea"], ["Línea", "Linea"]])
def test_rename_columns_coalesces_header_variants_left_to_right(spark, spellings):
    files_df = make_files_df(
        spark, {"a.xlsx": xlsx({"GC": [spellings, ["left", "right"], [None, "right"]]})}
    )
    renamed_df = rename_columns(
        read_raw_sheet(files_df, "GC", STANDARD_HEADERS), STANDARD_HEADERS
    )
    assert sorted(to_tuples(renamed_df.select("row_no", "linea"))) == [
        (2, "left"),
        (3, "right"),
    ]


def test_control_totals_skip_and_count_bad_cells(spark):
    contents = {
        "a.xlsx": xlsx(
            {
                **make_sales_sheets(purchase(disc=cell) for cell in (2, "x", "-0.5")),
                "GC": "<broken",
            }
        ),
        "no purchases.xlsx": xlsx({"GC": [HEADERS]}),
        "header only.xlsx": xlsx(make_sales_sheets([])),
        "unreadable.xlsx": b"PK",
    }
    totals_df = compute_sheet_totals(make_files_df(spark, contents), PURCHASE_SHEET)
    actual = to_tuples(
        totals_df.select("file_id", "found", "n_rows", "bad_cells", "dctos_act")
    )
    assert sorted(actual) == [
        (0, True, 3, 2, 1.5),
        (1, False, None, None, None),
        (2, True, 0, 0, 0.0),
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (b"PK", "cannot read the lookup l.xlsx"),
        (xlsx({"s": [["TIPOLOGIA"]]}), "header CANAL"),
    ],
)
def test_invalid_lookup_raises(spark, content, complaint):
    with pytest.raises(SparkRuntimeException, match=complaint):
        scan_lookup(make_files_df(spark, {"l.xlsx": content})).collect()


@pytest.fixture
def run_folder(spark, tmp_path):
    input_dir = tmp_path / "entrada de año"
    input_dir.mkdir()
    reordered_headers = [
        "Comentario",
        *("Linea" if header == "Línea" else header for header in reversed(HEADERS)),
    ]
    valid_xlsx = xlsx(
        {"Notas": [["x"]], **make_sales_sheets(EXAMPLE_ROWS, reordered_headers)}
    )
    contents = {
        "zona 1+%20 [ñ].xlsx": valid_xlsx,
        "empty.xlsx": b"",
        "_hidden.xlsx": valid_xlsx,
        "~$zona.xlsx": b"lock",
    }
    for name, content in contents.items():
        (input_dir / name).write_bytes(content)
    (tmp_path / "lookup.xlsx").write_bytes(lookup_workbook(EXAMPLE_LOOKUP))
    rules_df = rules_from_mapping(spark, EXAMPLE_RULES)
    return lambda **options: load_and_reconcile(
        spark,
        str(input_dir),
        str(tmp_path / "lookup.xlsx"),
        rules_df,
        str(tmp_path / "out"),
        **options
    )


def test_folder_load_builds_facts_and_reports_unloaded_files(
    spark, run_folder, tmp_path, caplog
):
    assert ("VENTA_NETA_COP", 480.0, 900.0) in to_tuples(run_folder())
    output = OutputFolder(spark, str(tmp_path / "out"))
    assert dict(to_tuples(output.files.read().select("file_name", "status"))) == {
        "zona 1+%20 [ñ].xlsx": "ok",
        "empty.xlsx": "unreadable",
        "_hidden.xlsx": "ok",
        "~$zona.xlsx": "skipped",
    }
    assert "empty.xlsx is not loaded" in caplog.text
    normalized_df = normalize_sheets(
        sheet_rows(spark, EXAMPLE_ROWS), rules_from_mapping(spark, EXAMPLE_RULES)
    )
    expected_df = build_facts(normalized_df, lookup(spark, EXAMPLE_LOOKUP))
    assert_same_table(
        output.facts.read().drop("workbook_id"),
        expected_df.union(expected_df).drop("workbook_id"),
    )


def test_strict_load_fails_before_writing_output(run_folder, tmp_path):
    with pytest.raises(RejectedWorkbookError, match="empty.xlsx"):
        run_folder(strict=True)
    assert not (tmp_path / "out").exists()
