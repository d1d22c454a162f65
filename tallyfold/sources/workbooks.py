"""Read sales workbooks into typed rows, with a validation result for every file."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.columns import clean_text_columns
from tallyfold.operators.joins import null_safe_join
from tallyfold.schema import (
    AGENT_SHEETS,
    CODE_COLUMNS,
    DIMENSIONS,
    KNOWN_SHEETS,
    LOOKUP_HEADERS,
    MEASURES,
    STANDARD_HEADERS,
)
from tallyfold.sources.decoding import decode_workbooks
from tallyfold.sources.folders import IS_WORKBOOK_NAME, defer_content_read
from tallyfold.sources.staging import stage, stage_from_files

STATUS_OK = "ok"
PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
MAX_HEADER_SPELLINGS = 10_000


class RejectedWorkbookError(ValueError):
    """Raised when a workbook fails validation in strict mode."""


@dataclass(frozen=True)
class WorkbookScan:
    """``verdicts`` holds one validation result per file; ``rows`` holds the rows of the valid files."""

    verdicts: DataFrame
    rows: DataFrame

    @property
    def rejected(self) -> DataFrame:
        return get_rejected_files(self.verdicts)


def collect_header_mapping(header_map_df: DataFrame) -> dict[str, str]:
    """Collect ``raw_header`` and ``column_name`` into a dict that is serialized with each task."""
    entries = header_map_df.select("raw_header", "column_name").take(
        MAX_HEADER_SPELLINGS + 1
    )
    if len(entries) > MAX_HEADER_SPELLINGS:
        raise ValueError(
            f"a header map describes one sheet layout and has at most {MAX_HEADER_SPELLINGS} spellings"
        )
    return dict(entries)


def _prepare_candidate_files(files: DataFrame) -> DataFrame:
    """Prepare files for decoding, nulling out the content of those with non-workbook names."""
    return defer_content_read(files).withColumn(
        "content", F.expr(f"if({IS_WORKBOOK_NAME}, content, NULL)")
    )


def _decode_sales(
    files: DataFrame, headers: Mapping[str, str], sheets: Sequence[str]
) -> DataFrame:
    """Decode workbooks, cast measures to double and collect non-numeric measure cells in ``bad_cells``."""
    records = decode_workbooks(_prepare_candidate_files(files), headers, sheets)
    unmapped_columns = [
        name for name in (*DIMENSIONS, *MEASURES) if name not in records.columns
    ]
    cells_expr = (
        "array("
        + ", ".join(
            f"struct('{name}' AS column_name, {name} AS text)" for name in MEASURES
        )
        + ")"
    )
    shadowed_expr = (
        f"filter(coalesce(shadowed, array()), cell -> cell.column_name IN {MEASURES})"
    )
    return records.selectExpr(
        "*", *(f"string(NULL) AS {name}" for name in unmapped_columns)
    ).selectExpr(
        "file_id",
        "file_name",
        "error",
        "sheet",
        "row_no",
        "headers",
        f"filter(concat({cells_expr}, {shadowed_expr}), cell -> cell.text NOT RLIKE r'{PLAIN_DECIMAL_PATTERN}') AS bad_cells",
        *DIMENSIONS,
        *(
            f"if({name} RLIKE r'{PLAIN_DECIMAL_PATTERN}', try_cast({name} AS double), NULL) AS {name}"
            for name in MEASURES
        ),
    )


def _missing_code_headers(headers: Mapping[str, str]) -> Column:
    """Return a header record's missing code headers as a comma-separated string, otherwise null."""
    missing_headers = []
    for code_column in CODE_COLUMNS:
        aliases = [
            header for header, name in headers.items() if name == code_column
        ] or [code_column]
        missing_headers.append(
            F.when(
                ~F.arrays_overlap("headers", F.lit(aliases)),
                f"'{aliases[0]}' ({code_column})",
            )
        )
    return F.nullif(F.concat_ws(", ", *missing_headers), F.lit(""))


def _build_validation_results(
    records: DataFrame, headers: Mapping[str, str], required_sheets: Sequence[str]
) -> DataFrame:
    bad_cell_expr = """concat("sheet '", sheet, "', column ", get(bad_cells, 0).column_name, ", row ", row_no,
                         " holds '", get(bad_cells, 0).text, "'")"""
    file_errors = (
        records.withColumn("absent", _missing_code_headers(headers))
        .groupBy("file_id")
        .agg(
            F.expr("max(file_name) AS file_name"),
            F.expr("max(error) AS error"),
            F.array_except(
                F.lit(list(required_sheets)), F.expr("collect_set(sheet)")
            ).alias("absent_sheets"),
            F.expr(
                """min(concat("sheet '", sheet, "' lacks the column ", absent)) AS absent_column"""
            ),
            F.expr(f"min({bad_cell_expr}) AS bad_cell"),
        )
    )
    # In order of precedence; each check evaluates to an error detail, or null if the file passes.
    checks = {
        "skipped": f"if({IS_WORKBOOK_NAME}, NULL, 'not an .xlsx name, or a lock file')",
        "unreadable": "error",
        "missing_sheet": """concat("sheet '", get(absent_sheets, 0), "' is absent")""",
        "missing_column": "absent_column",
        "bad_measure": "bad_cell",
    }
    when_clauses = " ".join(
        f"WHEN {detail} IS NOT NULL THEN '{status}'"
        for status, detail in checks.items()
    )
    return file_errors.selectExpr(
        "file_id",
        "file_name",
        f"CASE {when_clauses} ELSE '{STATUS_OK}' END AS status",
        f"coalesce({', '.join(checks.values())}) AS detail",
    )


def _filter_validation_records(records: DataFrame) -> DataFrame:
    return records.where("sheet IS NULL OR row_no = 1 OR size(bad_cells) > 0")


def validate_workbooks(
    files: DataFrame, headers: Mapping[str, str] = STANDARD_HEADERS
) -> DataFrame:
    """Return each file's validation ``status`` ('ok' if loadable), with any rejection reason in ``detail``."""
    return _build_validation_results(
        _filter_validation_records(_decode_sales(files, headers, KNOWN_SHEETS)),
        headers,
        AGENT_SHEETS,
    )


def get_rejected_files(validation_results: DataFrame) -> DataFrame:
    """Return the validation results of the files that are not loaded."""
    return validation_results.where(F.col("status") != STATUS_OK)


def fail_on_rejection(validation_results: DataFrame) -> None:
    """Raise for the first invalid workbook, ignoring lock files and other non-workbook files."""
    rejection = (
        get_rejected_files(validation_results)
        .where("status != 'skipped'")
        .orderBy("file_name")
        .first()
    )
    if rejection:
        raise RejectedWorkbookError(
            f"{rejection.file_name}: {rejection.status}: {rejection.detail}"
        )


def scan_workbooks(
    files: DataFrame,
    headers: Mapping[str, str] = STANDARD_HEADERS,
    sheets: Sequence[str] = KNOWN_SHEETS,
    required_sheets: Sequence[str] = AGENT_SHEETS,
    strict: bool = False,
) -> WorkbookScan:
    """Read ``sheets`` from every valid workbook into one typed, uncleaned table.

    Loading a file is all-or-nothing, and its validity is only known after its last cell is read. Files are
    therefore decoded once into a staging table, which feeds both the validation results and the rows.
    """
    records = stage_from_files(_decode_sales(files, headers, sheets), "workbooks")
    validation_results = stage(
        _build_validation_results(
            _filter_validation_records(records), headers, required_sheets
        ),
        "verdicts",
    )
    if strict:
        fail_on_rejection(validation_results)
    rows = records.where("row_no > 1").selectExpr(
        "file_id", "sheet", "row_no", *DIMENSIONS, *MEASURES
    )
    return WorkbookScan(
        validation_results,
        null_safe_join(
            rows, get_rejected_files(validation_results), ["file_id"], "left_anti"
        ),
    )


def scan_sheet(
    files: DataFrame,
    sheet: str,
    headers: Mapping[str, str] = STANDARD_HEADERS,
    strict: bool = False,
) -> WorkbookScan:
    """Read one sheet from every workbook. Workbooks without it are rejected; other sheets are ignored."""
    return scan_workbooks(files, headers, [sheet], [sheet], strict)


def read_raw_sheet(
    files: DataFrame, sheet: str, headers: Mapping[str, str]
) -> DataFrame:
    """Read a sheet's cells as unvalidated strings under their raw headers, for debugging a rejected file.

    A column's header aliases are merged under the first one listed in ``headers``, using the leftmost
    non-empty cell. A sheet that cannot be read completely returns no rows.
    """
    header_by_column = {name: header for header, name in reversed(headers.items())}
    records = stage_from_files(
        decode_workbooks(_prepare_candidate_files(files), headers, [sheet]), "cells"
    )
    rows = null_safe_join(
        records.where("row_no > 1"),
        records.where("error IS NOT NULL"),
        ["file_id"],
        "left_anti",
    )
    return rows.select("file_id", "row_no", *header_by_column).toDF(
        "file_id", "row_no", *header_by_column.values()
    )


def compute_sheet_totals(
    files: DataFrame, sheet: str, headers: Mapping[str, str] = STANDARD_HEADERS
) -> DataFrame:
    """Compute one sheet's control totals per readable workbook. Totals are null where ``found`` is false."""
    total_exprs = {
        "n_rows": "count_if(row_no > 1)",
        "bad_cells": "sum(size(bad_cells))",
        **{name: f"coalesce(sum({name}), 0)" for name in MEASURES},
    }
    return (
        _decode_sales(files, headers, [sheet])
        .groupBy("file_id")
        .agg(
            F.expr("count(error) = 0 AS readable"),
            F.expr("count(sheet) > 0 AS found"),
            *(
                F.expr(f"if(count(sheet) > 0, {expr}, NULL) AS {name}")
                for name, expr in total_exprs.items()
            ),
        )
        .where("readable")
        .drop("readable")
    )


def summarize_header_usage(files: DataFrame, header_map_df: DataFrame) -> DataFrame:
    """Return each header found on a known sheet, with its mapped column and file count."""
    header_counts = (
        decode_workbooks(
            _prepare_candidate_files(files), {}, KNOWN_SHEETS, headers_only=True
        )
        .groupBy("file_id")
        .agg(
            F.expr("count(error) AS errors"),
            F.expr("collect_list(struct(sheet, headers)) AS sheets"),
        )
        .where("errors = 0")
        .selectExpr("file_id", "inline(sheets)")
        .selectExpr(
            "file_id", "sheet", "explode(array_distinct(headers)) AS raw_header"
        )
        .groupBy("sheet", "raw_header")
        .agg(F.expr("count(*) AS n_files"), F.expr("min(file_id) AS first_file"))
    )
    return header_counts.join(header_map_df, "raw_header", "left").selectExpr(
        "sheet",
        "raw_header",
        "coalesce(column_name, raw_header) AS column_name",
        "column_name IS NOT NULL AS mapped",
        "n_files",
        "first_file",
    )


def scan_lookup(
    lookup_file: DataFrame, headers: Mapping[str, str] = LOOKUP_HEADERS
) -> DataFrame:
    """Read a lookup workbook's first sheet, cleaned like the facts so that join keys match. Duplicates are kept.

    An unreadable file or a missing header fails the job, as every fact would otherwise lose its channel.
    """
    error_message = F.coalesce(
        F.expr("concat('cannot read the lookup ', file_name, ': ', error)"),
        F.concat(
            F.lit("the lookup lacks the header "),
            F.get(F.array_except(F.lit(list(headers)), "headers"), 0),
        ),
    )
    is_data_row = F.when(
        error_message.isNotNull(), F.raise_error(error_message)
    ).otherwise(F.expr("row_no > 1"))
    records = decode_workbooks(
        lookup_file.selectExpr("0L AS file_id", "file_name", "content"), headers, None
    )
    return clean_text_columns(records.where(is_data_row).select(*headers.values()))
