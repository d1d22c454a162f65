"""Decode a DataFrame of XLSX files into text records, with one task per group of files.

Decoding only maps cells to columns. Casting, validation and counting happen downstream in Spark.
Each file produces three kinds of record:

* a header record per sheet, with ``row_no`` 1 and the sheet's ``headers``;
* a data record per subsequent row, up to the last non-empty one, with a string field per column;
* one file record, with a null ``sheet`` and an ``error`` message if parsing failed.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfold.session import register_module_by_value
from tallyfold.sources.folders import make_content_reader, defer_content_read
from tallyfold.sources.xlsx import DAMAGE, Workbook

# Cell values that are treated as null.
NA_VALUES = frozenset(
    [
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
        "<NA>",
        "N/A",
        "NA",
        "NULL",
        "NaN",
        "None",
        "n/a",
        "nan",
        "null",
    ]
)

_RECORDS_PER_BATCH = 4096


def _build_record_schema(columns: Iterable[str]) -> pa.Schema:
    shadowed_cell_type = pa.struct(
        [("column_name", pa.string()), ("text", pa.string())]
    )
    return pa.schema(
        [
            ("file_id", pa.int64()),
            ("file_name", pa.string()),
            ("error", pa.string()),
            ("sheet", pa.string()),
            ("row_no", pa.int32()),
            ("headers", pa.list_(pa.string())),
            ("shadowed", pa.list_(shadowed_cell_type)),
            *((name, pa.string()) for name in dict.fromkeys(columns)),
        ]
    )


def _iter_sheet_records(
    workbook: Workbook, sheet: str, header_mapping: Mapping[str, str]
) -> Iterator[dict]:
    rows = workbook.rows(sheet)
    first_row_no, header_cells = next(rows, (1, {}))
    if first_row_no > 1:
        rows, header_cells = chain([(first_row_no, header_cells)], rows), {}
    yield {"sheet": sheet, "row_no": 1, "headers": list(header_cells.values())}

    columns = [
        (position, header_mapping[header])
        for position, header in sorted(header_cells.items())
        if header in header_mapping
    ]
    last_row_no = 1
    for row_no, cells in rows:
        yield from (
            {"sheet": sheet, "row_no": blank_row_no}
            for blank_row_no in range(last_row_no + 1, row_no)
        )
        record, last_row_no = {"sheet": sheet, "row_no": row_no}, row_no
        for position, name in columns:
            text = cells.get(position)
            if text is None or text in NA_VALUES:
                continue
            if name in record:
                # If several headers map to one column, use the leftmost value and keep the rest for validation.
                record.setdefault("shadowed", []).append(
                    {"column_name": name, "text": text}
                )
            else:
                record[name] = text
        yield record


def decode_workbooks(
    files_df: DataFrame,
    header_mapping: Mapping[str, str],
    sheets: Sequence[str] | None,
    headers_only: bool = False,
) -> DataFrame:
    """Decode ``sheets`` (the first sheet if None) from a DataFrame of ``file_id``, ``file_name`` and ``content``.

    ``header_mapping`` maps exact header text to column names. Other sheets are never decompressed, and records
    are emitted in small batches, so a task keeps a file's bytes and shared strings in memory but not all its rows.
    Each sheet is read in full even with ``headers_only``, so that corruption anywhere in it is reported.
    """
    schema = _build_record_schema(header_mapping.values())

    def iter_file_records(file_name: str, content: bytes | None) -> Iterator[dict]:
        error = None
        try:
            if not content:
                raise ValueError("the file is empty, or not a file")
            workbook = Workbook(content)
            for sheet in (
                list(workbook.sheets)[:1]
                if sheets is None
                else (name for name in sheets if name in workbook.sheets)
            ):
                records = _iter_sheet_records(workbook, sheet, header_mapping)
                yield from (
                    record
                    for record in records
                    if record["row_no"] == 1 or not headers_only
                )
        except DAMAGE as exc:
            error = f"{type(exc).__name__}: {exc}"
        yield {"file_name": file_name, "error": error}

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Read outside ``iter_file_records`` so storage errors fail the task instead of marking the workbook corrupt.
        read_content = make_content_reader()
        records = (
            {"file_id": file_id, **record}
            for batch in batches
            for file_id, name, content in zip(
                batch["file_id"].to_pylist(), batch["file_name"], batch["content"]
            )
            for record in iter_file_records(name.as_py(), read_content(content))
        )
        while chunk := list(islice(records, _RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(schema)))

    return (
        defer_content_read(files_df)
        .select("file_id", "file_name", "content")
        .mapInArrow(decode_batches, from_arrow_schema(schema))
    )


register_module_by_value(__name__)
