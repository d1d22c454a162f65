"""Check that each query with a SQL statement returns the same rows as that statement does in DuckDB."""

import inspect
import pkgutil
import shutil
from datetime import timedelta
from importlib import import_module

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import tallyfold
from tallyfold.plans.statements import has_statement
from tests.builders import (
    EDGE_CASE_RULES,
    START_TIME,
    make_edge_case_rows,
    make_row_table,
)
from tests.comparing import assert_matches_statement

QUERY_MODULES = [
    import_module(module_info.name)
    for module_info in pkgutil.walk_packages(tallyfold.__path__, "tallyfold.")
    if module_info.name.endswith(".queries")
    and module_info.name.startswith(("tallyfold.plans.", "tallyfold.streaming."))
]
QUERIES_WITH_SQL = {
    name: function
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and has_statement(name)
}


@pytest.fixture(scope="module")
def tables_with_odd_rows(data_root, tmp_path_factory) -> str:
    """Copy the sf0.001 tables, append synthetic edge-case rows and return the directory path."""
    nan = float("nan")
    # Workbooks 2 and 4 tie on received_at, 7 has no sheet rows, and 6 is omitted from the workbooks table.
    deliveries = {
        1: ("a.xlsx", 5),
        2: ("a.xlsx", 1),
        4: ("a.xlsx", 1),
        3: ("A.xlsx", 0),
        7: ("A.xlsx", 2),
        5: ("", 0),
    }
    weights = [
        (-1, 5.0),
        (-1, 5.0),
        (-1, -2.0),
        (-2, 3.0),
        (-2, -3.0),
        (-3, nan),
        (-3, 1.0),
        (-4, None),
        (-9, 1.0),
    ]
    extra_rows = {
        "sheet_rows": make_row_table(make_edge_case_rows()).to_pylist(),
        "workbooks": [
            {
                "workbook_id": workbook_id,
                "file_name": name,
                "received_at": START_TIME + timedelta(days=day_offset),
            }
            for workbook_id, (name, day_offset) in deliveries.items()
        ],
        "recode_rules": [
            {"column_name": column, "old_value": old, "new_value": new}
            for column, mapping in EDGE_CASE_RULES.items()
            for old, new in mapping.items()
        ],
        "outlet_channels": [
            {"tipologia": "Agente Comercial.", "canal": "Otro"},
            {"tipologia": "#"},
            {},
        ],
        "documents": [
            {"doc_id": -1},
            {"doc_id": -2, "text": "ß_-", "lang": "", "source": "Nº\u00a05™\x1c\x85"},
        ],
        "orders": [
            {"o_orderkey": -key, "o_totalprice": price}
            for key, price in enumerate([80.0, 9.0, nan, None], 1)
        ],
        "lineitem": [
            {"l_orderkey": key, "l_linenumber": 1, "l_extendedprice": weight}
            for key, weight in weights
        ],
    }
    tables_dir = tmp_path_factory.mktemp("tables")
    for source_path in (data_root / "sf0.001").glob("*.parquet"):
        if source_path.stem in extra_rows:
            table = pq.read_table(source_path)
            extra_table = pa.Table.from_pylist(
                extra_rows[source_path.stem], table.schema
            )
            pq.write_table(
                pa.concat_tables([table, extra_table]), tables_dir / source_path.name
            )
        else:
            shutil.copyfile(source_path, tables_dir / source_path.name)
    return str(tables_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_statement(spark, tables_with_odd_rows, name):
    assert_matches_statement(
        QUERIES_WITH_SQL[name](spark, tables_with_odd_rows), name, tables_with_odd_rows
    )
