"""Builders for small test inputs. All customers, names and tax ids are synthetic."""

import random
import re
import unicodedata
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators.columns import clean_text_columns
from tallyfold.schema import (
    DIMENSIONS,
    DISCOUNT_MEASURES,
    KNOWN_SHEETS,
    MEASURES,
    PRODUCT_CODE_COLUMNS,
    PURCHASE_SHEET,
    SALES_MEASURES,
    STREET_SHEET,
)

START_TIME = datetime(2024, 3, 1, 22, tzinfo=UTC)

ROW_SCHEMA = pa.schema(
    [
        ("row_id", pa.int64()),
        ("workbook_id", pa.int64()),
        ("sheet", pa.string()),
        ("extracted_at", pa.timestamp("us", "UTC")),
        *(
            (name, pa.int64() if name in PRODUCT_CODE_COLUMNS else pa.string())
            for name in DIMENSIONS
        ),
        *((name, pa.float64()) for name in MEASURES),
    ]
)


def cleaned(text: str | None) -> str:
    """Clean ``text`` with a pure-Python reference implementation of the cleaning rule."""
    return (
        "nan"
        if text is None
        else re.sub(r"[^A-Za-z0-9\t-\r\x1c- ]", "", unicodedata.normalize("NFKD", text))
    )


def row(
    sheet: str,
    code: str | None = "100",
    outlet: str | None = "Tienda",
    cop=10,
    kg=1,
    disc=0,
    **cells,
) -> dict:
    """Build a sheet row with all peso measures set to ``cop``, kilo measures to ``kg`` and discounts to ``disc``."""
    return {
        "workbook_id": 1,
        "sheet": sheet,
        "extracted_at": START_TIME,
        **{name: 7 if name in PRODUCT_CODE_COLUMNS else "X" for name in DIMENSIONS},
        "formato": "Súper",
        "mes": "ENE",
        "cod_cliente": code,
        "tipologia": outlet,
        **{name: cop if name.endswith("_cop") else kg for name in SALES_MEASURES},
        **dict.fromkeys(DISCOUNT_MEASURES, disc),
        **cells,
    }


def purchase(code: str | None = "100", cop=10, kg=1, disc=0, **cells) -> dict:
    return row(PURCHASE_SHEET, code, "Agente", cop, kg, disc, **cells)


def street(
    code: str | None = "100", outlet: str | None = "Tienda", cop=10, kg=1, **cells
) -> dict:
    return row(STREET_SHEET, code, outlet, cop, kg, 9, **cells)


def make_row_table(rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        [{"row_id": row_id, **cells} for row_id, cells in enumerate(rows, 1)],
        ROW_SCHEMA,
    )


def sheet_rows(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_row_table(rows))


def lookup(spark: SparkSession, entries: Sequence[tuple]) -> DataFrame:
    return clean_text_columns(
        spark.createDataFrame(
            entries, "tipologia string, canal string, sub_canal string"
        )
    )


# One workbook with a customer for each case in which the allocation preserves or loses amounts.
EXAMPLE_ROWS = [
    purchase("100", 60, 6, 4, nom_cliente="ALFA"),
    purchase("100", 40, 4, 6, nom_cliente="ALFA", tipologia="Otra"),
    purchase("200", 50, 5, 2, nom_cliente="BETA"),
    purchase("300", 80, 8, None, nom_cliente="GAMA"),
    purchase("400", 100, 10, 0, nom_cliente="DELTA"),
    purchase("401", 60, 6, 0, nom_cliente="DELTA VIEJO"),
    purchase("500", 40, 4, 1, nom_cliente="EPSILON"),
    purchase("501", 20, 2, 1, nom_cliente="ÉPSILON S.A."),
    street("100", "Tienda", 30, 1),
    street("100", "Panadería", 10, 4),
    street("300", "Tienda", 5, 1),
    street("300", "Panadería", -5, 3),
    street("400", "Tienda", 30, 1),
    street("400", "Panadería", 10, 1),
    street("500", "Tienda", 30, 1),
    street("500", "Kiosco", -10, 1),
    street("501", "Tienda", 70, 7),
    *(row(sheet, "900", disc=1) for sheet in ("Sin GC y AC", "Digital", "GC")),
]
EXAMPLE_RULES = {
    "cod_cliente": {"401": "400", "501": "500"},
    "nom_cliente": {"EPSILON SA": "EPSILON"},
}
EXAMPLE_LOOKUP = [
    ("Tienda", "Minorista", "Barrio"),
    ("Panadería", "Consumo", "Horno"),
    ("Agente Comercial", "Indirecto", "Agentes"),
]

# Covers chains, a cycle, a rule leading into it, a self-mapping, a null target and a value that cleaning would change.
EDGE_CASE_RULES = {
    "cod_cliente": {
        "2": "1",
        "3": "2",
        "4": "5",
        "5": "4",
        "6": "4",
        "1": "1",
        "01": None,
        "7-7": "1",
        "8": "nan",
    },
    "nom_cliente": {"Nandu Andino SA": "Ñandú Andino", "nan": "Sin nombre"},
    "nif": {"91": "90"},
}


def make_edge_case_rows(count: int = 900, seed: int = 5) -> list[dict]:
    """Sample rows from a small set of edge-case values, so that ties, zero-sum weights and blank keys all occur."""
    choice = random.Random(seed).choice
    text_values = {
        "oficina_ventas": ["Bogotá", "Bogotá", "Bogota.", "Bogotá", None],
        "tipologia": [
            "Hotel",
            "Pastelería",
            "Tienda de Barrio",
            "tienda",
            None,
            "",
            "nan",
            "東京",
            "Agente Comercial",
        ],
        "cod_cliente": ["1", "1", "１", "2", "3", "4", "01", None, "#"],
        "nom_cliente": [
            "Ñandú Andino S.A.",
            "Nandu Andino",
            "NANDU  ANDINO\tSAS",
            "Ñandú Andina",
            None,
            "ﬁno ½™",
        ],
        "nif": ["90", "9-0", "91", None, ""],
        "categoria": ["Té", "Te", "Café"],
        "marca": ["Uno", "Uno", "Uno®", "Dos", None],
        "mes": ["ENE", "ENE", "ENE.", "MAR", "NOV", "Ene", None],
    }
    amounts = [None, 0.0, -0.0, 100.0, 100.0, -100.0, 250.5, -0.5, 4000.0, 3e9]
    time_offsets = [
        timedelta(minutes=minutes) for minutes in (0, 30, 60, 1440, 1470, 100_000)
    ]
    time_offsets += [
        timedelta(minutes=90, microseconds=1),
        timedelta(hours=24, microseconds=1),
    ]
    rows = [
        row(
            choice(
                [
                    *KNOWN_SHEETS,
                    PURCHASE_SHEET,
                    STREET_SHEET,
                    STREET_SHEET,
                    "GC ",
                    "Notas",
                ]
            ),
            workbook_id=choice([1, 1, 1, 2, 3]),
            extracted_at=START_TIME + choice(time_offsets),
            marca_clave=choice([7, 7, 7, -8, None]),
            **{name: choice(values) for name, values in text_values.items()},
            **{name: choice(amounts) for name in MEASURES},
        )
        for _ in range(count)
    ]
    workbook_copy = [
        {**cells, "workbook_id": 4}
        for cells in reversed(rows)
        if cells["workbook_id"] == 2
    ]
    duplicates = [cells for cells in rows[:60] if cells["workbook_id"] != 2]
    nulls = dict.fromkeys((*DIMENSIONS, *MEASURES))
    return [
        *rows,
        *workbook_copy,
        *duplicates,
        purchase(workbook_id=5, **nulls),
        street(workbook_id=6, **nulls),
    ]
