"""Assertions that compare results as multisets of rows, with a tolerance for floating-point summation order."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfold.plans.statements import build_statement


def _group_by_exact_values(rows: Iterable[Sequence]) -> dict[tuple, list[tuple]]:
    groups = defaultdict(list)
    for row in rows:
        key = tuple(float if isinstance(value, float) else value for value in row)
        groups[key].append(tuple(value for value in row if isinstance(value, float)))
    return groups


def _all_close(first: tuple, second: tuple) -> bool:
    return all(
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
        or (math.isnan(a) and math.isnan(b))
        for a, b in zip(first, second)
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual_groups = _group_by_exact_values(actual)
    expected_groups = _group_by_exact_values(expected)
    extra = list(actual_groups.keys() - expected_groups.keys())
    missing = list(expected_groups.keys() - actual_groups.keys())
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected, as {extra[:2]}; {len(missing)} absent, as {missing[:2]}"
        )
    for key, float_rows in actual_groups.items():
        remaining = sorted(expected_groups[key])
        assert len(float_rows) == len(
            remaining
        ), f"{key} occurs {len(float_rows)} times, not {len(remaining)}"
        for values in sorted(float_rows):
            match_index = next(
                (
                    i
                    for i, candidate in enumerate(remaining)
                    if _all_close(values, candidate)
                ),
                None,
            )
            assert (
                match_index is not None
            ), f"{key} has {values}, not one of {remaining[:3]}"
            del remaining[match_index]


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(actual: DataFrame, expected: DataFrame) -> None:
    assert sorted(actual.columns) == sorted(expected.columns)
    assert_same_rows(to_tuples(actual), to_tuples(expected.select(*actual.columns)))


def run_statement(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(build_statement(name)).to_arrow_table()


def assert_matches_statement(actual: DataFrame, name: str, data_dir: str) -> None:
    actual_table = actual.toArrow()
    expected_table = run_statement(name, data_dir)
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual_table, expected_table)
    ]
    assert schemas[0] == schemas[1], schemas
    assert_same_rows(to_tuples(actual_table), to_tuples(expected_table))
