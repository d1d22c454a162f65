from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import NumericType, StringType

from tallyfold.functions.fingerprints import fingerprint
from tallyfold.operators.columns import (
    cast_columns,
    clean_text_columns,
    drop_columns,
    fill_measures,
    rename_columns,
    select_by_type,
    split_measures,
)
from tallyfold.operators.combine import union_align
from tallyfold.operators.joins import null_safe_join, lookup_enrich, join_with_suffixes
from tallyfold.operators.recode import RULES_SCHEMA, recode_values, rules_from_mapping
from tallyfold.operators.shares import allocate_proportionally, share_of_group
from tallyfold.operators.totals import sum_by_dimensions, column_totals, unpivot_totals
from tests.comparing import assert_same_rows, to_tuples

NAN = float("nan")


def test_renames_match_exact_names_and_do_not_chain(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], ["a", "b", "A", "Venta $.x"])
    renamed = rename_columns(
        df, {"a": "b", "b": "c", "Venta $.x": "venta", "absent": "z"}
    )
    assert renamed.first().asDict() == {"b": 1, "c": 2, "A": 3, "venta": 4}


def test_columns_renamed_to_same_target_coalesce_left_to_right(spark):
    df = spark.createDataFrame([("x", "y"), (None, "y")], ["Línea", "Linea"])
    assert to_tuples(rename_columns(df, {"Línea": "linea", "Linea": "linea"})) == [
        ("x",),
        ("y",),
    ]


def test_cast_to_string_formats_whole_numbers_as_integers(spark):
    df = spark.createDataFrame(
        [(7.0000001e7,), (-3.0,), (1e20,), (2.5,), (None,)], "code double"
    )
    codes = [code for (code,) in to_tuples(cast_columns(df, {"code": "string"}))]
    assert codes == ["70000001", "-3", "1" + "0" * 20, "2.5", None]


@pytest.mark.parametrize(
    ("operation", "columns"),
    [(cast_columns, {"nif": "string"}), (drop_columns, ["nif"])],
)
def test_missing_column_raises_with_column_name(spark, operation, columns):
    with pytest.raises(ValueError, match="nif"):
        operation(spark.range(1), columns)


def test_selects_columns_by_type(spark):
    df = spark.createDataFrame(
        [("a", 1, 2.0, True)], "text string, whole int, amount double, flag boolean"
    )
    assert select_by_type(df, StringType).columns == ["text"]
    assert select_by_type(df, NumericType).columns == ["whole", "amount"]
    assert [
        split_df.columns
        for split_df in split_measures(df.drop("flag"), ["whole"], ["amount"])
    ] == [
        ["text", "whole"],
        ["text", "amount"],
    ]


def test_handles_special_characters_in_column_names(spark):
    df = spark.createDataFrame(
        [("é.", NAN), ("e", 2.0), (None, None)], ["Tipo / Seg. `3`", "Venta.$"]
    )
    aggregated = sum_by_dimensions(fill_measures(clean_text_columns(df)))
    assert aggregated.columns == df.columns
    assert_same_rows(to_tuples(aggregated), [("e", 2.0), ("nan", 0.0)])


def test_recode_does_not_chain_rules_and_ignores_null_targets(spark):
    rules = rules_from_mapping(
        spark, {"code": {"a": "b", "b": "c", "d": None}, "name": {"a": "Ñ."}}
    )
    df = spark.createDataFrame(
        [(value, value) for value in ("a", "b", "d", "A", None)],
        "code string, name string",
    )
    recoded = recode_values(df, rules, ["code", "name"])
    assert_same_rows(
        to_tuples(recoded),
        [("b", "Ñ."), ("c", "b"), ("d", "d"), ("A", "A"), (None, None)],
    )


def test_recode_allows_duplicate_rules_and_rejects_conflicting_rules(spark):
    df = spark.createDataFrame([("a",)], "code string")
    duplicate_rules = spark.createDataFrame([("code", "a", "b")] * 2, RULES_SCHEMA)
    assert to_tuples(recode_values(df, duplicate_rules, ["code"])) == [("b",)]
    conflicting_rules = spark.createDataFrame(
        [("code", "a", "b"), ("code", "a", "c")], RULES_SCHEMA
    )
    with pytest.raises(SparkRuntimeException, match="code"):
        recode_values(df, conflicting_rules, ["code"]).collect()


def test_lookup_fans_out_duplicate_keys_and_leaves_unmatched_rows_null(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "key string")
    lookup_df = spark.createDataFrame(
        [("a", 1), ("a", 2), (None, 3)], "key string, entry int"
    )
    assert_same_rows(
        to_tuples(lookup_enrich(df, lookup_df, ["key"])),
        [("a", 1), ("a", 2), ("b", None), (None, 3)],
    )


def test_join_adds_suffixes_to_overlapping_columns(spark):
    left = spark.createDataFrame([(1, 2, 3), (9, 9, 9)], ["key", "amount", "only_left"])
    joined = join_with_suffixes(
        left, spark.createDataFrame([(1, 4)], ["key", "amount"]), ["key"], ("_l", "_r")
    )
    assert [row.asDict() for row in joined.collect()] == [
        {"key": 1, "amount_l": 2, "only_left": 3, "amount_r": 4}
    ]


def test_mismatched_join_key_types_raise(spark):
    with pytest.raises(TypeError, match="id"):
        null_safe_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


def test_union_fills_missing_measures_with_zero(spark):
    sales = spark.createDataFrame([("a", 1.0)], "key string, sales double")
    discounts = spark.createDataFrame([(2.0, "a")], "discount double, key string")
    assert to_tuples(union_align([sales, discounts])) == [
        ("a", 1.0, 0.0),
        ("a", 0.0, 2.0),
    ]


def test_all_null_column_totals_zero_but_unpivot_preserves_null(spark):
    df = spark.createDataFrame([("x", 2, None)], "key string, some int, none double")
    assert_same_rows(to_tuples(column_totals(df)), [("SOME", 2.0, 1), ("NONE", 0.0, 0)])
    assert to_tuples(unpivot_totals(df, ["key"], ["none"])) == [("x", "NONE", None)]


def test_shares_include_negative_weights_and_null_keys(spark):
    weights = [
        ("a", 3.0),
        ("a", -1.0),
        ("b", 5.0),
        ("b", -5.0),
        (None, 1.0),
        (None, None),
        (None, NAN),
    ]
    shares = share_of_group(
        spark.createDataFrame(weights, "key string, w double"), ["key"], ["w"]
    ).drop("w")
    expected = [
        ("a", 2, 1.5),
        ("a", 2, -0.5),
        *[("b", 2, 0.0)] * 2,
        (None, 3, 1.0),
        *[(None, 3, 0.0)] * 2,
    ]
    assert_same_rows(to_tuples(shares), expected)


def test_decimal_weights_cancel_exactly(spark):
    df = spark.createDataFrame(
        [(1, Decimal(w)) for w in ("0.1", "0.2", "-0.3")], "key int, w decimal(38, 6)"
    )
    assert [row.share_w for row in share_of_group(df, ["key"], ["w"]).collect()] == [
        0.0
    ] * 3


def test_amounts_are_summed_per_key_before_allocation(spark):
    weights = spark.createDataFrame([(1, 1.0), (1, 3.0), (2, 1.0)], "key int, w double")
    amounts = spark.createDataFrame(
        [(1, 60.0), (1, 40.0), (3, 5.0)], "key int, amount double"
    )
    allocated = allocate_proportionally(weights, amounts, ["key"], "w", "amount")
    assert_same_rows(to_tuples(allocated), [(1, 1.0, 0.25, 25.0), (1, 3.0, 0.75, 75.0)])


def test_fingerprints_distinguish_nulls_and_column_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        (None, None),
        ("", ""),
        ("ab", "c"),
        ("a", "bc"),
    ]
    df = spark.createDataFrame(rows * 2, "first string, second string")
    assert df.select(*fingerprint(df.columns)).distinct().count() == len(rows)
