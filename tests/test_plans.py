"""Tests for properties of the executed physical plans that determine whether the jobs scale."""

import io
import re
from contextlib import redirect_stdout

import pytest

from tallyfold.operators import similarity
from tallyfold.operators.joins import null_safe_join
from tallyfold.operators.recode import rules_from_mapping
from tallyfold.operators.shares import share_of_group
from tallyfold.plans.allocation import variants
from tallyfold.plans.inputs import PipelineInputs
from tallyfold.plans.load import facts
from tallyfold.plans.load import queries as load
from tallyfold.plans.load.allocate import allocate_purchases
from tallyfold.plans.load.normalize import normalize_sheets
from tallyfold.plans.reporting import queries as reporting
from tallyfold.plans.steps import queries as steps
from tallyfold.schema import ALLOCATION_KEY
from tallyfold.sources.staging import stage
from tests.builders import purchase, sheet_rows, street


def get_executed_plan(df) -> str:
    df.toArrow()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


@pytest.fixture(autouse=True)
def full_plan_text(settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "100",
        }
    )


@pytest.fixture
def large_data_settings(settings):
    """Disable automatic broadcast joins and lower AQE thresholds so a few thousand rows count as skew."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


@pytest.fixture(scope="module")
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows share one allocation key."""
    df = sheet_rows(spark, [purchase(), street()]).selectExpr(
        "*", "explode(sequence(1, 30000)) AS copy"
    )
    skewed = df.drop("cod_cliente", "venta_neta_cop", "row_id").selectExpr(
        "*",
        "string(if(copy % 3 = 0, 0, copy % 500)) AS cod_cliente",
        "sqrt(copy) AS venta_neta_cop",
        "xxhash64(copy, sheet) AS row_id",
    )
    return stage(skewed.repartition(8), "hot")


def test_allocation_scans_purchases_once_and_prunes_street_columns(spark, data_dir):
    plan = get_executed_plan(load.allocate_purchases(spark, data_dir))
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "sheet_rows" in line
    ]
    assert sorted("nom_cliente" in scan for scan in scans) == [False, False, True]
    assert all(re.search(r"PushedFilters: \[[^]]*sheet", scan) for scan in scans)
    assert "BatchEvalPython" not in plan


def test_normalization_with_few_rules_shuffles_only_rules_and_avoids_single_partition(
    spark, data_dir
):
    plan = get_executed_plan(load.normalize_sheets(spark, data_dir))
    assert set(re.findall(r"Exchange hashpartitioning\((\w+)", plan)) == {"old_value"}
    assert "Coalesce 1" not in plan and "SinglePartition" not in plan


def test_build_facts_cleans_each_row_once(spark, data_dir, monkeypatch):
    plans = []

    def capture_plan_and_stage(rows, purpose):
        plans.append(get_executed_plan(rows))
        return stage(rows, purpose)

    monkeypatch.setattr(facts, "stage", capture_plan_and_stage)
    inputs = PipelineInputs(spark, data_dir)
    plans.append(
        get_executed_plan(
            facts.build_facts(inputs.normalized, stage(inputs.lookup, "lookup"))
        )
    )
    # One pass cleans the purchases, and another cleans the rows of all other sheets.
    assert "".join(plans).count("ArrowEvalPython") == 2


def test_fallback_resolves_levels_with_one_sort_and_no_fan_out(spark, monkeypatch):
    plans = []

    def capture_plan_and_stage(rows, purpose):
        plans.append(get_executed_plan(rows))
        return stage(rows, purpose)

    monkeypatch.setattr(variants, "stage", capture_plan_and_stage)
    allocated = variants.allocate_with_fallback(
        normalize_sheets(sheet_rows(spark, [purchase(), street()]))
    )
    (levels_plan,) = plans
    assert levels_plan.count("Sort [") == 1
    assert "Generate" not in levels_plan and "Join" not in levels_plan
    assert get_executed_plan(allocated).count("Join") == 1


def test_python_edit_distance_is_used_only_for_long_names(spark, monkeypatch):
    def fail_on_short_names(left, right):
        return 1 // (len(left) > 200)

    monkeypatch.setattr(similarity, "bounded_edit_distance", fail_on_short_names)
    names = spark.createDataFrame(
        [(prefix + suffix,) for prefix in ("ANDIN", "A" * 300) for suffix in "AO"],
        "text string",
    )
    assert [row.distance for row in similarity.find_similar_texts(names).collect()] == [
        1,
        1,
    ]


def test_unused_columns_are_not_cleaned_or_recoded(spark, data_dir):
    plan = get_executed_plan(steps.filter_sale_type(spark, data_dir))
    assert "nom_cliente" not in plan
    assert plan.count("Join") == 1


def test_wide_join_key_limits_hashed_columns_to_avoid_slow_planning(spark):
    join_key = [f"k{i}" for i in range(9)]
    df = spark.range(1).selectExpr(
        *(f"id + {i} AS {name}" for i, name in enumerate(join_key))
    )
    plan = get_executed_plan(null_safe_join(df, df.distinct(), join_key))
    assert (
        max(
            arguments.count("#")
            for arguments in re.findall(r"xxhash64\(([^)]*)\)", plan)
        )
        <= 3
    )


@pytest.mark.usefixtures("large_data_settings")
def test_file_content_is_not_joined_or_shuffled(spark, data_dir):
    plan = get_executed_plan(PipelineInputs(spark, data_dir).restored_files())
    assert "Join" not in plan
    assert "content" not in plan[plan.index("Exchange") :]


def test_top_customers_limit_is_applied_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(reporting.top_budget_shortfalls(spark, data_dir)),
    )


@pytest.mark.usefixtures("large_data_settings")
def test_allocation_respects_broadcast_threshold(spark, data_dir):
    plan = get_executed_plan(load.allocate_purchases(spark, data_dir))
    assert "Broadcast" not in plan
    assert "SinglePartition" not in plan
    assert set(re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ENSURE", plan)) == {
        "8"
    }


@pytest.mark.usefixtures("large_data_settings")
def test_hot_key_triggers_skew_join_in_shares_recoding_and_allocation(spark, hot_rows):
    dfs = (
        share_of_group(hot_rows, ALLOCATION_KEY, ["venta_neta_cop"]),
        normalize_sheets(
            hot_rows, rules_from_mapping(spark, {"cod_cliente": {"0": "1"}})
        ),
        allocate_purchases(normalize_sheets(hot_rows)),
    )
    for df in dfs:
        assert "SortMergeJoin(skew=true)" in get_executed_plan(df)


@pytest.mark.usefixtures("large_data_settings")
def test_key_with_many_identities_triggers_skew_handling_in_both_joins(spark, hot_rows):
    purchases = hot_rows.where("sheet = 'AC - Compras'").withColumn(
        "nom_cliente", hot_rows.row_id.cast("string")
    )
    df = purchases.drop("copy").unionByName(
        sheet_rows(spark, [street(str(code)) for code in range(500)])
    )
    plan = get_executed_plan(allocate_purchases(normalize_sheets(df)))
    assert plan.count("SortMergeJoin(skew=true)") == 2
    assert "Window" not in plan
