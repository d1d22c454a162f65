"""Tests for estimates and models against exact results and simple baselines on held-out data."""

from collections import Counter
from itertools import chain, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyfold.operators.recode import rules_from_mapping
from tallyfold.plans.estimates import queries as estimates
from tallyfold.plans.estimates import sketches
from tallyfold.plans.identity import queries as identity
from tallyfold.plans.identity.suggestions import suggest_recode_rules
from tallyfold.plans.inputs import PipelineInputs
from tallyfold.plans.models import outlets, sales
from tallyfold.plans.models import queries as models
from tallyfold.plans.reporting import queries as reporting
from tallyfold.plans.reporting.variance import SLICE_DIMENSIONS, explain_budget_variance
from tallyfold.schema import BLANK_TEXTS, MONTHS
from tests.builders import cleaned, purchase, sheet_rows, street
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    to_tuples,
    run_statement,
)


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return PipelineInputs(spark, data_dir)


@pytest.fixture(scope="module")
def rows(data_dir) -> pd.DataFrame:
    pdf = run_statement("cleaned_rows", data_dir).to_pandas()
    return pdf.assign(
        month_no=pdf.mes.map({label: number for number, label in enumerate(MONTHS, 1)})
    )


@pytest.fixture(scope="module")
def street_sales(rows) -> pd.DataFrame:
    return rows[(rows.tipo_venta == "Calle") & (rows.venta_neta_cop > 0)]


@pytest.fixture(scope="module")
def in_last_quarter(inputs):
    labels = [row.mes for row in inputs.sheet_rows.select("mes").distinct().collect()]
    return F.col("mes").isin(
        [label for label in labels if cleaned(label) in MONTHS[9:]]
    )


def commonest(values) -> str:
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def compute_outlet_mixes(sales_pdf: pd.DataFrame) -> pd.DataFrame:
    revenue = sales_pdf.pivot_table(
        "venta_neta_cop", "cod_cliente", "tipologia", "sum", fill_value=0
    )
    return revenue.div(revenue.sum(axis=1), axis=0)


def test_customer_reach_is_exact_at_low_cardinality(spark, data_dir, rows):
    sales_pdf = rows[
        (rows.tipo_venta != "Calle")
        & (rows.venta_neta_cop > 0)
        & ~rows.cod_cliente.isin(BLANK_TEXTS)
    ]
    rollup = pd.concat([sales_pdf, sales_pdf.assign(oficina_ventas="*")]).groupby(
        ["marca", "oficina_ventas"]
    )
    expected = (
        rollup.cod_cliente.agg(["size", "nunique"])
        .reset_index()
        .itertuples(index=False, name=None)
    )
    assert sorted(
        to_tuples(estimates.approx_customer_reach(spark, data_dir).fillna("*"))
    ) == sorted(expected)


def make_customers(spark, num_rows: int, code_expr: str):
    constants = (
        "'GC' AS sheet",
        "'M' AS marca",
        "'O' AS oficina_ventas",
        "1D AS venta_neta_cop",
    )
    return spark.range(num_rows).selectExpr(
        f"string({code_expr}) AS cod_cliente", *constants
    )


def test_high_cardinality_reach_is_within_tolerance_and_ignores_duplicates(spark):
    initial = sketches.build_reach_sketches(make_customers(spark, 100_000, "id"))
    reloaded = sketches.build_reach_sketches(make_customers(spark, 30_000, "3 * id"))
    before, after = (
        sketches.estimate_customer_reach(df).first().customers
        for df in (initial, initial.union(reloaded))
    )
    assert before == after == pytest.approx(100_000, rel=0.04)


def test_finds_frequent_customers_when_cardinality_exceeds_sketch_capacity(spark):
    code_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 1500 IN (1, 2, 4) THEN 1 WHEN id % 1500 = 5 THEN 2 ELSE id END"
    counts = dict(
        to_tuples(
            sketches.find_frequent_customers(
                make_customers(spark, 450_000, code_expr)
            ).drop("total_rows")
        )
    )
    assert counts == {
        "0": pytest.approx(150_000, abs=450),
        "1": pytest.approx(900, abs=450),
    }


def test_frequent_customer_counts_are_within_error_bounds(spark, data_dir, rows):
    counts = rows.cod_cliente.value_counts()
    margin = 0.001 * len(rows)
    result = (
        estimates.approx_heavy_customers(spark, data_dir)
        .toPandas()
        .set_index("cod_cliente")
    )
    assert (
        set(counts[counts >= 2 * margin].index)
        <= set(result.index)
        <= set(counts[counts >= margin].index)
    )
    assert ((result.estimated_rows - counts[result.index]).abs() <= margin).all()
    assert (result.total_rows == len(rows)).all()


def test_price_quantiles_are_observed_prices_within_rank_error(spark, data_dir, rows):
    sales_pdf = rows[(rows.venta_neta_cop > 0) & (rows.venta_neta_kg > 0)]
    groups = (sales_pdf.venta_neta_cop / sales_pdf.venta_neta_kg).groupby(
        [sales_pdf.sheet, sales_pdf.categoria]
    )
    result = to_tuples(estimates.approx_price_quantiles(spark, data_dir))
    assert len(result) == groups.ngroups
    for sheet, category, count, *quantiles in result:
        prices = np.sort(groups.get_group((sheet, category)))
        assert count == len(prices)
        for probability, price in zip((0.05, 0.5, 0.95), quantiles):
            assert (
                np.abs(np.flatnonzero(prices == price) + 1 - probability * count).min()
                <= 1 + 0.005 * count
            )


def test_outlet_type_prediction_beats_format_baseline_without_label_leakage(
    spark, data_dir, inputs, rows
):
    direct = rows[(rows.tipo_venta == "Compañia") & ~rows.cod_cliente.isin(BLANK_TEXTS)]
    labels = (
        direct[~direct.tipologia.isin(BLANK_TEXTS)]
        .groupby("cod_cliente")
        .tipologia.agg(commonest)
    )
    formats = direct.groupby("cod_cliente").formato.agg(commonest)[labels.index]
    baseline_predictions = [
        commonest(labels[formats == formats[code]].drop(code)) for code in labels.index
    ]
    baseline_accuracy = (labels == baseline_predictions).mean()

    result = (
        models.predict_outlet_type(spark, data_dir).toPandas().set_index("cod_cliente")
    )
    assert set(result.index) == set(direct.cod_cliente)
    assert result.known_type.dropna().to_dict() == labels.to_dict()
    assert result.predicted_type.isin(labels).all()
    assert (
        result.predicted_type[labels.index] == labels
    ).mean() > baseline_accuracy + 0.1

    code = labels.index[len(labels) // 2]
    relabelled = inputs.sheet_rows.withColumn(
        "tipologia", F.expr(f"if(cod_cliente = '{code}', 'Faro', tipologia)")
    )
    prediction = (
        outlets.predict_outlet_type(relabelled)
        .where(F.col("cod_cliente") == code)
        .first()
    )
    assert (prediction.known_type, prediction.predicted_type) == (
        "Faro",
        result.predicted_type[code],
    )


def test_outlet_mix_beats_pooled_baseline_without_holdout_leakage(
    spark, data_dir, inputs, street_sales, in_last_quarter
):
    result = models.predict_outlet_mix(spark, data_dir)
    predicted = result.toPandas().pivot(
        index="cod_cliente", columns="tipologia", values="share"
    )
    pooled = compute_outlet_mixes(
        street_sales[street_sales.month_no <= 9].assign(cod_cliente="all")
    ).loc["all"]
    assert list(predicted.columns) == list(pooled.index)
    purchases = (
        run_statement("normalize_sheets", data_dir)
        .to_pandas()
        .query("tipo_venta == 'Compra'")
    )
    assert set(predicted.index) == set(
        purchases[purchases.mes.isin(MONTHS[9:])].cod_cliente
    )
    assert (predicted >= 0).all().all() and np.allclose(predicted.sum(axis=1), 1)

    actual = compute_outlet_mixes(street_sales[street_sales.month_no > 9])
    actual = actual[actual.index.isin(predicted.index)].reindex(
        columns=actual.columns.union(pooled.index), fill_value=0
    )
    error = (
        actual.sub(predicted.loc[actual.index], fill_value=0).abs().sum(axis=1).mean()
    )
    assert (
        error
        < 0.8
        * (actual - pooled.reindex(actual.columns, fill_value=0))
        .abs()
        .sum(axis=1)
        .mean()
    )

    masked = inputs.sheet_rows.withColumn(
        "tipologia", F.when(in_last_quarter, "Faro").otherwise(F.col("tipologia"))
    )
    assert_same_table(outlets.predict_outlet_mix(masked, inputs.recode_rules), result)


def test_forecast_beats_budget_baseline_without_holdout_leakage(
    spark, data_dir, inputs, in_last_quarter
):
    result = models.forecast_last_quarter(spark, data_dir)
    pdf = result.toPandas()
    assert (pdf.forecast_cop >= 0).all()
    assert (pdf.forecast_cop - pdf.actual_cop).abs().sum() < 0.6 * (
        pdf.budget_cop - pdf.actual_cop
    ).abs().sum()

    masked = inputs.sheet_rows.withColumn(
        "venta_neta_cop", F.when(~in_last_quarter, F.col("venta_neta_cop"))
    )
    assert_same_table(
        sales.forecast_sales(masked).drop("actual_cop"), result.drop("actual_cop")
    )


def test_forecast_reports_actual_sales_and_budget_per_group(spark, data_dir, rows):
    group_columns = ["oficina_ventas", "categoria", "month_no"]
    last_quarter = rows[(rows.tipo_venta != "Calle") & (rows.month_no > 9)].astype(
        {"month_no": int}
    )
    expected = (
        last_quarter.groupby(group_columns)[["venta_neta_cop", "ppto_neto_cop"]]
        .sum()
        .reset_index()
    )
    result = models.forecast_last_quarter(spark, data_dir).select(
        *group_columns, "actual_cop", "budget_cop"
    )
    assert_same_rows(to_tuples(result), expected.itertuples(index=False, name=None))


def test_kilo_imputation_beats_category_median_price_baseline(
    spark, data_dir, street_sales
):
    result = models.impute_missing_kilos(spark, data_dir).toPandas().set_index("row_id")
    assert sorted(result.index) == sorted(street_sales.row_id)
    assert (np.isfinite(result.estimated_kg) & (result.estimated_kg > 0)).all()
    observed = street_sales[street_sales.venta_neta_kg > 0]
    prices = observed.venta_neta_cop / observed.venta_neta_kg
    baseline_error = (
        (prices / prices.groupby(observed.categoria).transform("median") - 1)
        .abs()
        .median()
    )
    assert (
        result.estimated_kg / result.known_kg - 1
    ).abs().median() < 0.7 * baseline_error


def test_kilo_imputation_excludes_own_row_and_handles_unseen_products(spark):
    rows = [street(cop=100, kg=1_000), street(cop=100, kg=10), street(cop=300, kg=30)]
    rows.append(street(kg=None, categoria="Nueva"))
    estimated = {
        row_id: kilos
        for row_id, _, kilos in to_tuples(sales.impute_kilos(sheet_rows(spark, rows)))
    }
    assert estimated[1] == pytest.approx(10, rel=1e-3)
    assert estimated[4] > 0


def test_clustering_is_deterministic_with_cost_close_to_reference_k_means(
    spark, data_dir, street_sales
):
    runs = [
        models.cluster_agents(spark, data_dir)
        .toPandas()
        .set_index("cod_cliente")
        .sort_index()
        for _ in range(2)
    ]
    assert runs[0].equals(runs[1])
    counts = street_sales.cod_cliente.value_counts()
    assert runs[0].n_rows.to_dict() == counts[counts >= 20].to_dict()
    points = compute_outlet_mixes(street_sales).loc[runs[0].index].to_numpy()
    segments = runs[0].segment.to_numpy()

    def compute_squared_distances(assignment):
        centroids = np.array(
            [
                points[assignment == segment].mean(axis=0)
                for segment in np.unique(assignment)
            ]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_k_means_cost(seed):
        assignment = np.random.default_rng(seed).permutation(len(points)) % 5
        for _ in range(100):
            assignment = compute_squared_distances(assignment).argmin(axis=1)
        return compute_squared_distances(assignment).min(axis=1).sum()

    assert set(segments) == set(range(5))
    assert (compute_squared_distances(segments).argmin(axis=1) == segments).all()
    assert compute_squared_distances(segments).min(axis=1).sum() <= 1.1 * min(
        map(compute_k_means_cost, range(10))
    )


def test_rare_outlet_types_remain_separate_features_at_high_cardinality(spark):
    background = [
        street(f"c{number}", f"Type {number}")
        for number in range(1100)
        for _ in range(13)
    ]
    agents = [street(str(code), f"Rare {code % 5}", cop=1e6) for code in range(60)]
    padding = [street(str(code), cop=1) for code in range(60) for _ in range(19)]
    result = outlets.cluster_agents(
        sheet_rows(spark, background + agents + padding)
    ).collect()
    assert (
        len({row.segment for row in result})
        == len({(int(row.cod_cliente) % 5, row.segment) for row in result})
        == 5
    )


@pytest.mark.parametrize(
    "outlets_of_agents", ["", "AA", "AB", "ABC", "ABCD", "ABABABC"]
)
def test_one_segment_per_profile_when_fewer_profiles_than_clusters(
    spark, outlets_of_agents
):
    rows = [
        street(f"{outlet}{code}", outlet)
        for code, outlet in enumerate(outlets_of_agents)
    ] * 20
    result = outlets.cluster_agents(
        sheet_rows(spark, [*rows, purchase()]), restarts=2
    ).collect()
    assert len(result) == len(outlets_of_agents)
    segments = {(row.cod_cliente[0], row.segment) for row in result}
    assert sorted(segment for _, segment in segments) == list(
        range(len(set(outlets_of_agents)))
    )


def test_suggestions_recover_held_out_rules(inputs, rows):
    rules = inputs.recode_rules.toPandas()
    agents = set(rows[rows.tipo_venta != "Compañia"].cod_cliente)
    active = rules[
        rules.old_value.isin(agents)
        & rules.new_value.isin(agents)
        & (rules.old_value != rules.new_value)
    ]
    held_out = dict(
        active.sort_values("old_value")[["old_value", "new_value"]].to_numpy()[::4]
    )
    training_rules = inputs.recode_rules.where(~F.col("old_value").isin(*held_out))

    suggested = dict(
        to_tuples(
            suggest_recode_rules(inputs.sheet_rows, training_rules).select(
                "old_value", "new_value"
            )
        )
    )
    assert (
        sum(suggested.get(old) == new for old, new in held_out.items())
        >= 0.6 * len(held_out)
        > 0
    )
    assert len(suggested) <= 3 * len(held_out)
    assert not set(suggested) & (set(rules.old_value) - set(held_out))


def test_suggests_unambiguous_code_change_without_training_rules(spark, inputs):
    agents = ((purchase, "1"), (street, "2"))
    rows = [
        make_row(code, mes=month, nif=code, nom_cliente=code)
        for month in MONTHS
        for make_row, code in agents
    ]
    suggested = suggest_recode_rules(
        sheet_rows(spark, rows), inputs.recode_rules.limit(0)
    )
    assert to_tuples(suggested.select("column_name", "old_value", "new_value")) == [
        ("cod_cliente", "1", "2")
    ]


def test_larger_customer_with_same_name_does_not_weaken_true_match(spark):
    def make_code_change_rows(old: str, new: str) -> list[dict]:
        agents = ((purchase, old), (street, new))
        return [
            make_row(code, mes=month, marca=old, nif=old, nom_cliente=old)
            for month in MONTHS
            for make_row, code in agents
        ]

    def make_same_name_rows(old: str) -> list[dict]:
        return [street(f"large{old}", marca=old, nif=old, nom_cliente=old)] * 50

    df = sheet_rows(
        spark,
        [
            row
            for old in "1234"
            for row in make_code_change_rows(old, f"new{old}")
            + make_same_name_rows(old)
        ],
    )
    for known_codes, expected_weight in (("", 0), ("2", 1 / 6), ("234", 3 / 8)):
        rules = rules_from_mapping(
            spark, {"cod_cliente": {old: f"new{old}" for old in known_codes}}
        )
        result = suggest_recode_rules(df, rules).where("old_value = '1'").first()
        assert (
            (result.new_value, result.keys_resold_by_new) == ("new1", 12)
            and result.same_tax_id
            and result.same_name
        )
        assert result.model_weight == pytest.approx(expected_weight)


def test_suggestion_query_returns_only_agents_without_existing_rules(
    spark, data_dir, inputs, rows
):
    result = identity.suggest_recode_rules(spark, data_dir).toPandas()
    assert result.old_value.is_unique and result.score.between(0.5, 1).all()
    assert set(result.old_value) <= set(rows[rows.tipo_venta == "Compra"].cod_cliente)
    assert set(result.new_value) <= set(rows[rows.tipo_venta == "Calle"].cod_cliente)
    assert not set(result.old_value) & set(inputs.recode_rules.toPandas().old_value)


def explain(spark, sales_fn, num_slices: int) -> list[dict]:
    """Return each variance step's slice filters, for rows with a budget of 100 and sales of ``sales_fn(row)``."""
    columns = list(chain(*SLICE_DIMENSIONS))
    values = (
        "ABCD",
        ["Tienda", "Hotel", None],
        "S",
        "opqrstuv",
        "X",
        "lm",
        ["uno", "dos", "tres"],
        MONTHS[:6],
    )
    pdf = pd.DataFrame(product(*values), columns=columns).assign(
        tipo_venta="Compañia", ppto_neto_cop=100.0
    )
    facts = spark.createDataFrame(
        pdf.assign(venta_neta_cop=[float(sales_fn(row)) for row in pdf.itertuples()])
    )
    findings = explain_budget_variance(facts, num_slices).orderBy("step").collect()
    return [
        {name: finding[name] for name in columns if finding[name] is not None}
        for finding in findings
    ]


def test_finds_injected_shortfalls_in_order_despite_outlier(spark):
    def compute_sales(row):
        amount = (
            100
            - 40 * (row.categoria == "q")
            - 30 * (row.oficina_ventas == "C" and row.mes == "MAR")
        )
        return amount if row.Index else 100_000

    assert explain(spark, compute_sales, 2) == [
        {},
        {"categoria": "q"},
        {"oficina_ventas": "C", "mes": "MAR"},
    ]


@pytest.mark.parametrize(
    "planted",
    [
        {"marca": "dos"},
        {
            "sector": "S",
            "categoria": "p",
            "sub_categoria": "X",
            "linea": "m",
            "marca": "uno",
        },
        {"oficina_ventas": "B", "canal": "Hotel", "categoria": "r", "mes": "ABR"},
    ],
)
def test_finds_shortfall_at_any_product_level_and_across_all_dimensions(spark, planted):
    def compute_sales(row):
        return (
            50
            if all(getattr(row, name) == value for name, value in planted.items())
            else 100
        )

    assert explain(spark, compute_sales, 1) == [{}, planted]


def test_variance_query_gaps_match_slice_totals(spark, data_dir):
    company = (
        run_statement("consolidate", data_dir)
        .to_pandas()
        .query("tipo_venta != 'Calle'")
        .fillna("(unassigned)")
    )
    findings = reporting.explain_budget_variance(spark, data_dir).collect()
    assert [finding.step for finding in findings] == list(range(6))
    for finding in findings:
        filters = {
            name: finding[name]
            for name in chain(*SLICE_DIMENSIONS)
            if finding[name] is not None
        }
        slice_pdf = company[
            (company[list(filters)] == pd.Series(filters, dtype=object)).all(axis=1)
        ]
        assert finding.gap_cop == pytest.approx(
            slice_pdf.venta_neta_cop.sum() - slice_pdf.ppto_neto_cop.sum()
        )
