"""Outlet types of direct customers, and the outlet mix of agents."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfold.functions.months import month_number
from tallyfold.operators.hints import spread
from tallyfold.operators.joins import null_safe_join
from tallyfold.operators.running import running_totals
from tallyfold.operators.totals import sum_by, sum_by_cleaned_keys
from tallyfold.plans.load.normalize import normalize_totals, filter_by_sheets
from tallyfold.plans.reporting.agents import aggregate_monthly_outlet_sales
from tallyfold.schema import BLANK_TEXTS, DIRECT_SHEETS, PURCHASE_SHEET, STREET_SHEET
from tallyfold.sources.staging import stage, stage_with_metric

LAST_KNOWN_MONTH = 9

# Customers of a type are assumed to have shown every trait this often before any is counted.
_FEATURE_SMOOTHING = 0.1
_ASSUMED_FEATURE_COUNT = 100

# An agent's own street rows are pooled with this many rows of the mix of all agents.
_MIX_PRIOR_ROWS = 2


def _build_customer_features(rows: DataFrame) -> DataFrame:
    """Each direct customer's ``known_type`` and ``traits``: its sheet, format, group, categories and order sizes."""
    observations = filter_by_sheets(rows, DIRECT_SHEETS).selectExpr(
        "cod_cliente",
        """stack(6, 'type', tipologia, 'sheet', sheet, 'format', formato, 'group', agrupa_clientes,
                    'category', categoria, 'size', string(floor(log2(1 + abs(venta_neta_kg))))) AS (kind, value)""",
    )
    is_label = f"kind = 'type' AND value NOT IN {BLANK_TEXTS}"
    is_trait = f"kind <> 'type' AND value NOT IN {BLANK_TEXTS}"
    return (
        sum_by_cleaned_keys(
            observations, ("cod_cliente", "value"), ["kind"], n="count(*)"
        )
        .groupBy("cod_cliente")
        .agg(
            F.expr(
                f"min_by(value, (-n, value)) FILTER (WHERE {is_label}) AS known_type"
            ),
            # The trait that everyone shares makes every type a candidate for every customer.
            F.expr(
                f"array('customer') || collect_list(kind || ':' || value) FILTER (WHERE {is_trait}) AS traits"
            ),
        )
    )


def predict_outlet_type(rows: DataFrame) -> DataFrame:
    """Each direct customer's recorded outlet type, and the one that all other customers suggest.

    The model is naive Bayes, which consists of counts. Taking a customer's own counts out again gives
    an exact leave-one-out prediction from a single fit, so a label never vouches for itself.
    """
    customers = stage(_build_customer_features(rows), "traits").where(
        f"cod_cliente NOT IN {BLANK_TEXTS}"
    )
    model = (
        customers.where("known_type IS NOT NULL")
        .selectExpr("known_type AS candidate", "explode(traits) AS trait")
        .groupBy("candidate", "trait")
        .agg(F.expr("count(*) AS with_trait"))
        .selectExpr(
            "*",
            "max(with_trait) OVER (PARTITION BY candidate) AS type_customers",
            "sum(with_trait) OVER (PARTITION BY candidate) AS type_traits",
        )
    )
    # Partitioned by customer up front, the far more numerous scores are summed without a shuffle.
    traits = spread(customers, "cod_cliente").selectExpr(
        "*", "size(traits) AS n_traits", "explode(traits) AS trait"
    )
    own = "int(candidate <=> known_type)"
    prior = f"ln(max(type_customers - {own}))"
    support = f"sum(ln(1 + (with_trait - {own}) / {_FEATURE_SMOOTHING}D))"
    breadth = f"max(n_traits * ln({_ASSUMED_FEATURE_COUNT} + (type_traits - {own} * n_traits) / {_FEATURE_SMOOTHING}D))"
    return (
        null_safe_join(
            traits,
            stage(model, "model"),
            ["trait"],
            "left",
            also=f"type_customers > {own}",
        )
        .groupBy("cod_cliente", "known_type", "candidate")
        # Rounding keeps the order in which terms were added from deciding a tie.
        .agg(F.expr(f"round({prior} + {support} - {breadth}, 8) AS score"))
        .groupBy("cod_cliente", "known_type")
        .agg(
            F.expr(
                "min_by(candidate, (score IS NULL, -score, candidate)) AS predicted_type"
            )
        )
    )


def predict_outlet_mix(
    rows: DataFrame, rules: DataFrame, last_known_month: int = LAST_KNOWN_MONTH
) -> DataFrame:
    """The ``share`` of each outlet type in the later street sales of every agent that buys after ``last_known_month``.

    How often an agent sells to a type is steadier than the pesos of those few sales. So its row counts,
    pooled with a little of everyone's, are valued at each type's average sale.
    """
    past = aggregate_monthly_outlet_sales(rows).where(f"month_no <= {last_known_month}")
    history = stage(
        sum_by(past, ("cod_cliente", "tipologia"), ("pesos", "n_rows")), "history"
    )
    pooled = sum_by(history, ["tipologia"], ("pesos", "n_rows")).agg(
        F.expr(
            "struct(sum(n_rows) AS all_rows, collect_list((tipologia, pesos, n_rows)) AS types)"
        )
    )
    buyers = (
        normalize_totals(
            filter_by_sheets(rows, [PURCHASE_SHEET]),
            rules,
            ("cod_cliente", "mes"),
            ["venta_neta_cop"],
        )
        .where(month_number("mes") > last_known_month)
        .select("cod_cliente")
        .distinct()
    )
    options = (
        spread(buyers, "cod_cliente")
        .withColumn("pooled", pooled.scalar())
        .selectExpr("cod_cliente", "pooled.all_rows", "inline(pooled.types)")
    )
    own = history.selectExpr("cod_cliente", "tipologia", "n_rows AS own_rows")
    return (
        null_safe_join(options, own, ("cod_cliente", "tipologia"), "left")
        .selectExpr(
            "*",
            f"(coalesce(own_rows, 0) + {_MIX_PRIOR_ROWS} * n_rows / all_rows) * pesos / n_rows AS expected",
        )
        .selectExpr(
            "cod_cliente",
            "tipologia",
            "expected / sum(expected) OVER (PARTITION BY cod_cliente) AS share",
        )
    )


def _build_agent_profiles(rows: DataFrame, min_rows: int) -> DataFrame:
    """Each agent's ``n_rows`` and its ``profile``: the fields of a sparse vector with one axis per outlet type."""
    sold = filter_by_sheets(rows, [STREET_SHEET]).where("venta_neta_cop > 0")
    sales = sum_by_cleaned_keys(
        sold,
        ("cod_cliente", "tipologia"),
        pesos="sum(venta_neta_cop)",
        n_rows="count(*)",
    )
    sales = stage(sales, "outlet-sales")
    axes = running_totals(
        sales.select("tipologia").distinct(), [], ["tipologia"], axis=F.lit(1)
    )
    shares = "transform(mix.pesos, pesos -> pesos / total)"
    return (
        null_safe_join(sales, axes, ["tipologia"])
        .groupBy("cod_cliente", "axis_total")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("array_sort(collect_list((int(axis - 1) AS axis, pesos))) AS mix"),
        )
        .where(f"n_rows >= {min_rows}")
        .selectExpr(
            "*", "aggregate(mix.pesos, 0D, (total, pesos) -> total + pesos) AS total"
        )
        .selectExpr(
            "cod_cliente",
            "n_rows",
            f"struct(0 AS type, axis_total AS size, mix.axis AS indices, {shares} AS values) AS profile",
        )
    )


def cluster_agents(
    rows: DataFrame,
    segments: int = 5,
    min_rows: int = 20,
    restarts: int = 6,
    partitions: int = 8,
) -> DataFrame:
    """A ``segment`` for every agent with enough street rows, by k-means on its outlet mix.

    There are no more segments than distinct profiles. k-means can settle in a poor optimum, so the best of
    several seeded runs is kept. Seeding samples by position, so runs agree if they use the same ``partitions``.
    """
    profiles, distinct = stage_with_metric(
        _build_agent_profiles(rows, min_rows), "profiles", F.count_distinct("profile")
    )
    segments = min(segments, distinct)
    if segments < 2:
        return profiles.selectExpr("cod_cliente", "n_rows", "0 AS segment")
    # SQL has no constructor for sparse vectors, but it can parse one.
    parsed = F.from_json(
        F.to_json(F.struct("profile")), StructType().add("profile", VectorUDT())
    )
    points = (
        profiles.repartition(partitions, "cod_cliente")
        .sortWithinPartitions("cod_cliente")
        .select("cod_cliente", "n_rows", parsed["profile"].alias("features"))
        .checkpoint()
    )

    def fit(seed: int) -> KMeansModel:
        # Each seeding step finds a further profile or more, so this many find one for every segment.
        return KMeans(
            k=segments, seed=seed, initSteps=segments, maxIter=100, tol=1e-5
        ).fit(points)

    with ThreadPoolExecutor(restarts) as pool:
        best = min(
            pool.map(fit, range(restarts)),
            key=lambda model: round(model.summary.trainingCost, 9),
        )
    return best.transform(points).selectExpr(
        "cod_cliente", "n_rows", "prediction AS segment"
    )
