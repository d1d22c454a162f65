"""Suggest recode rules for agent codes that appear to have been replaced.

When an agent's code changes, its purchases often stay under the old code while its street sales move to
the new one. The old code then has purchases without street sales on the same keys where the new code has
street sales without purchases. A matching tax ID or name is additional evidence. Existing rules provide
the training labels used to weight these features.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.graphs import resolve_chains
from tallyfold.operators.joins import null_safe_join
from tallyfold.operators.shares import attach_group_totals
from tallyfold.plans.identity.customers import not_blank
from tallyfold.plans.load.normalize import filter_by_sheets, standardize
from tallyfold.schema import AGENT_SHEETS, ALLOCATION_KEY, PURCHASE_SHEET
from tallyfold.sources.staging import stage

# Number of minority-class examples (positive or unlabeled) at which the model and the prior have equal weight.
PRIOR_EXAMPLES = 5

_KEY_WITHOUT_CUSTOMER = tuple(name for name in ALLOCATION_KEY if name != "cod_cliente")
_BLOCKING_KEY = ("kind", "trace")
_FEATURES = (
    "ln((handed_over + 0.5) / (unsold_places + 1))",
    "ln((handed_over + 0.5) / (most_handed_over + 1))",
    "ln((unsold_places + 0.5) / (places + 1))",
    "ln((street_rows + 1) / (places + 1))",
    "ln(1 + handed_over)",
    "double(same_tax_id)",
    "double(same_name)",
)
# Heuristic prior, based on the share of the old code's purchase keys that the new code resold under.
_PRIOR_SCORE = "(handed_over + int(same_tax_id) + int(same_name)) / (places + 2)"


def _traces(rows: DataFrame) -> DataFrame:
    """Count purchase and resale rows per agent code and blocking key.

    A blocking key is the hash of a place (workbook, office, product and month), a tax ID or a name.
    """
    agent_keys = standardize(filter_by_sheets(rows, AGENT_SHEETS)).selectExpr(
        "cod_cliente AS code",
        f"sheet = '{PURCHASE_SHEET}' AS is_purchase",
        f"""stack(3, 'place', xxhash64({', '.join(_KEY_WITHOUT_CUSTOMER)}),
                     'tax_id', if({not_blank(['nif'])}, xxhash64(nif), NULL),
                     'name', if({not_blank(['nom_cliente'])}, xxhash64(upper(nom_cliente)), NULL)) AS (kind, trace)""",
    )
    return agent_keys.groupBy("kind", "trace", "code").agg(
        F.expr("count_if(is_purchase) AS bought"),
        F.expr("count_if(NOT is_purchase) AS resold"),
    )


def _generate_candidate_pairs(code_keys: DataFrame) -> DataFrame:
    """Pair each old code with the new code that has the most resale rows in each of its blocks.

    This yields at most one pair per old code and blocking key, regardless of block size.
    """
    top_resellers = (
        code_keys.where("NOT is_old")
        .groupBy(*_BLOCKING_KEY)
        .agg(F.expr("max_by(code, (resold, code)) AS new_value"))
    )
    pairs = null_safe_join(
        code_keys.where("is_old"), top_resellers, _BLOCKING_KEY
    ).selectExpr("code AS old_value", "new_value")
    return pairs.where("old_value <> new_value").distinct()


def _shared_blocking_keys(pairs: DataFrame, code_keys: DataFrame) -> DataFrame:
    """Return all blocking keys shared by each pair, including those where the new code is not the top reseller.

    Expand the code with fewer keys and semi-join against the other, so that a large agent's keys are not
    repeated for each of the many small agents it is paired with.
    """
    key_counts = code_keys.groupBy("code", "is_old").count()
    for side, condition in (("old", "is_old"), ("new", "NOT is_old")):
        side_counts = key_counts.where(condition).selectExpr(
            f"code AS {side}_value", f"count AS {side}_traces"
        )
        pairs = null_safe_join(pairs, side_counts, [f"{side}_value"])
    code = F.expr("if(is_old, old_value, new_value)")
    smaller_side = pairs.withColumn(
        "is_old", F.expr("old_traces <= new_traces")
    ).withColumn("code", code)
    probe_keys = null_safe_join(smaller_side, code_keys, ("code", "is_old")).withColumn(
        "is_old", ~F.col("is_old")
    )
    return null_safe_join(
        probe_keys.withColumn("code", code),
        code_keys,
        ("code", "is_old", *_BLOCKING_KEY),
        "left_semi",
    )


def _build_candidate_features(blocking_keys: DataFrame) -> DataFrame:
    """Build candidate pairs of old and new codes with their match features."""
    is_place = "kind = 'place'"
    old_filter = f"bought > 0 AND (resold = 0 OR NOT {is_place})"
    new_filter = f"resold > 0 AND (bought = 0 OR NOT {is_place})"
    code_keys = blocking_keys.selectExpr(
        "*", "explode(array(true, false)) AS is_old"
    ).where(f"if(is_old, {old_filter}, {new_filter})")
    pair_features = (
        _shared_blocking_keys(_generate_candidate_pairs(code_keys), code_keys)
        .groupBy("old_value", "new_value")
        .agg(
            F.expr(f"count_if({is_place}) AS handed_over"),
            F.expr("bool_or(kind = 'tax_id') AS same_tax_id"),
            F.expr("bool_or(kind = 'name') AS same_name"),
        )
    )
    pair_features = stage(pair_features, "evidence")
    activity = (
        blocking_keys.where(is_place)
        .groupBy(F.expr("code AS old_value"))
        .agg(
            F.expr("count_if(bought > 0) AS places"),
            F.expr("count_if(bought > 0 AND resold = 0) AS unsold_places"),
            F.expr("sum(resold) AS street_rows"),
        )
    )
    with_max_overlap = attach_group_totals(
        pair_features, ["old_value"], F.expr("max(handed_over) AS most_handed_over")
    )
    return null_safe_join(with_max_overlap, activity, ["old_value"])


def _label_candidates(candidates: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``has_rule`` and ``label``, which is 1 when the rules resolve both codes to the same final code."""
    edges = rules.where("column_name = 'cod_cliente'").selectExpr(
        "old_value AS source", "new_value AS target"
    )
    resolved = resolve_chains(edges)
    resolved_old = resolved.selectExpr(
        "source AS old_value", "final AS old_end", "true AS has_rule"
    )
    resolved_new = resolved.selectExpr("source AS new_value", "final AS new_end")
    joined = null_safe_join(
        null_safe_join(candidates, resolved_old, ["old_value"], "left"),
        resolved_new,
        ["new_value"],
        "left",
    )
    return joined.withColumn(
        "label", F.expr("double(old_end <=> coalesce(new_end, new_value))")
    )


def _score_pairs(pairs: DataFrame) -> DataFrame:
    """Add a match ``score`` that blends the heuristic prior with a model whose weight grows with the training data.

    A pair without a rule may still be a true match, so the model only learns the probability of having a rule.
    Dividing by the mean probability of the positive pairs corrects for this (Elkan and Noto, "Learning
    Classifiers from Only Positive and Unlabeled Data", 2008).
    """
    minority_count = min(
        pairs.selectExpr("count_if(label = 1)", "count_if(label = 0)").first()
    )
    weight = minority_count / (minority_count + PRIOR_EXAMPLES)
    pairs = pairs.withColumns(
        {"model_weight": F.lit(weight), "score": (1 - weight) * F.expr(_PRIOR_SCORE)}
    )
    if not weight:
        return pairs
    training_data = pairs.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(_FEATURES)})"))
    )
    model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(training_data)
    predictions = model.transform(training_data).withColumn(
        "chance_of_rule", vector_to_array("probability")[1]
    )
    label_frequency = (
        predictions.where("label = 1").agg(F.avg("chance_of_rule")).scalar()
    )
    return predictions.withColumn(
        "score",
        F.col("score")
        + weight * F.least(F.col("chance_of_rule") / label_frequency, F.lit(1.0)),
    )


def suggest_recode_rules(
    rows: DataFrame, rules: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Return the most likely replacement for each code without a rule, with a 0-1 ``score`` and match evidence.

    The first three columns match the rules table schema, so accepted suggestions can be appended to it.
    ``model_weight`` is the weight given to the model trained on the existing rules.
    """
    blocking_keys = stage(_traces(rows), "traces").where(
        f"trace IS NOT NULL AND {not_blank(['code'])}"
    )
    scored = _score_pairs(
        stage(
            _label_candidates(_build_candidate_features(blocking_keys), rules),
            "candidates",
        )
    )
    rank_order = "score DESC, handed_over DESC, new_value"
    return (
        scored.where(f"has_rule IS NULL AND score >= {min_score}")
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY old_value ORDER BY {rank_order}) AS rank",
        )
        .where("rank = 1")
        .selectExpr(
            "'cod_cliente' AS column_name",
            "old_value",
            "new_value",
            "score",
            "places AS purchase_keys",
            "handed_over AS keys_resold_by_new",
            "same_tax_id",
            "same_name",
            "model_weight",
        )
    )
