"""Entity resolution on customer codes, names and tax IDs. Operates on raw sheet rows without recoding them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.months import month_number
from tallyfold.functions.text import remove_whitespace
from tallyfold.operators.combine import union_batches
from tallyfold.operators.graphs import connected_components, resolve_chains
from tallyfold.operators.joins import null_safe_join
from tallyfold.operators.shares import attach_group_totals
from tallyfold.operators.similarity import find_similar_texts
from tallyfold.operators.totals import sum_by, sum_by_cleaned_keys
from tallyfold.plans.load.normalize import filter_by_sheets
from tallyfold.schema import BLANK_TEXTS, KNOWN_SHEETS, STREET_SHEET
from tallyfold.sources.staging import stage

MIN_NAME_LENGTH = 8

# Joins on common names are salted into blocks of about this many codes to distribute the pairs across tasks.
_CODES_PER_BLOCK = 256


def not_blank(columns: Sequence[str]) -> str:
    """Build a SQL predicate requiring all of the cleaned columns to be non-null and non-blank."""
    return " AND ".join(f"{name} NOT IN {BLANK_TEXTS}" for name in columns)


def resolve_recode_chains(rules_df: DataFrame) -> DataFrame:
    """Resolve each rule to its ``final_value``, with the chain length in ``hops`` and cycles flagged in ``loops``."""
    edges_df = rules_df.selectExpr(
        "column_name", "old_value AS source", "new_value AS target"
    )
    return resolve_chains(edges_df, ["column_name"]).selectExpr(
        "column_name",
        "source AS old_value",
        "final AS final_value",
        "int(hops) AS hops",
        "loops",
    )


def customer_history(df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer code's most frequent name and tax ID per month."""
    identity_cols = ("cod_cliente", "nom_cliente", "nif")
    monthly_df = (
        sum_by_cleaned_keys(
            filter_by_sheets(df, KNOWN_SHEETS), (*identity_cols, "mes"), n="count(*)"
        )
        .withColumn("month_no", month_number("mes"))
        .where(f"month_no IS NOT NULL AND {not_blank(identity_cols)}")
        .groupBy("cod_cliente", "month_no")
        .agg(F.expr("min_by((nom_cliente, nif), (-n, nom_cliente, nif)) AS identity"))
    )
    month_window = "OVER (PARTITION BY cod_cliente ORDER BY month_no)"
    return (
        monthly_df.selectExpr(
            "*",
            f"NOT (identity <=> lag(identity) {month_window}) AS changed",
            f"lead(month_no) {month_window} IS NULL AS is_last",
        )
        .selectExpr("*", f"count_if(changed) {month_window} AS run")
        .groupBy("cod_cliente", "run", "identity")
        .agg(
            F.expr("min(month_no) AS first_month"),
            F.expr("max(month_no) AS last_month"),
            F.expr("bool_or(is_last) AS is_current"),
        )
        .select("cod_cliente", "first_month", "last_month", "identity.*", "is_current")
    )


def identity_groups(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Assign each code to a group connected by shared tax IDs and recode rules, adding the group's size and sales."""
    non_street_sales_expr = f"sum(if(sheet = '{STREET_SHEET}', 0, venta_neta_cop))"
    customers_df = sum_by_cleaned_keys(
        filter_by_sheets(df, KNOWN_SHEETS),
        ("cod_cliente", "nif"),
        cop=non_street_sales_expr,
    )
    customers_df = stage(customers_df.where(not_blank(["cod_cliente"])), "codes")
    rule_edges_df = rules_df.where("column_name = 'cod_cliente'").selectExpr(
        "old_value AS source", "new_value AS target"
    )

    # Linking each code to the smallest code with the same tax ID connects them without generating all pairs.
    tax_id_edges_df = attach_group_totals(
        customers_df.where(not_blank(["nif"])),
        ["nif"],
        F.expr("min(cod_cliente) AS target"),
    )
    edges_df = rule_edges_df.where(not_blank(["source", "target"])).union(
        tax_id_edges_df.select("cod_cliente", "target")
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "cod_cliente"
    )

    rule_codes_df = rule_edges_df.selectExpr(
        "explode(array(source, target)) AS cod_cliente"
    ).where(not_blank(["cod_cliente"]))
    codes_df = sum_by(
        union_batches([customers_df, rule_codes_df]), ["cod_cliente"], ["cop"]
    )
    members_df = null_safe_join(
        codes_df, components_df, ["cod_cliente"], "left"
    ).selectExpr("cod_cliente", "coalesce(root, cod_cliente) AS group_code", "cop")
    return attach_group_totals(
        members_df,
        ["group_code"],
        F.expr("count(*) AS group_size"),
        F.expr("coalesce(sum(cop), 0) AS group_cop"),
    ).drop("cop")


def _most_frequent_names(df: DataFrame) -> DataFrame:
    """Return the most frequent name per ``code`` as ``text``, uppercased and with whitespace removed."""
    identity_cols = ("cod_cliente", "nom_cliente")
    name_counts_df = sum_by_cleaned_keys(
        filter_by_sheets(df, KNOWN_SHEETS), identity_cols, n="count(*)"
    ).where(not_blank(identity_cols))
    normalized_names_df = name_counts_df.withColumns(
        {
            "code": F.col("cod_cliente"),
            "text": F.upper(remove_whitespace("nom_cliente")),
        }
    )
    return (
        sum_by(normalized_names_df, ("code", "text"), ["n"])
        .groupBy("code")
        .agg(F.expr("min_by(text, (-n, text)) AS text"))
    )


def find_similar_names(df: DataFrame) -> DataFrame:
    """Find all pairs of codes whose names are within edit distance 2, as candidates for new recode rules."""
    code_names_df = stage(
        _most_frequent_names(df).where(f"length(text) >= {MIN_NAME_LENGTH}"), "names"
    )
    name_counts_df = code_names_df.groupBy("text").agg(F.expr("count(*) AS n_codes"))
    exact_matches_df = name_counts_df.where("n_codes > 1").selectExpr(
        "text AS first", "text AS second", "0 AS distance"
    )
    matches_df = find_similar_texts(name_counts_df.select("text")).unionByName(
        exact_matches_df
    )

    block_counts_df = name_counts_df.selectExpr(
        "text AS second", f"ceil(n_codes / {_CODES_PER_BLOCK}) AS n_blocks"
    )
    salted_codes_df = null_safe_join(
        code_names_df.selectExpr("text AS second", "code AS partner"),
        block_counts_df,
        ["second"],
    ).selectExpr("second", "pmod(xxhash64(partner), n_blocks) AS block", "partner")
    salted_matches_df = null_safe_join(
        matches_df, block_counts_df, ["second"]
    ).selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS block")
    matched_codes_df = null_safe_join(
        salted_matches_df, code_names_df.withColumnRenamed("text", "first"), ["first"]
    )
    return null_safe_join(
        matched_codes_df,
        salted_codes_df,
        ("second", "block"),
        also="distance > 0 OR code < partner",
    ).selectExpr(
        "least(code, partner) AS code_a",
        "greatest(code, partner) AS code_b",
        "distance",
    )
