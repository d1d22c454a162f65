"""Build the fact table from direct sales, street sales and allocated purchases, enriched with channels.

Agent business appears both as purchases and as street sales, so filter or group on ``tipo_venta`` to
avoid double counting. Every ``lookup`` parameter expects the cleaned channel lookup.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.joins import lookup_enrich
from tallyfold.plans.load.allocate import (
    allocate_by_type,
    allocate_purchases,
    union_purchase_rows,
)
from tallyfold.plans.load.normalize import filter_by_sale_types
from tallyfold.schema import (
    AGENT_CHANNEL,
    AGENT_OUTLET_TYPE,
    ALLOCATION_KEY,
    CHAIN_SHEET,
    DIMENSIONS,
    SALE_TYPE_DIRECT,
    DISCOUNT_MEASURES,
    FACT_COLUMNS,
    MEASURES,
    SALE_TYPE_PURCHASE,
    PURCHASE_SHEET,
    SALE_TYPE_STREET,
)
from tallyfold.sources.staging import STAGING_PARTITION_COLUMN, stage
from tallyfold.sources.stored import StoredTable

FACT_VIEW = "consolidado"

# Stored with each fact so that its channels can be recomputed without the source rows.
LINEAGE_COLUMNS = ("sheet", "lookup_entry")


def index_lookup_entries(lookup: DataFrame) -> DataFrame:
    """Add ``lookup_entry``, the zero-based index of each entry within its outlet type."""
    return lookup.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY tipologia ORDER BY canal, sub_canal) - 1 AS lookup_entry",
    )


def attribute_discounts(rows: DataFrame) -> DataFrame:
    """Attribute each discount to a budget: the agent channel, a chain's store format or the row's channel."""
    return rows.selectExpr(
        "*",
        f"if(sheet = '{PURCHASE_SHEET}', '{AGENT_CHANNEL}', canal) AS canal_dctos",
        f"""CASE sheet WHEN '{PURCHASE_SHEET}' THEN '{AGENT_OUTLET_TYPE}' WHEN '{CHAIN_SHEET}' THEN formato
            ELSE sub_canal END AS sub_canal_dctos""",
        "tipologia AS tipologia_dctos",
    )


def with_channels(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add channels and discount attribution. Rows fan out if their outlet type has multiple lookup entries."""
    enriched = lookup_enrich(rows, index_lookup_entries(lookup), ["tipologia"])
    return attribute_discounts(
        enriched.withColumn("lookup_entry", F.expr("coalesce(lookup_entry, 0)"))
    )


def _to_fact_rows(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    extra_columns = [name for name in lookup.columns if name not in FACT_COLUMNS]
    return with_channels(rows, lookup).selectExpr(
        *FACT_COLUMNS, *extra_columns, *LINEAGE_COLUMNS
    )


def build_purchase_facts(normalized: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build the fact rows for the purchase sheet."""
    return _to_fact_rows(allocate_purchases(normalized), lookup)


def outlet_facts(normalized: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build the fact rows for direct and street sales, which need no allocation."""
    return _to_fact_rows(
        filter_by_sale_types(normalized, SALE_TYPE_DIRECT, SALE_TYPE_STREET), lookup
    )


def build_facts(normalized: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build the fact rows for all sheets. Workbooks are independent, so batching does not affect the result.

    Street rows are used as facts, as weights and in the weight totals, so rows are cleaned once and staged.
    Direct sales are staged in a separate partition that the allocation can prune.
    """
    columns = ("workbook_id", "sheet", "tipo_venta", *DIMENSIONS, *MEASURES)
    staged = stage(
        normalized.selectExpr(
            *columns,
            f"tipo_venta <=> '{SALE_TYPE_DIRECT}' AS {STAGING_PARTITION_COLUMN}",
        ),
        "normalized",
    )
    rows = staged.drop(STAGING_PARTITION_COLUMN)
    agent_rows = staged.where(~F.col(STAGING_PARTITION_COLUMN)).drop(
        STAGING_PARTITION_COLUMN
    )
    return _to_fact_rows(
        filter_by_sale_types(rows, SALE_TYPE_DIRECT, SALE_TYPE_STREET).unionByName(
            allocate_purchases(agent_rows)
        ),
        lookup,
    )


def _build_aggregated_purchases(
    normalized: DataFrame, discounts: DataFrame | None = None
) -> DataFrame:
    if discounts is None:
        discounts = filter_by_sale_types(normalized, SALE_TYPE_PURCHASE).selectExpr(
            *ALLOCATION_KEY, "formato", *DISCOUNT_MEASURES
        )
    return union_purchase_rows(allocate_by_type(normalized).drop("n_pairs"), discounts)


def condensed_purchase_facts(
    normalized: DataFrame, lookup: DataFrame, discounts: DataFrame | None = None
) -> DataFrame:
    """Build cheaper, pre-aggregated purchase facts for reports whose sums are not grouped by identity columns.

    To save a scan, pass purchase ``discounts`` already summed by ``formato`` and the report's grouping key.
    """
    return with_channels(
        _build_aggregated_purchases(normalized, discounts), lookup
    ).drop("formato", *LINEAGE_COLUMNS)


def condensed_facts(normalized: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build facts for all sheets, with purchases pre-aggregated as in ``condensed_purchase_facts``."""
    purchases = _build_aggregated_purchases(normalized)
    outlet_rows = filter_by_sale_types(
        normalized, SALE_TYPE_DIRECT, SALE_TYPE_STREET
    ).selectExpr(*purchases.columns)
    return with_channels(outlet_rows.union(purchases), lookup).drop(
        "formato", *LINEAGE_COLUMNS
    )


def read_facts(table: StoredTable, view_name: str | None = None) -> DataFrame:
    """Read the stored facts. If ``view_name`` is given, also register the same snapshot as a temporary view."""
    facts = table.read().drop(*LINEAGE_COLUMNS)
    if view_name:
        facts.createOrReplaceTempView(view_name)
    return facts
