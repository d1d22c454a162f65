"""Queries that run individual load steps over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyfold.functions import numbers, text
from tallyfold.operators import columns, combine, hints, joins, recode, shares, totals
from tallyfold.plans.inputs import PipelineInputs
from tallyfold.plans.load import allocate, facts, normalize, reconcile
from tallyfold.schema import (
    ALLOCATION_KEY,
    CODE_COLUMNS,
    DIMENSIONS,
    SALE_TYPE_DIRECT,
    DISCOUNT_ATTRIBUTION_COLUMNS,
    DISCOUNT_MEASURES,
    KNOWN_SHEETS,
    MEASURES,
    SALE_TYPE_PURCHASE,
    PURCHASE_SHEET,
    RECODED_COLUMNS,
    SALES_MEASURES,
    SALE_TYPE_STREET,
)
from tallyfold.sources import workbooks
from tallyfold.sources.staging import create_temp_folder
from tallyfold.sources.stored import StoredTable


def stringify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every dimension to string without cleaning it, using 'nan' for missing values."""
    raw_df = PipelineInputs(spark, data_dir).sheet_rows
    return raw_df.select(
        "row_id", *(text.stringify(name).alias(name) for name in DIMENSIONS)
    )


def ascii_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold accents and symbols in customer names to ASCII, preserving punctuation."""
    return PipelineInputs(spark, data_dir).sheet_rows.select(
        "row_id", text.ascii_fold("nom_cliente").alias("nom_cliente")
    )


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip dots, dashes and quotes from tax IDs."""
    return PipelineInputs(spark, data_dir).sheet_rows.select(
        "row_id", text.strip_punctuation("nif").alias("nif")
    )


def clean_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every string column in the table of long multilingual documents."""
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return columns.clean_text_columns(
        PipelineInputs(spark, data_dir).read("documents", schema)
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every purchase sheet as strings and map its raw headers to the standard column names."""
    inputs = PipelineInputs(spark, data_dir)
    raw_df = workbooks.read_raw_sheet(
        inputs.workbook_files, PURCHASE_SHEET, inputs.headers
    )
    return columns.rename_columns(raw_df, inputs.headers).select(
        "file_id", "row_no", *DIMENSIONS, *MEASURES
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the seven code columns to string, regardless of their source type."""
    codes_df = PipelineInputs(spark, data_dir).sheet_rows.select(
        "row_id", *CODE_COLUMNS
    )
    return columns.cast_columns(codes_df, dict.fromkeys(CODE_COLUMNS, "string"))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the outlet type from raw purchase rows so that it does not split groups during aggregation."""
    purchases_df = normalize.filter_by_sheets(
        PipelineInputs(spark, data_dir).sheet_rows, [PURCHASE_SHEET]
    )
    return columns.drop_columns(purchases_df, ["tipologia"])


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the normalised rows: the IDs and the eight measures."""
    return columns.select_by_type(
        PipelineInputs(spark, data_dir).normalized, NumericType
    )


def tag_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each raw purchase row's discounts with the constant outlet type and sale type they are booked under."""
    purchases_df = normalize.filter_by_sheets(
        PipelineInputs(spark, data_dir).sheet_rows, [PURCHASE_SHEET]
    )
    return allocate.as_discount_rows(purchases_df.select("row_id", *DISCOUNT_MEASURES))


def route_by_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each raw row's sale type, outlet type and discounts according to its source sheet."""
    routed_df = normalize.route_by_sheet(PipelineInputs(spark, data_dir).sheet_rows)
    return routed_df.select(
        "row_id", "sheet", "tipo_venta", "tipologia", *DISCOUNT_MEASURES
    )


def fill_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures of every raw row, filling missing values with 0."""
    return columns.fill_measures(
        PipelineInputs(spark, data_dir).sheet_rows.select("row_id", *MEASURES)
    )


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and recode the customer code, name and tax ID of each purchase row."""
    inputs = PipelineInputs(spark, data_dir)
    agents_df = normalize.filter_by_sheets(inputs.sheet_rows, [PURCHASE_SHEET]).select(
        "row_id", *RECODED_COLUMNS
    )
    return recode.recode_values(
        columns.clean_text_columns(agents_df), inputs.recode_rules, RECODED_COLUMNS
    )


def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw row's budget attainment, returning 0 for rows with no budget."""
    attainment = numbers.safe_ratio("venta_neta_cop", "ppto_neto_cop")
    return PipelineInputs(spark, data_dir).sheet_rows.select(
        "row_id", attainment.alias("attainment")
    )


def filter_sale_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised purchase rows used as input to the allocation."""
    purchases_df = normalize.filter_by_sale_types(
        PipelineInputs(spark, data_dir).normalized, SALE_TYPE_PURCHASE
    )
    return purchases_df.select("row_id", *ALLOCATION_KEY, *MEASURES)


def collapse_by_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the normalised rows across workbooks by sale type and all dimensions."""
    normalized_df = PipelineInputs(spark, data_dir).normalized
    return totals.sum_by_dimensions(
        normalized_df.select("tipo_venta", *DIMENSIONS, *MEASURES)
    )


def split_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aggregated purchases with only the sales measures to allocate. See ``discount_rows`` for the discounts."""
    sales_df, _ = columns.split_measures(
        allocate.aggregate_purchases(PipelineInputs(spark, data_dir).normalized),
        SALES_MEASURES,
        DISCOUNT_MEASURES,
    )
    return sales_df


def group_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum net street sales per allocation key, giving the denominator for allocating purchases."""
    street_df = normalize.filter_by_sale_types(
        PipelineInputs(spark, data_dir).normalized, SALE_TYPE_STREET
    )
    return totals.group_total(street_df, ALLOCATION_KEY, "venta_neta_cop")


def attach_group_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each street row's net sales with the total for its allocation key."""
    street_df = normalize.filter_by_sale_types(
        PipelineInputs(spark, data_dir).normalized, SALE_TYPE_STREET
    )
    with_total_df = shares.attach_group_totals(
        street_df, ALLOCATION_KEY, F.sum("venta_neta_cop").alias("total")
    )
    return with_total_df.select("row_id", "venta_neta_cop", "total")


def match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join street rows (the weights) to aggregated purchases on the allocation key, without allocating amounts."""
    normalized_df = PipelineInputs(spark, data_dir).normalized
    street_df = normalize.filter_by_sale_types(normalized_df, SALE_TYPE_STREET).select(
        "row_id", *ALLOCATION_KEY, "tipologia", *SALES_MEASURES
    )
    purchases_df = hints.hint_no_broadcast(
        allocate.aggregate_purchases(normalized_df).drop(*DISCOUNT_MEASURES)
    )
    return joins.join_with_suffixes(
        street_df, purchases_df, ALLOCATION_KEY, ("_calle", "_compra")
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the known sheets from previously extracted rows and from workbook files by column name."""
    inputs = PipelineInputs(spark, data_dir)
    extracted_df = normalize.filter_by_sheets(inputs.sheet_rows, KNOWN_SHEETS).drop(
        "row_id", "extracted_at"
    )
    scanned_df = workbooks.scan_workbooks(
        inputs.workbook_files, inputs.headers
    ).rows.drop("row_no")
    return combine.union_batches(
        [
            columns.cast_columns(extracted_df, dict.fromkeys(CODE_COLUMNS, "string")),
            scanned_df,
        ]
    )


def union_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union allocated rows and discount rows before the channel lookup, filling each side's missing measures with 0."""
    return allocate.allocate_purchases(
        PipelineInputs(spark, data_dir).normalized
    ).select("workbook_id", *DIMENSIONS, *MEASURES)


def lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich direct and street rows with their channel, producing one row per matching lookup entry."""
    inputs = PipelineInputs(spark, data_dir)
    outlets_df = normalize.filter_by_sale_types(
        inputs.normalized, SALE_TYPE_DIRECT, SALE_TYPE_STREET
    ).select("row_id", "tipologia")
    return joins.lookup_enrich(outlets_df, inputs.lookup, ["tipologia"])


def discount_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discounts and their attributed channel for every fact row from all five sheets."""
    inputs = PipelineInputs(spark, data_dir)
    facts_df = facts.build_facts(inputs.normalized, inputs.lookup)
    return facts_df.select(
        "workbook_id",
        "tipo_venta",
        "cod_cliente",
        *DISCOUNT_MEASURES,
        *DISCOUNT_ATTRIBUTION_COLUMNS,
    )


def consolidated_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the fact table from direct and street sales, append the allocated purchases and read it back."""
    inputs = PipelineInputs(spark, data_dir)
    table = StoredTable.temporary(spark, "facts")
    table.append(facts.outlet_facts(inputs.normalized, inputs.lookup))
    table.append(facts.build_purchase_facts(inputs.normalized, inputs.lookup))
    return facts.read_facts(table)


def consolidated_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the stored fact table with SQL for row counts and net sales per sale type and channel."""
    facts.read_facts(PipelineInputs(spark, data_dir).store_facts(), facts.FACT_VIEW)
    return spark.sql(
        f"""SELECT tipo_venta, canal, count(*) AS n_rows, sum(venta_neta_cop) AS venta_neta_cop
            FROM {facts.FACT_VIEW} GROUP BY tipo_venta, canal"""
    )


def loaded_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the eight measures over the purchase facts into a single wide row."""
    return reconcile.compute_loaded_totals(
        PipelineInputs(spark, data_dir).condensed_facts
    )


def unpivot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each workbook's raw totals to one row per measure. A total is null if all its values are null."""
    wide_df = totals.sum_by(
        PipelineInputs(spark, data_dir).sheet_rows, ["workbook_id"], MEASURES
    )
    return totals.unpivot_totals(wide_df, ["workbook_id"], MEASURES)


def compare_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the post-load reconciliation without writing any output."""
    inputs = PipelineInputs(spark, data_dir)
    return reconcile.reconcile_purchases(inputs.condensed_facts, inputs.sheet_rows)


def report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the source purchase totals to a CSV report and read it back."""
    path = f"{create_temp_folder(spark, 'report')}/source_totals.csv"
    return reconcile.save_reconciliation(
        reconcile.source_totals(PipelineInputs(spark, data_dir).sheet_rows), path
    )
