"""Track and diff file versions. Raw rows are compared by 128-bit fingerprint."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.fingerprints import FINGERPRINT_COLUMNS, fingerprint
from tallyfold.operators.joins import null_safe_join
from tallyfold.operators.running import running_totals
from tallyfold.operators.shares import attach_group_totals
from tallyfold.schema import DIMENSIONS, MEASURES
from tallyfold.sources.staging import stage

DELIVERY_COLUMNS = ("workbook_id", "file_name", "received_at")

# Deliveries with the same file name are ordered by arrival time, with the workbook ID as a tiebreaker.
VERSION_ORDER = ("received_at", "workbook_id")


def _select_version_per_file(deliveries: DataFrame, agg_func: str) -> DataFrame:
    return (
        deliveries.groupBy("file_name")
        .agg(
            F.expr(f"{agg_func}(struct({', '.join(VERSION_ORDER)})) AS version"),
            F.expr("count(*) AS n_versions"),
        )
        .select("version.workbook_id", "file_name", "version.received_at", "n_versions")
    )


def get_first_versions(deliveries: DataFrame) -> DataFrame:
    """Return the first delivery of each file, with the file's ``n_versions``."""
    return _select_version_per_file(deliveries, "min")


def get_latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each file, with the file's ``n_versions``."""
    return _select_version_per_file(deliveries, "max")


def get_subsequent_versions(deliveries: DataFrame) -> DataFrame:
    """Return all deliveries except the first of each file."""
    return null_safe_join(
        deliveries, get_first_versions(deliveries), ["workbook_id"], "left_anti"
    )


def find_duplicate_workbooks(rows: DataFrame) -> DataFrame:
    """Return each workbook's duplicate row count and ``first_copy``, the lowest ID among identical workbooks.

    Workbooks are identical if they contain the same rows the same number of times.
    """
    grouped_rows = rows.select(
        "workbook_id", *fingerprint(("sheet", *DIMENSIONS, *MEASURES))
    ).groupBy("workbook_id", *FINGERPRINT_COLUMNS)
    # XOR is order-independent. Hash each distinct row with its count so that duplicates do not cancel out.
    workbook_fingerprints = (
        grouped_rows.agg(F.expr("count(*) AS n"))
        .groupBy("workbook_id")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(n - 1) AS repeated_rows"),
            *(
                F.expr(f"bit_xor(xxhash64({name}, n)) AS {name}")
                for name in FINGERPRINT_COLUMNS
            ),
        )
    )
    duplicate_aggs = (
        F.expr("min(workbook_id) AS first_copy"),
        F.expr("count(*) AS n_copies"),
    )
    return attach_group_totals(
        stage(workbook_fingerprints, "contents"), FINGERPRINT_COLUMNS, *duplicate_aggs
    ).drop(*FINGERPRINT_COLUMNS)


def successions(deliveries: DataFrame) -> DataFrame:
    """Pair the ``workbook_id`` of each redelivery with ``previous_id``, the preceding version of the same file."""
    numbered = running_totals(
        deliveries, ["file_name"], VERSION_ORDER, version=F.lit(1)
    )
    previous = numbered.selectExpr(
        "file_name", "version + 1 AS version", "workbook_id AS previous_id"
    )
    return numbered.join(previous, ["file_name", "version"]).select(
        "workbook_id", "previous_id"
    )


def diff_deliveries(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count unchanged, added and removed rows per redelivery and sheet, relative to the previous version.

    An updated row counts as one removal and one addition.
    """
    version_pairs = successions(deliveries).selectExpr(
        "workbook_id AS current_id",
        "previous_id",
        "explode(array(previous_id, workbook_id)) AS workbook_id",
    )
    row_fingerprints = rows.select(
        "workbook_id", "sheet", "venta_neta_cop", *fingerprint((*DIMENSIONS, *MEASURES))
    )
    diff_key = ("current_id", "sheet", "previous_id")
    return (
        null_safe_join(
            row_fingerprints, stage(version_pairs, "successions"), ["workbook_id"]
        )
        .groupBy(*diff_key, *FINGERPRINT_COLUMNS)
        .agg(
            F.expr("count_if(workbook_id = previous_id) AS before"),
            F.expr("count_if(workbook_id = current_id) AS after"),
            F.expr("coalesce(max(venta_neta_cop), 0) AS cop"),
        )
        .groupBy(*diff_key)
        .agg(
            F.expr("sum(least(before, after)) AS rows_kept"),
            F.expr("sum(greatest(after - before, 0)) AS rows_added"),
            F.expr("sum(greatest(before - after, 0)) AS rows_removed"),
            F.expr("sum(before * cop) AS cop_before"),
            F.expr("sum(after * cop) AS cop_after"),
        )
        .withColumnRenamed("current_id", "workbook_id")
    )
