"""Point-in-time history of the fact table, for reproducing reports as they were before later corrections."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.joins import null_safe_join
from tallyfold.plans.maintenance.deliveries import DELIVERY_COLUMNS, successions
from tallyfold.sources.staging import stage
from tallyfold.sources.stored import StoredTable

_WORKBOOK_KEY = ["workbook_id"]


def _utc_month_sql(timestamp_column: str) -> str:
    return f"trunc(date_from_unix_date(int(floor(unix_seconds({timestamp_column}) / 86400))), 'MM')"


class FactHistory:
    """Facts for every version of every file, along with each version's validity period.

    Periods are stored per version in a separate table, so a late-arriving delivery never rewrites existing facts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._facts = StoredTable(spark, f"{path}/facts")
        self._periods = StoredTable(spark, f"{path}/periods")

    def record(self, facts: DataFrame, deliveries: DataFrame) -> None:
        """Store the facts of ``deliveries``, which may arrive out of order. This operation is idempotent."""
        incoming = stage(deliveries.select(*DELIVERY_COLUMNS), "deliveries")
        # Facts are visible only once they have a period, so a failure between the two writes exposes no partial data.
        self._facts.replace(
            null_safe_join(facts, incoming, _WORKBOOK_KEY, "left_semi"),
            incoming,
            _WORKBOOK_KEY,
        )
        versions = incoming
        if self._periods.loads():
            existing_versions = null_safe_join(
                self._periods.read(), incoming, ["file_name"], "left_semi"
            )
            versions = incoming.union(
                existing_versions.select(*DELIVERY_COLUMNS)
            ).distinct()
        successors = successions(versions).join(versions, "workbook_id")
        period_ends = successors.selectExpr(
            "previous_id AS workbook_id", "received_at AS replaced_at"
        )
        self._periods.upsert(
            versions.join(period_ends, "workbook_id", "left"), _WORKBOOK_KEY
        )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the facts of each file's latest version received at or before ``timestamp``."""
        is_replaced = F.coalesce(F.col("replaced_at") <= timestamp, F.lit(False))
        active_versions = self._periods.read().where(
            (F.col("received_at") <= timestamp) & ~is_replaced
        )
        return null_safe_join(
            self._facts.read(), active_versions, _WORKBOOK_KEY, "left_semi"
        )

    def sales_by_close(
        self, key: tuple[str, ...] = ("tipo_venta", "oficina_ventas", "mes")
    ) -> DataFrame:
        """Return net sales as of each month-end close, with the amounts added and withdrawn since the previous one.

        Only UTC months with a delivery have a close.
        """
        validity_months = self._periods.read().selectExpr(
            "workbook_id",
            f"{_utc_month_sql('received_at')} AS first_close",
            f"{_utc_month_sql('replaced_at')} AS gone_at",
        )
        sales = (
            self._facts.read()
            .groupBy("workbook_id", *key)
            .agg(F.expr("count(*) AS n_rows"), F.expr("sum(venta_neta_cop) AS pesos"))
        )
        sales_with_periods = null_safe_join(
            sales, validity_months.where("NOT first_close <=> gone_at"), _WORKBOOK_KEY
        )
        close_months_sql = "filter(closes, close -> close >= first_close AND coalesce(close <= gone_at, true))"
        return (
            sales_with_periods.groupBy(*key, "first_close", "gone_at")
            .agg(F.expr("sum(n_rows) AS n_rows"), F.expr("sum(pesos) AS pesos"))
            .withColumn(
                "closes", validity_months.agg(F.collect_set("first_close")).scalar()
            )
            .selectExpr("*", f"explode({close_months_sql}) AS close_month")
            .groupBy("close_month", *key)
            .agg(
                F.expr("sum(if(close_month <=> gone_at, 0, n_rows)) AS n_rows"),
                F.expr("sum(if(close_month <=> gone_at, 0, pesos)) AS venta_neta_cop"),
                F.expr("sum(if(close_month = first_close, pesos, 0)) AS added_cop"),
                F.expr("sum(if(close_month <=> gone_at, pesos, 0)) AS withdrawn_cop"),
            )
        )
