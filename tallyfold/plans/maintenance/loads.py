"""Incremental loads into an existing fact table. Each change is written as a single atomic load."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.joins import null_safe_join
from tallyfold.operators.recode import recode_values
from tallyfold.plans.load.facts import (
    LINEAGE_COLUMNS,
    build_facts,
    index_lookup_entries,
    build_purchase_facts,
    with_channels,
)
from tallyfold.plans.load.normalize import normalize_sheets, purchase_rows, standardize
from tallyfold.plans.maintenance.deliveries import DELIVERY_COLUMNS, get_latest_versions
from tallyfold.schema import (
    CHANNEL_COLUMNS,
    DIMENSIONS,
    FACT_COLUMNS,
    MEASURES,
    SALE_TYPE_PURCHASE,
    RECODED_COLUMNS,
)
from tallyfold.sources.staging import stage
from tallyfold.sources.stored import StoredTable

_WORKBOOK_KEY = ["workbook_id"]


@dataclass(frozen=True)
class FactLoader:
    """Loads selected workbooks from the raw ``rows`` into ``table``, applying the recode rules and cleaned lookup."""

    table: StoredTable
    rows: DataFrame
    rules: DataFrame | None
    lookup: DataFrame

    def _normalized(self, workbooks: DataFrame) -> DataFrame:
        return normalize_sheets(
            null_safe_join(
                self.rows, workbooks.select(_WORKBOOK_KEY), _WORKBOOK_KEY, "left_semi"
            ),
            self.rules,
        )

    def _facts(self, workbooks: DataFrame) -> DataFrame:
        return build_facts(self._normalized(workbooks), self.lookup)

    def append(self, workbooks: DataFrame) -> None:
        """Append the facts for the given workbooks. Not idempotent: reloading a workbook duplicates its rows.

        The workbooks are recorded for later merges, including file name and arrival time when available.
        """
        available_columns = [
            name for name in DELIVERY_COLUMNS if name in workbooks.columns
        ]
        staged_workbooks = stage(
            workbooks.selectExpr(*available_columns, "true AS appended"), "workbook-ids"
        )
        self.table.append_recorded(
            self._facts(staged_workbooks), staged_workbooks, _WORKBOOK_KEY
        )

    def pending_workbooks(self) -> DataFrame:
        """Return the source workbooks that are not yet recorded as loaded."""
        workbooks = self.rows.select(_WORKBOOK_KEY).distinct()
        loaded_workbooks = self.table.scopes(_WORKBOOK_KEY, workbooks.schema)
        return (
            workbooks
            if loaded_workbooks is None
            else null_safe_join(workbooks, loaded_workbooks, _WORKBOOK_KEY, "left_anti")
        )

    def load_in_instalments(self, num_batches: int) -> Iterator[DataFrame]:
        """Load pending workbooks in batches by ID range, yielding each batch's workbooks after it commits.

        A batch's facts and the record of its workbooks are committed in one load, so an interrupted
        run resumes with exactly the workbooks that have not been recorded.
        """
        pending = stage(self.pending_workbooks(), "pending")
        quantiles = [
            batch_number / num_batches for batch_number in range(1, num_batches + 1)
        ]
        upper_bounds = (
            pending.agg(F.percentile_approx("workbook_id", quantiles)).first()[0] or []
        )
        if self.table.loads() and not upper_bounds:
            return
        split_points = sorted(set(upper_bounds))[:-1]
        for lower_bound, upper_bound in zip(
            [None, *split_points], [*split_points, None]
        ):
            in_range = (
                F.lit(True)
                if lower_bound is None
                else F.col("workbook_id") > lower_bound
            )
            if upper_bound is not None:
                in_range &= F.col("workbook_id") <= upper_bound
            workbooks = pending.where(in_range)
            # The range predicate is pushed down to the scan, so each batch skips files outside its ID range.
            facts = replace(self, rows=self.rows.where(in_range))._facts(workbooks)
            self.table.replace(facts, workbooks, _WORKBOOK_KEY)
            yield workbooks

    def load_pending(self, num_batches: int = 1) -> int:
        """Load every pending workbook exactly once and return the number of batches committed."""
        return sum(1 for _ in self.load_in_instalments(num_batches))

    def merge_deliveries(self, deliveries: DataFrame) -> None:
        """Upsert deliveries, keeping only the latest known version of each file, even if that version is empty.

        Each load records the deliveries it covers, so merging the same version again, or an older one, is a no-op.
        """
        incoming = deliveries.select(*DELIVERY_COLUMNS)
        all_deliveries = incoming
        already_merged = incoming.limit(0)
        recorded = self.table.scopes(
            _WORKBOOK_KEY, incoming.withColumn("appended", F.lit(True)).schema
        )
        if recorded is not None:
            recorded = recorded.where("file_name IS NOT NULL")
            # A file appended since its last merge may have multiple versions or duplicates in the table.
            merge_status = recorded.groupBy("file_name").agg(
                F.expr("max_by(appended IS NULL, load_no) AS merged")
            )
            already_merged = null_safe_join(
                recorded, merge_status.where("merged"), ["file_name"], "left_semi"
            )
            all_deliveries = incoming.union(recorded.select(*DELIVERY_COLUMNS))
        updates = stage(
            null_safe_join(
                get_latest_versions(all_deliveries),
                already_merged,
                _WORKBOOK_KEY,
                "left_anti",
            ),
            "newer",
        )
        if self.table.loads() and updates.isEmpty():
            return
        replace_scope = null_safe_join(
            all_deliveries, updates, ["file_name"], "left_semi"
        ).distinct()
        self.table.replace(self._facts(updates), replace_scope, _WORKBOOK_KEY)

    def restate_purchases(self) -> DataFrame:
        """Reallocate workbooks whose purchases are changed by the rules and return ``recoded_rows`` for each."""
        key_struct_sql = f"struct({', '.join(RECODED_COLUMNS)})"
        purchases = purchase_rows(standardize(self.rows)).selectExpr(
            "workbook_id", *RECODED_COLUMNS, f"{key_struct_sql} AS before"
        )
        changed_rows = recode_values(purchases, self.rules, RECODED_COLUMNS).where(
            f"before <> {key_struct_sql}"
        )
        affected_workbooks = stage(
            changed_rows.groupBy("workbook_id").agg(F.expr("count(*) AS recoded_rows")),
            "affected",
        )
        replace_scope = affected_workbooks.selectExpr(
            "workbook_id", f"'{SALE_TYPE_PURCHASE}' AS tipo_venta"
        )
        self.table.replace(
            build_purchase_facts(self._normalized(affected_workbooks), self.lookup),
            replace_scope,
            replace_scope.columns,
        )
        return affected_workbooks


def refresh_channels(table: StoredTable, lookup: DataFrame) -> None:
    """Update stored channels from a new cleaned ``lookup``, rewriting only the outlet types that changed.

    Join fan-out from duplicate entries in the old lookup is replaced with that of the new lookup. Duplicate
    source rows are preserved, because each stored row records which lookup entry it was joined to.
    """
    facts = table.read()
    entry_columns = (
        "lookup_entry",
        *CHANNEL_COLUMNS,
        *(name for name in lookup.columns if name not in FACT_COLUMNS),
    )
    entries_sql = f"array_sort(collect_list(struct({', '.join(entry_columns)})))"
    stored_entries = (
        facts.select("tipologia", *entry_columns)
        .distinct()
        .groupBy("tipologia")
        .agg(F.expr(f"{entries_sql} AS stored"))
    )
    stale_outlet_types = (
        null_safe_join(
            stored_entries, index_lookup_entries(lookup), ["tipologia"], "left"
        )
        .fillna(0, subset=["lookup_entry"])
        .groupBy("tipologia", "stored")
        .agg(F.expr(f"{entries_sql} AS wanted"))
        .where("NOT stored <=> wanted")
    )
    stale_outlet_types = stage(stale_outlet_types.select("tipologia"), "outdated")
    if not stale_outlet_types.isEmpty():
        original_facts = null_safe_join(
            facts.where("lookup_entry = 0"),
            stale_outlet_types,
            ["tipologia"],
            "left_semi",
        )
        unenriched_facts = original_facts.select(
            "workbook_id", *DIMENSIONS, *MEASURES, "tipo_venta", *LINEAGE_COLUMNS
        ).drop("lookup_entry")
        table.replace(
            with_channels(unenriched_facts, lookup), stale_outlet_types, ["tipologia"]
        )
