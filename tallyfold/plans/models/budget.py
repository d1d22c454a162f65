"""Allocation of the purchase budget across outlet types."""

from pyspark.sql import DataFrame

from tallyfold.operators.fitting import fit_marginals
from tallyfold.operators.totals import sum_by_cleaned_keys
from tallyfold.plans.load.normalize import filter_by_sheets
from tallyfold.schema import AGENT_SHEETS, PURCHASE_SHEET, STREET_SHEET


def _positive_sum_sql(measure: str, sheet: str) -> str:
    return f"sum(if(sheet = '{sheet}' AND {measure} > 0, {measure}, 0))"


def balance_outlet_budget(rows: DataFrame, num_iterations: int = 25) -> DataFrame:
    """Allocate each office's purchase budget by category and outlet type using iterative proportional fitting.

    Cells are seeded with street sales and scaled alternately to the planned outlet mix and the
    category budgets. The budgets are fitted last, so they are matched exactly.
    """
    totals = sum_by_cleaned_keys(
        filter_by_sheets(rows, AGENT_SHEETS),
        ("oficina_ventas", "categoria", "tipologia"),
        start_cop=_positive_sum_sql("venta_neta_cop", STREET_SHEET),
        street_budget=_positive_sum_sql("ppto_neto_cop", STREET_SHEET),
        purchase_budget=_positive_sum_sql("ppto_neto_cop", PURCHASE_SHEET),
    )
    office_window = "OVER (PARTITION BY oficina_ventas)"
    category_window = "OVER (PARTITION BY oficina_ventas, categoria)"
    outlet_type_window = "OVER (PARTITION BY oficina_ventas, tipologia)"
    seed_cells = (
        totals.repartition("oficina_ventas")
        .selectExpr(
            "*",
            f"sum(purchase_budget) {category_window} AS target",
            f"sum(street_budget) {outlet_type_window} AS plan",
        )
        .where("start_cop > 0 AND target > 0 AND plan > 0")
        # Each marginal total repeats on all of its cells, so split it evenly to count it once in the office total.
        .selectExpr(
            "*",
            f"target / count(*) {category_window} AS target_part",
            f"plan / count(*) {outlet_type_window} AS plan_part",
        )
        .selectExpr(
            "oficina_ventas",
            "categoria",
            "tipologia",
            "start_cop",
            "start_cop AS budget_cop",
            "target",
            f"plan * sum(target_part) {office_window} / sum(plan_part) {office_window} AS plan",
        )
    )
    marginals = {"tipologia": "plan", "categoria": "target"}
    return fit_marginals(
        seed_cells, "oficina_ventas", "budget_cop", marginals, num_iterations
    ).drop(*marginals.values())
