"""Rule-based quality filtering with statistically calibrated cutoffs, in pure Spark SQL.

Implements "Learn then Test" (Angelopoulos et al., 2021). Each rule has a fixed grid of cutoffs. Using a
stratum's labelled documents, which are reserved for calibration, an exact binomial test checks whether
each cutoff's false rejection rate is below the rule's share of the risk budget. Fixed-sequence testing from
the most lenient cutoff needs no correction; a Bonferroni correction is applied across strata and rules. The
passing cutoff that best separates the labels is selected, unless earlier rules already reject all the bad
documents that it would.

If the labelled documents are a random sample, then with the stated confidence and in all strata
simultaneously, the rules reject at most the stated fraction of good documents that passed the base checks.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.llm.frames import digest, stage_and_cleanup, sanitize_text
from tallyfold.llm.quality_signals import compute_quality_signals
from tallyfold.operators.joins import null_safe_join

# Rules in priority order. Each maps the ``compute_quality_signals`` counts to a score from 0 to 1; higher is worse.
RULES = {
    "symbols": "n_symbols / word_chars",
    "stutters": "n_stutters / n_words",
    "capitals": "n_capitals / word_chars",
    "repetition": "greatest(n_dup_lines / n_lines, n_repeat_words / n_words)",
    "long_words": "1 - n_words / word_chars",
}

_NUM_BINS = 1000


@dataclass(frozen=True)
class RiskControl:
    """Calibration settings: with ``confidence``, reject at most a ``risk`` fraction of good documents per ``stratum``.

    Within that budget, a cutoff must reject more than ``rejection_cost`` bad documents per good one rejected.
    """

    risk: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"
    rejection_cost: float = 10.0
    rules: Mapping[str, str] = field(default_factory=RULES.copy)

    def __post_init__(self):
        if not (0 < self.risk < 1 and 0 < self.confidence < 1 and self.rules):
            raise ValueError(
                "risk and confidence lie between 0 and 1, and there must be a rule"
            )


def max_allowed_failures(trials: Column, risk: Column, alpha: Column) -> Column:
    """Return the largest k with P(Binomial(trials, risk) <= k) <= alpha, capped at the mean, or -1 if none exists."""

    def make_state(next_log_pmf: Column, cdf: Column, max_failures: Column) -> Column:
        return F.struct(
            next_log_pmf.alias("log_next"),
            cdf.alias("total"),
            max_failures.alias("tolerated"),
        )

    def add_term(state: Column, failures: Column) -> Column:
        cdf = state.total + F.exp(state.log_next)
        ratio = (trials - failures) / (failures + 1) * risk / (1 - risk)
        return make_state(
            state.log_next + F.log(ratio),
            cdf,
            F.when(cdf <= alpha, failures).otherwise(state.tolerated),
        )

    initial_state = make_state(
        trials * F.log1p(-risk), F.lit(0.0), F.lit(-1).cast("long")
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.floor(trials * risk)), initial_state, add_term
    ).tolerated


def _rule_bins(control: RiskControl) -> Column:
    """Return each rule's score bin, or null for texts that fail the base checks, since they may have no words."""
    bins = [
        F.floor(F.expr(f"least(1, {rule_sql})") * _NUM_BINS)
        for rule_sql in control.rules.values()
    ]
    return F.when(~F.col("base_failed"), F.array(*bins))


def _rejection_budgets(histogram: DataFrame, control: RiskControl) -> DataFrame:
    """Return each stratum's ``n_good`` labels, the ``n_rules`` it supports, and false rejections ``allowed`` per rule.

    A small sample can certify only a few rules, so each stratum uses as many of the highest-priority rules as
    could possibly pass. This depends only on the label count, so it does not affect the confidence level.
    """
    strata = (
        histogram.where("rule = 0")
        .groupBy("stratum")
        .agg(F.sum("good").alias("n_good"))
    )
    alpha = (1 - control.confidence) / max(1, strata.count())
    allowed_by_rule_count = F.transform(
        F.sequence(F.lit(1), F.lit(len(control.rules))),
        lambda num_rules: max_allowed_failures(
            F.col("n_good"), control.risk / num_rules, alpha / num_rules
        ),
    )
    feasible_budgets = strata.withColumn(
        "options", F.filter(allowed_by_rule_count, lambda allowed: allowed >= 0)
    )
    return feasible_budgets.selectExpr(
        "stratum",
        "n_good",
        "size(options) AS n_rules",
        "try_element_at(options, -1) AS allowed",
    )


def select_cutoffs(
    signals: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Calibrate rule cutoffs against ``labels`` (``doc_id``, ``quality``).

    ``signals`` is the output of ``compute_quality_signals`` with a ``stratum`` column.

    Returns one row per ``stratum`` and ``rule`` index that has a cutoff: the ``cutoff`` in thousandths (texts at
    or above it are rejected), ``good_rejected`` out of ``n_good`` texts labelled good, and ``bad_rejected``.
    """
    labels_by_doc = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = labels_by_doc.agg(F.expr("max(boolean(quality)) AS is_good"))
    base_passed = signals.where("NOT base_failed").select(
        "doc_id", "stratum", _rule_bins(control).alias("steps")
    )
    # Deduplicate, since duplicate rows are not independent samples.
    holdout = null_safe_join(base_passed, doc_labels, ["doc_id"]).distinct()
    binned = holdout.selectExpr(
        "doc_id", "stratum", "is_good", "posexplode(steps) AS (rule, step)"
    )
    counts = [
        F.expr("count_if(is_good) AS good"),
        F.expr("count_if(NOT is_good) AS bad"),
    ]
    histogram = stage_and_cleanup(
        binned.groupBy("stratum", "rule", "step").agg(*counts), "rungs"
    )

    bin_window = Window.partitionBy("stratum", "rule").orderBy(F.desc("step"))
    # All cutoffs down to the next non-empty bin reject the same labelled texts; the midpoint maximizes the margin.
    candidates = histogram.select(
        "stratum",
        "rule",
        F.ceil((F.col("step") + F.lead("step", default=0).over(bin_window)) / 2).alias(
            "cutoff"
        ),
        F.sum("good").over(bin_window).alias("good_rejected"),
        F.sum("bad").over(bin_window).alias("bad_rejected"),
    )
    within_budget = "rule < n_rules AND good_rejected <= allowed"
    certified = null_safe_join(
        candidates,
        _rejection_budgets(histogram, control),
        ["stratum"],
        also=within_budget,
    )
    gain = F.col("bad_rejected") - control.rejection_cost * F.col("good_rejected")
    best = F.max_by(
        F.struct("cutoff", "good_rejected", "n_good", "bad_rejected"),
        F.struct(gain, "cutoff"),
    )
    selected = (
        certified.where(gain > 0).groupBy("stratum", "rule").agg(best.alias("best"))
    )
    cutoffs = stage_and_cleanup(
        selected.select("stratum", "rule", "best.*"), "certified"
    )

    rejected_bad = null_safe_join(
        binned.where("NOT is_good"), cutoffs, ["stratum", "rule"], also="step >= cutoff"
    )
    required_rules = (
        rejected_bad.groupBy("stratum", "doc_id")
        .agg(F.min("rule").alias("rule"))
        .select("stratum", "rule")
        .distinct()
    )
    return null_safe_join(cutoffs, required_rules, ["stratum", "rule"], "left_semi")


def _apply_quality_rules(
    docs: DataFrame, labels: DataFrame, control: RiskControl, *extra_cols: Column
) -> DataFrame:
    signals = stage_and_cleanup(
        compute_quality_signals(
            docs, F.col(control.stratum).alias("stratum"), *extra_cols
        ),
        "measures",
    )
    by_stratum = select_cutoffs(signals, labels, control).groupBy("stratum")
    cutoffs = stage_and_cleanup(
        by_stratum.agg(
            F.expr("sort_array(collect_list(struct(rule, cutoff))) AS cutoffs")
        ),
        "cutoffs",
    )
    rule_names = F.lit(list(control.rules))
    violations = F.filter(
        F.expr("coalesce(cutoffs, array())"),
        lambda x: _rule_bins(control)[x.rule] >= x.cutoff,
    )
    joined = null_safe_join(signals, cutoffs, ["stratum"], "left")
    evaluated = joined.withColumn(
        "failed_rules", F.transform(violations, lambda x: rule_names[x.rule])
    ).drop("cutoffs")
    return evaluated.withColumn(
        "kept", F.expr("NOT base_failed AND size(failed_rules) = 0")
    )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Return the ``compute_quality_signals`` columns plus ``stratum``, ``failed_rules`` and ``kept`` for each row.

    Null or empty text fails the base checks. A null stratum is treated as a separate stratum. Strata with no
    labels, or too few for the guarantee, get no cutoffs, so only the base checks apply. Null labels are ignored,
    and a document with conflicting labels counts as good. Texts with equal values get the same result, rows
    with a null or duplicate ``doc_id`` are evaluated independently, and empty input returns no rows.
    """
    return _apply_quality_rules(docs, labels, control)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Filter ``docs`` to the rows that pass ``evaluate_quality``, preserving all columns."""
    text_digest = digest(sanitize_text()).alias("digest")
    join_keys = ["stratum", "digest"]
    rejected = (
        _apply_quality_rules(docs, labels, control, text_digest)
        .where("NOT kept")
        .select(*join_keys)
        .distinct()
    )
    keyed_docs = docs.select(
        F.struct("*").alias("doc"), F.col(control.stratum).alias("stratum"), text_digest
    )
    return null_safe_join(keyed_docs, rejected, join_keys, "left_anti").select("doc.*")
