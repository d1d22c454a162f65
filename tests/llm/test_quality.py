import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F

from tallyfold.llm import queries
from tallyfold.llm.quality import (
    RiskControl,
    drop_low_quality,
    evaluate_quality,
    select_cutoffs,
    max_allowed_failures,
)
from tallyfold.llm.quality_signals import compute_quality_signals
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, split_into_words

LABEL_SCHEMA = "doc_id long, quality int"


def compute_reference_counts(text: str | None) -> tuple:
    words = split_into_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_quality_signals_match_python_reference(spark):
    rng = random.Random(2)
    repeated_phrase = " ".join("abcdefghijklmno")
    rows = [
        (n, "".join(rng.choices(["a ", "a ", "b ", "A\n", "\n", "# "], k=n)))
        for n in range(150)
    ]
    # Boundary cases: exactly 30% repeated words, and just over 30%.
    rows += [
        (200 + n, f"{repeated_phrase} {' '.join(map(str, range(n)))} {repeated_phrase}")
        for n in (70, 69)
    ] + EDGE_CASE_ROWS
    actual_df = compute_quality_signals(documents(spark, rows)).drop(
        "n_lines", "n_capitals", "n_stutters"
    )
    assert_same_rows(
        to_tuples(actual_df),
        [(doc_id, *compute_reference_counts(text)) for doc_id, text in rows],
    )


def test_words_split_only_on_ascii_whitespace_at_any_position(spark):
    rows = list(enumerate(map("".join, product(" \t\n\v\f\r\x1c\xa0a🙂", repeat=3))))
    actual_df = compute_quality_signals(documents(spark, rows)).drop(
        "n_lines", "n_capitals", "n_stutters"
    )
    assert_same_rows(
        to_tuples(actual_df),
        [(doc_id, *compute_reference_counts(text)) for doc_id, text in rows],
    )


def test_binomial_bound_is_exact(spark):
    def compute_exact_bound(trials, risk, alpha):
        risk = Fraction(str(risk))
        pmf = (
            math.comb(trials, k) * risk**k * (1 - risk) ** (trials - k)
            for k in range(int(trials * risk) + 1)
        )
        return sum(cdf <= alpha for cdf in accumulate(pmf)) - 1

    cases = list(product([0, 1, 58, 59, 300, 2500], [0.01, 0.05, 0.4], [0.05, 0.001]))
    cases_df = spark.createDataFrame(cases, "trials long, risk double, level double")
    actual_df = cases_df.withColumn(
        "tolerated", max_allowed_failures(*map(F.col, cases_df.columns))
    )
    assert to_tuples(actual_df) == [
        (*case, compute_exact_bound(*case)) for case in cases
    ]


def test_true_risk_is_within_bound_in_every_stratum(spark):
    # High-quality documents have uniform signals, so each cutoff's true risk is known. Low-quality ones reward overly strict cutoffs.
    signals_df = spark.range(120_000, numPartitions=4).selectExpr(
        "id AS doc_id",
        "id div 4000 AS stratum",
        "false AS base_failed",
        "int(id % 2) AS quality",
        *(
            f"if(id % 2 = 1, rand({seed}), 0.7 + 0.3 * rand({seed + 5})) AS value{seed}"
            for seed in (1, 2)
        ),
    )
    risk_control = RiskControl(
        risk=0.1, rejection_cost=1.0, rules={"one": "value1", "two": "value2"}
    )
    cutoffs = select_cutoffs(signals_df, signals_df, risk_control).collect()
    assert len(cutoffs) == 60
    assert all(0.02 < 1 - row.cutoff / 1000 <= 0.05 for row in cutoffs)


def test_redundant_rule_is_not_selected(spark):
    signals_df = spark.range(2000).selectExpr(
        "id AS doc_id", "0 AS stratum", "false base_failed", "int(id > 99) quality"
    )
    rules = {
        "first": "int(doc_id < 60)",
        "redundant": "int(doc_id < 30)",
        "further": "int(doc_id BETWEEN 50 AND 99)",
    }
    cutoffs_df = select_cutoffs(signals_df, signals_df, RiskControl(rules=rules))
    assert sorted(to_tuples(cutoffs_df.select("rule", "bad_rejected"))) == [
        (0, 60),
        (2, 50),
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    """Return rows and labels where symbols indicate low quality in every stratum but 'code'. 'rare' has few labels."""
    rows, labels = [], [(None, 0), (1, None), (2, 0)]
    for lang, size in (("prose", 200), (None, 200), ("code", 200), ("rare", 20)):
        for doc_id in range(len(rows), len(rows) + size):
            is_low_quality = doc_id % 10 == 0
            rows.append(
                (
                    doc_id,
                    prose(doc_id, 50).replace(
                        " ", " | " if is_low_quality or lang == "code" else " "
                    ),
                    lang,
                )
            )
            labels.append((doc_id, int(not is_low_quality)))
    return rows, spark.createDataFrame(labels, LABEL_SCHEMA)


def test_cutoffs_apply_only_to_strata_with_supporting_labels(spark, labelled):
    rows, labels_df = labelled
    # Duplicate rows must not inflate the sample size of a stratum with too few labels.
    docs_df = documents(
        spark,
        [
            *rows,
            *rows[-20:] * 20,
            (9000, rows[0][1], "prose"),
            (9001, rows[0][1], "unlabelled"),
        ],
    )
    rejected = to_tuples(
        evaluate_quality(docs_df, labels_df)
        .where("NOT kept")
        .select("doc_id", "failed_rules")
    )
    assert sorted(rejected) == [
        (doc_id, ["symbols"]) for doc_id in (*range(0, 400, 10), 9000)
    ]


def test_drop_low_quality_keeps_exactly_the_passing_rows(spark, labelled):
    rows, labels_df = labelled
    expected = [row for row in rows if row[0] % 10 or row[0] >= 400] + [
        (None, prose(1, 30)),
        rows[1],
        EDGE_CASE_ROWS[10],
    ]
    docs_df = documents(spark, [*rows, (None, prose(1, 30)), rows[1], *EDGE_CASE_ROWS])
    assert_same_rows(
        to_tuples(drop_low_quality(docs_df, labels_df)),
        to_tuples(documents(spark, expected)),
    )


def test_handles_empty_inputs(spark):
    empty_labels_df = spark.createDataFrame([], LABEL_SCHEMA)
    assert evaluate_quality(documents(spark, []), empty_labels_df).isEmpty()
    results_df = evaluate_quality(
        documents(spark, [(1, prose(1, 20)), (2, prose(1, 19))]), empty_labels_df
    )
    assert sorted(to_tuples(results_df.select("doc_id", "kept"))) == [
        (1, True),
        (2, False),
    ]


def test_corpus_filter_drops_low_quality_and_retains_high_quality_documents(
    spark, data_root
):
    results_df = queries.quality_verdicts(spark, str(data_root / "sf0.1")).where(
        "NOT base_failed"
    )
    labelled_df = results_df.join(
        spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet")), "doc_id"
    )
    retention_rates = dict(
        to_tuples(labelled_df.groupBy("quality").agg(F.expr("avg(int(kept))")))
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05
