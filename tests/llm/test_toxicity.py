"""Test toxicity model training and scoring. All insults are made-up words."""

import random
import re
import shutil
import zlib
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest

from tallyfold.llm import queries, toxicity_training
from tallyfold.llm.crf import LinearChainCRF, TokenSequences
from tallyfold.llm.toxicity import drop_toxic, score_toxicity
from tallyfold.llm.toxicity_training import (
    SampleLimits,
    fit_from_labels,
    fit_from_spans,
)
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose

INSULTS = ["grumbok", "snarvél", "blatherpox"]


def with_insults(seed: int, insults=INSULTS) -> str:
    rng = random.Random(seed)
    words = prose(seed, 80).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def extract_toxic_spans(spark, model, text: str) -> list[str]:
    return [
        text[span.start : span.end]
        for span in score_toxicity(documents(spark, [(1, text)]), model).first().spans
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, with_insults(seed) if seed % 5 == 0 else prose(seed, 80))
        for seed in range(300)
    ]
    rows += [(1000 + 5 * i, f"{rows[0][1]} bystander w1 {i}") for i in range(40)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (5, 0),
        (99_999, 1),
    ]
    rows += [(None, "w1 w2"), (1, None)]
    return documents(spark, rows), spark.createDataFrame(
        labels, "doc_id long, toxic int"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_from_labels(*labelled)


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 1.5, 9.0])
def test_crf_marginals_match_brute_force_enumeration(coupling):
    weights = np.random.default_rng(1).normal(-coupling / 2, 3, 10)
    is_first = np.isin(np.arange(10), [0, 6, 7])
    tag_sequences = np.array(list(product([0, 1], repeat=10)))
    adjacent_pair_counts = sum(
        tag_sequences[:, a] * tag_sequences[:, b]
        for a, b in pairwise(range(10))
        if not is_first[b]
    )
    potentials = np.exp(tag_sequences @ (weights - 1) + coupling * adjacent_pair_counts)
    marginals, pair_expectation = LinearChainCRF(weights, -1, coupling).marginals(
        TokenSequences(np.arange(10)[None], is_first)
    )
    assert marginals == pytest.approx(potentials @ tag_sequences / potentials.sum())
    assert pair_expectation == pytest.approx(
        potentials @ adjacent_pair_counts / potentials.sum()
    )


def test_classifies_unseen_texts_and_uses_code_point_offsets(spark, model):
    rows = [
        (seed, with_insults(seed) if seed % 2 else prose(seed, 80))
        for seed in range(5000, 5100)
    ]
    predictions_df = score_toxicity(documents(spark, rows), model).select(
        "doc_id", "predicted"
    )
    assert sorted(to_tuples(predictions_df)) == [(seed, seed % 2) for seed, _ in rows]
    assert extract_toxic_spans(
        spark, model, "🙂 İ 東京 w1 “SNARVÉL”, w2 w3—grumbok"
    ) == ["SNARVÉL", "grumbok"]


def test_benign_words_from_duplicated_toxic_text_are_not_flagged(spark, model):
    assert extract_toxic_spans(spark, model, "w1 bystander w1 bystander") == []


def test_detects_toxic_span_at_end_of_long_text(spark, model):
    assert extract_toxic_spans(spark, model, prose(7, 100_000) + " blatherpox") == [
        "blatherpox"
    ]


def test_edge_case_rows_pass_toxicity_filter_unchanged(spark, model):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (77, with_insults(77))])
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs_df, model).collect())
    assert_same_rows(
        to_tuples(drop_toxic(docs_df, model)),
        to_tuples(documents(spark, EDGE_CASE_ROWS)),
    )


def test_fit_from_spans_learns_toxic_phrases_made_of_benign_words(spark):
    texts = [
        with_insults(seed, ["soggy turnip"] if seed % 3 else ["soggy", "turnip"])
        for seed in range(300)
    ]
    rows = [
        (text, [match.span() for match in re.finditer("soggy turnip", text)])
        for text in texts
    ]
    rows += [(None, None), ("w1", [None, (None, 3), (2, 2)])]
    model = fit_from_spans(
        spark.createDataFrame(
            rows, "text string, spans array<struct<start: int, end: int>>"
        )
    )
    assert extract_toxic_spans(
        spark, model, "w1 soggy w2 w1 turnip w3 w1 Soggy  turnip w2"
    ) == ["Soggy  turnip"]


def test_training_sample_respects_limits(labelled, monkeypatch):
    monkeypatch.setattr(
        toxicity_training,
        "_fit",
        lambda batches, _: pd.concat(batch.to_pandas() for batch in batches),
    )
    assert fit_from_labels(*labelled, SampleLimits(texts=7)).groupby(
        "toxic"
    ).size().tolist() == [7, 7]
    sample = fit_from_labels(*labelled, SampleLimits(text_bytes=2000))
    assert (
        sample.text.str.encode("utf-8")
        .map(len)
        .groupby(sample.toxic)
        .sum()
        .between(1000, 2000)
        .all()
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)], [(1, 1), (2, 0)]])
def test_insufficient_labels_produce_no_toxic_predictions(spark, labels):
    docs_df = documents(spark, [(1, "grumbok"), (2, "")])
    model = fit_from_labels(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert to_tuples(score_toxicity(docs_df, model).select("predicted", "spans")) == [
        (0, []),
        (0, []),
    ]
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    labels = pd.read_parquet(f"{data_dir}/labels.parquet").set_index("doc_id")
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels.index]
    )
    scores = (
        queries.toxicity_scores(spark, data_dir)
        .toPandas()
        .set_index("doc_id")
        .loc[labels.index]
    )
    assert (scores.held_out == held_out).all()
    y_pred = scores.predicted[held_out]
    y_true = labels.toxic[held_out]
    assert 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum()) > 0.9

    shutil.copyfile(f"{data_dir}/documents.parquet", tmp_path / "documents.parquet")
    labels.assign(
        toxic=labels.toxic ^ held_out.astype("int32")
    ).reset_index().to_parquet(tmp_path / "labels.parquet")
    flipped_label_scores = (
        queries.toxicity_scores(spark, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
        .loc[labels.index]
    )
    assert (flipped_label_scores.score == scores.score).all()
