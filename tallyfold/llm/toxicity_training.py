"""Toxicity model training on a bounded sample of labelled texts.

The tagger is trained on token labels, taken from annotated spans where available. With only
document-level labels, a token is labelled toxic if it occurs in a toxic document and its word or prefix
is overrepresented in toxic documents, with both high lift and statistical significance.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.llm.blocks import iter_blocks
from tallyfold.llm.crf import fit_crf
from tallyfold.llm.frames import stage_and_cleanup, select_texts, sanitize_text
from tallyfold.llm.toxicity import Tokens, ToxicityModel, evidence, spellings
from tallyfold.llm.words import extend_hash
from tallyfold.operators.joins import null_safe_join

_BATCH_BYTES = 48 << 10
_TRAINING_STEPS = 600
# Minimum lift (toxic rate / clean rate) and log-likelihood ratio for a feature to count as a toxic cue.
_CUE_LIFT = 10
_CUE_SIGNIFICANCE = 10
# Under the prior, one high-confidence toxic token makes a text borderline and two make it toxic.
_PRIOR_COEFFICIENTS = np.array([-5.0, 6.0, 0.0])


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on the number and total bytes of distinct, untruncated texts in the training sample."""

    texts: int = 4000
    text_bytes: int = 5 << 20


def _sample_batches(
    labelled_keys: DataFrame, examples: DataFrame, limits: SampleLimits
) -> list[pa.RecordBatch]:
    """Sample ``examples`` into batches with a ``toxic`` label and a ``weight``, the inverse class sampling rate.

    ``labelled_keys`` holds only the text hash (``key``), ``bytes`` and ``toxic``, so no text is shuffled
    before the sample is selected. A text with both labels is treated as toxic.
    """
    deduplicated = labelled_keys.groupBy("key").agg(
        F.max("toxic").alias("toxic"), F.max("bytes").alias("bytes")
    )
    candidates = stage_and_cleanup(
        deduplicated.where(F.col("bytes") <= limits.text_bytes), "labelled"
    )
    toxic_keys, clean_keys = (
        candidates.where(condition).orderBy("key").limit(limits.texts)
        for condition in ("toxic", "NOT toxic")
    )
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("toxic").orderBy("key"))
    sampled_keys = (
        toxic_keys.union(clean_keys)
        .withColumn("bytes", cumulative_bytes)
        .where(F.col("bytes") <= limits.text_bytes)
    )
    matched = examples.withColumn("key", F.xxhash64("text")).join(
        F.broadcast(sampled_keys), "key"
    )
    sample = matched.dropDuplicates(["key"]).toArrow().sort_by("key")

    labels = sample["toxic"].to_numpy().astype(int)
    class_counts = np.array(
        candidates.selectExpr("count_if(NOT toxic)", "count_if(toxic)").first()
    )
    weighted = sample.append_column(
        "weight", pa.array(class_counts[labels] / np.bincount(labels)[labels])
    )
    return list(iter_blocks(weighted.to_batches(), _BATCH_BYTES))


def _find_toxic_cues(
    toxic_features: np.ndarray, clean_features: np.ndarray
) -> np.ndarray:
    """Return the features overrepresented in toxic texts, using a likelihood-ratio test and a minimum lift."""
    (values, counts), clean_features = np.unique(
        toxic_features, return_counts=True
    ), np.sort(clean_features)
    observed = np.array(
        [
            counts,
            clean_features.searchsorted(values, "right")
            - clean_features.searchsorted(values),
        ]
    )
    class_priors = np.array([[len(toxic_features) + 1], [len(clean_features) + 1]]) / (
        len(toxic_features) + len(clean_features) + 2
    )
    log_likelihood_ratio = (
        observed
        * np.log(np.maximum(observed, 1) / (class_priors * observed.sum(axis=0)))
    ).sum(axis=0)
    toxic_rate, clean_rate = observed / class_priors
    return values[
        (log_likelihood_ratio >= _CUE_SIGNIFICANCE)
        & (toxic_rate >= _CUE_LIFT * clean_rate)
    ]


def _token_occurrences(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return each token's document label, hash, prefix and context hash (token, neighbours and label)."""
    tokens = Tokens(batch["text"])
    in_toxic_doc = np.repeat(
        batch["toxic"].to_numpy(zero_copy_only=False), tokens.counts
    )
    return (
        in_toxic_doc,
        tokens.hashes,
        tokens.heads,
        extend_hash(extend_hash(*tokens.neighbours), tokens.hashes) + in_toxic_doc,
    )


def _tags_from_labels(batches: list[pa.RecordBatch]) -> np.ndarray:
    in_toxic_doc, hashes, prefixes, context_hashes = map(
        np.concatenate, zip(*map(_token_occurrences, batches))
    )
    # Deduplicate by context; otherwise every word of a heavily duplicated toxic text would become a cue.
    dedup_mask, tags = np.zeros((2, len(in_toxic_doc)), bool)
    dedup_mask[np.unique(context_hashes, return_index=True)[1]] = True
    for features in spellings(hashes, prefixes):
        tags[in_toxic_doc] |= np.isin(
            features[in_toxic_doc],
            _find_toxic_cues(
                features[dedup_mask & in_toxic_doc],
                features[dedup_mask & ~in_toxic_doc],
            ),
        )
    return tags


def _tags_from_spans(batch: pa.RecordBatch) -> np.ndarray:
    tokens = Tokens(batch["text"])
    token_indices = np.arange(tokens.counts.sum())
    starts, ends = tokens.offsets(token_indices, token_indices)
    tags = np.zeros(len(token_indices), bool)
    for doc_tokens, spans in zip(
        np.split(token_indices, tokens.counts.cumsum()), batch["spans"].to_pylist()
    ):
        for span in spans:
            tags[doc_tokens] |= (starts[doc_tokens] < span["end"]) & (
                ends[doc_tokens] > span["start"]
            )
    return tags


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by damped Newton steps, with a unit normal prior around ``_PRIOR_COEFFICIENTS``."""
    coefficients = _PRIOR_COEFFICIENTS
    for _ in range(50):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (weights * (labels - probs)) - (
            coefficients - _PRIOR_COEFFICIENTS
        )
        hessian = (features.T * weights * probs * (1 - probs)) @ features + np.eye(
            len(coefficients)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients + step / (1 + np.abs(step).max())
    return coefficients


def _fit(
    batches: list[pa.RecordBatch],
    tag_tokens: Callable[[list[pa.RecordBatch]], np.ndarray],
) -> ToxicityModel:
    if not batches:
        return ToxicityModel(fit_crf([], _TRAINING_STEPS), _PRIOR_COEFFICIENTS)
    tags = tag_tokens(batches)
    featurized = [
        (tokens.chains(), tokens.counts)
        for tokens in (Tokens(batch["text"]) for batch in batches)
    ]
    tags_by_batch = np.split(
        tags, np.cumsum([counts.sum() for _, counts in featurized])
    )
    crf = fit_crf(
        [
            (sequences, batch_tags)
            for (sequences, _), batch_tags in zip(featurized, tags_by_batch)
        ],
        _TRAINING_STEPS,
    )
    features = np.concatenate(
        [
            evidence(crf.marginals(sequences)[0], counts)
            for sequences, counts in featurized
        ]
    )
    sample = pa.Table.from_batches(batches)
    weights = sample["weight"].to_numpy()
    return ToxicityModel(
        crf,
        _fit_logistic(features, sample["toxic"].to_numpy(), weights / weights.mean()),
    )


def fit_from_labels(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Fit a model on the documents that appear in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Null labels and labels with no matching document are ignored, and conflicting labels resolve to toxic.
    No token is tagged unless both classes are present; with no examples, every text scores below 0.01.
    """
    texts = select_texts(docs)
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.expr("max(boolean(toxic)) AS toxic"))
    )
    keys = texts.selectExpr(
        "doc_id", "xxhash64(text) AS key", "octet_length(text) AS bytes"
    )
    batches = _sample_batches(
        null_safe_join(keys, doc_labels, ["doc_id"]), texts.select("text"), limits
    )
    return _fit(batches, _tags_from_labels)


def fit_from_spans(
    annotated: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Fit a model on each ``text`` and its toxic ``spans``, a list of ``start`` and ``end`` code point offsets.

    Null and empty spans are ignored, and a text without spans is clean. Examples are deduplicated by text.
    """
    spans = F.expr(
        "coalesce(filter(spans, span -> span.start < span.end), array()) AS spans"
    )
    examples = annotated.select(sanitize_text().alias("text"), spans)
    labelled_keys = examples.selectExpr(
        "xxhash64(text) AS key",
        "octet_length(text) AS bytes",
        "size(spans) > 0 AS toxic",
    )
    return _fit(
        _sample_batches(labelled_keys, examples, limits),
        lambda batches: np.concatenate([*map(_tags_from_spans, batches)]),
    )
