"""Exact token statistics from a histogram of document lengths.

The corpus is encoded once and aggregated to one row per length; T tokens produce fewer than sqrt(2 T) + 1
rows. Totals, quantiles and truncation statistics are all derived from the suffix sums of these rows.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.arrays import list_lengths
from tallyfold.llm.blocks import get_encoding_block_bytes, iter_blocks
from tallyfold.llm.frames import stage_and_cleanup, sanitize_text
from tallyfold.llm.vocabulary import Vocabulary, encode_block
from tallyfold.operators.running import running_totals


def length_histogram(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per distinct token count, ``n_tokens``, of the ``text`` column of ``docs``.

    - ``n_docs``: the number of documents of exactly that length.
    - ``docs_at_least``, ``tokens_at_least``: document and token counts for documents of that length or more.
    - ``quantile``: the fraction of documents of that length or less.
    - ``truncated_tokens``: the tokens that remain if every document is truncated to that length.
    - ``total_docs``, ``total_tokens``: corpus totals, identical in every row.

    A null or empty text has length 0, duplicate rows are all counted, and empty input returns no rows.
    """
    block_bytes = get_encoding_block_bytes(docs)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        for block in iter_blocks(batches, block_bytes):
            yield pa.record_batch(
                {"n_tokens": list_lengths(encode_block(block["text"], encoder))}
            )

    lengths = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_tokens, "n_tokens long"
    )
    counts = stage_and_cleanup(
        lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")), "lengths"
    )
    longest_first = [F.desc("n_tokens")]
    suffix_sums = running_totals(
        counts,
        [],
        longest_first,
        docs=F.col("n_docs"),
        tokens=F.expr("n_docs * n_tokens"),
    )
    return suffix_sums.selectExpr(
        "n_tokens",
        "n_docs",
        "docs AS docs_at_least",
        "tokens AS tokens_at_least",
        "(docs_total - docs + n_docs) / docs_total AS quantile",
        "tokens_total - tokens + n_tokens * docs AS truncated_tokens",
        "docs_total AS total_docs",
        "tokens_total AS total_tokens",
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """For each quantile ``share`` in [0, 1], return the smallest ``n_tokens`` covering that fraction of documents."""
    if not all(0 <= quantile <= 1 for quantile in quantiles):
        raise ValueError("shares lie between 0 and 1")
    # Use decimals: in binary floating point, 0.07 * 100 exceeds 7 and would round up to the wrong rank.
    decimal_quantiles = F.array(
        *(F.lit(Decimal(str(quantile))) for quantile in quantiles)
    )
    rank = F.greatest(F.ceil(F.col("share") * F.col("total_docs")), F.lit(1))
    num_shorter = F.col("total_docs") - F.col("docs_at_least")
    exploded = histogram.withColumn("share", F.explode(decimal_quantiles))
    matched = exploded.where(
        rank.between(num_shorter + 1, num_shorter + F.col("n_docs"))
    )
    return matched.select(F.col("share").cast("double"), "n_tokens")


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``truncated_docs``, ``kept_tokens`` and ``lost_tokens`` for each distinct ``context_limit``."""
    if any(limit < 0 for limit in limits):
        raise ValueError("a context limit cannot be negative")
    exploded = histogram.withColumn(
        "context_limit", F.explode(F.lit(sorted(set(limits))).cast("array<long>"))
    )
    # Suffix sums decrease with length, so the maximum above a limit covers all truncated documents.
    over_limit = exploded.groupBy("context_limit", "total_tokens").agg(
        F.expr("max(if(n_tokens > context_limit, docs_at_least, 0)) AS truncated_docs"),
        F.expr("max(if(n_tokens > context_limit, tokens_at_least, 0)) AS tokens"),
    )
    lost_tokens = F.expr("tokens - context_limit * truncated_docs")
    kept_tokens = F.col("total_tokens") - lost_tokens
    return over_limit.select(
        "context_limit",
        "truncated_docs",
        kept_tokens.alias("kept_tokens"),
        lost_tokens.alias("lost_tokens"),
    )
