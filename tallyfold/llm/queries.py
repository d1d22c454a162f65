"""Queries that run each corpus operator on its full input table in a data directory, with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm import bpe, jaccard, language_model, neighbours
from tallyfold.llm.extraction import extract_main_text
from tallyfold.llm.licenses import scan_licenses
from tallyfold.llm.packing import pack_documents
from tallyfold.llm.quality import evaluate_quality
from tallyfold.llm.token_counts import length_histogram
from tallyfold.llm.toxicity import score_toxicity
from tallyfold.llm.toxicity_training import fit_from_labels
from tallyfold.llm.vocabulary import Vocabulary
from tallyfold.sources.tables import Tables

END_ID = 1
WINDOW = 2048
TOXICITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7


def _tokenizer_file(filename: str, tokenizer_dir: str | None) -> Path:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"name the folder that holds {filename}, as an argument or in TOKENIZER_DIR"
        )
    return Path(tokenizer_dir, filename)


def load_training_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary used for token counting and sequence packing."""
    return Vocabulary.from_tokenizer_file(
        _tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    )


def held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the evaluation fold, one of ``num_folds``. False for null IDs."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, from a model trained without the held-out 25%."""
    tables = Tables(spark, data_dir)
    docs = tables.read("documents")
    is_held_out = held_out(TOXICITY_FOLDS)
    model = fit_from_labels(docs, tables.read("labels").where(~is_held_out))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out, "score", "predicted", "spans"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license names and notices in each document."""
    return scan_licenses(Tables(spark, data_dir).read("documents"))


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return a histogram of document token lengths, with each length's quantile and what truncating there retains."""
    return length_histogram(
        Tables(spark, data_dir).read("documents"),
        load_training_vocabulary(tokenizer_dir),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the multilingual vocabulary, and checksum the IDs and decoded bytes."""
    vocabulary = Vocabulary.from_ranks_file(
        _tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return bpe.encode_documents(
        Tables(spark, data_dir).read("documents"), vocabulary
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences that match the corpus source mixture, and return each piece's position."""
    docs = Tables(spark, data_dir).read("documents")
    pieces = pack_documents(
        docs, load_training_vocabulary(tokenizer_dir), END_ID, WINDOW
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(Tables(spark, data_dir).read("pages"))


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose four-word shingles have Jaccard similarity >= 0.85."""
    config = jaccard.SimilarityConfig(width=4, threshold=0.85)
    return jaccard.near_duplicate_groups(
        Tables(spark, data_dir).read("documents"), config
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with one of seven folds held out."""
    docs = Tables(spark, data_dir).read("documents")
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    model = language_model.train_model(docs.where(~is_held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    scores = language_model.score_documents(docs, model)
    return scores.select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the base checks and its language's cutoffs."""
    tables = Tables(spark, data_dir)
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = evaluate_quality(tables.read("documents"), tables.read("labels"))
    return results.select("doc_id", *signal_cols, "base_failed", "kept", "failed_rules")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for each embedding whose ID is divisible by 20."""
    vectors = Tables(spark, data_dir).read("embeddings")
    return neighbours.search(vectors.where("vec_id % 20 = 0"), vectors, k=20).neighbours
