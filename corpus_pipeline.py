"""Build training sequences from raw documents: filter toxic and low-quality text, deduplicate, then pack.

Each stage consumes the output of the previous stage. The filters return the retained rows unchanged, with
all their columns, and every stage returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.llm.frames import stage_and_cleanup
from tallyfold.llm.jaccard import SimilarityConfig, drop_near_duplicates
from tallyfold.llm.packing import pack_documents
from tallyfold.llm.quality import drop_low_quality
from tallyfold.llm.queries import (
    END_ID,
    TOXICITY_FOLDS,
    WINDOW,
    held_out,
    load_training_vocabulary,
)
from tallyfold.llm.toxicity import drop_toxic
from tallyfold.llm.toxicity_training import fit_from_labels
from tallyfold.sources.tables import Tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a tagger trained on labelled rows of ``docs``. Null and empty texts are kept."""
    labels = Tables(spark, sf_dir).read("labels").where(~held_out(TOXICITY_FOLDS))
    return drop_toxic(docs, fit_from_labels(docs, labels))


def remove_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, very short, repetitive, or outside the risk-controlled thresholds for their language."""
    return drop_low_quality(docs, Tables(spark, sf_dir).read("labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on five-word shingles, keeping one row with the lowest id per cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk each document, then pack the chunks into sequences that share the same source mixture."""
    return pack_documents(docs, load_training_vocabulary(), END_ID, WINDOW)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_junk),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, storing each result as Parquet under ``spark.checkpoint.dir``."""
    docs = Tables(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        docs = stage_and_cleanup(stage(spark, docs, sf_dir), name)
    return docs
