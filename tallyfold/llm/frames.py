"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.sources.staging import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a sanitized, non-null ``text``."""
    return docs.select("doc_id", sanitize_text().alias("text"))


def digest(text: Column) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash, for use as a join key."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def stage_and_cleanup(df: DataFrame, purpose: str) -> DataFrame:
    """Stage ``df`` on shared storage and let Spark delete its shuffle files immediately.

    Otherwise shuffle files remain until garbage collection, and a multi-step job needs enough
    disk space for all of its steps at once.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df, purpose)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stage_with_row_ids(df: DataFrame, purpose: str) -> DataFrame:
    """Stage ``df`` with a surrogate key ``row``, which is safe to join on even if ids are null or duplicated."""
    return stage_and_cleanup(
        df.withColumn("row", F.monotonically_increasing_id()), purpose
    )
