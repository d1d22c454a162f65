"""Quality signals computed over each document's full text, in pure Spark SQL and without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.frames import WORD_PATTERN, sanitize_text

_WINDOW_SIZE = 8
_MIN_WORDS = 20
_MAX_REPEATED_PERCENT = 30

_WINDOW_HASHES = f"""
    if(size(hashes) < {_WINDOW_SIZE}, array(),
       transform(sequence(1, size(hashes) - {_WINDOW_SIZE - 1}), start -> xxhash64(slice(hashes, start, {_WINDOW_SIZE}))))"""
# Most texts have no duplicate windows, and checking that with a hash set is much cheaper than sorting.
_SORTED_WINDOWS = """
    if(size(array_distinct(windows)) = size(windows), array(),
       sort_array(transform(windows, (hash, start) -> struct(hash, start))))"""
_REPEATED_STARTS = """
    sort_array(filter(sorted, (this, place) -> this.hash = get(sorted, place - 1).hash
                                            OR this.hash = get(sorted, place + 1).hash).start)"""
_COVERED_WORDS = f"""
    aggregate(transform(starts, (start, place) -> least({_WINDOW_SIZE}, get(starts, place + 1) - start)),
              0L, (total, words) -> total + words)"""


def compute_quality_signals(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``extra_cols`` and these signals for each ``text``, splitting words on ASCII whitespace.

    - ``n_words``: word count. ``word_chars``: total code points in those words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``. ``n_capitals``: uppercase letters.
    - ``n_lines``: lines containing a word. ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_stutters``: words identical to the preceding word.
    - ``n_repeat_words``: words covered by any 8-word window that occurs more than once, compared by 64-bit hash.
    - ``base_failed``: true if the text has fewer than 20 words or more than 30% of them are in repeated windows.

    Null or empty text has all counts equal to 0, so it fails the base checks.
    """
    df = docs.select(
        F.struct("doc_id", *extra_cols).alias("doc"), sanitize_text().alias("text")
    )
    intermediate_cols = {
        "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        "hashes": F.expr("transform(words, word -> xxhash64(word))"),
        "windows": F.expr(_WINDOW_HASHES),
        "sorted": F.expr(_SORTED_WINDOWS),
        "starts": F.expr(_REPEATED_STARTS),
    }
    for name, expr in intermediate_cols.items():
        df = df.withColumn(name, expr)
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.expr("size(lines) - size(array_distinct(lines))"),
        "n_repeat_words": F.expr(_COVERED_WORDS),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_stutters": F.expr(
            "size(filter(hashes, (hash, place) -> hash = get(hashes, place - 1)))"
        ),
    }
    signals = df.select(
        "doc.*", *(count.cast("long").alias(name) for name, count in counts.items())
    )
    base_failed_sql = f"n_words < {_MIN_WORDS} OR 100 * n_repeat_words > {_MAX_REPEATED_PERCENT} * n_words"
    return signals.withColumn("base_failed", F.expr(base_failed_sql))
