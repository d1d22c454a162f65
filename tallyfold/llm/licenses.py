"""License notice detection using an exact set-containment join of text blocks and templates in plain Spark SQL.

A block matches a template if it contains at least a given fraction of the template's distinct words. Words are
ranked by the number of corpus blocks that contain them, rarest first. A candidate pair must share a word
in the short prefixes of both sets and pass length and position filters before it is verified.
The templates are an argument of bounded size, so their index is broadcast and no text is shuffled.

A-Z is lower-cased, and a word is a run of ASCII letters, digits and non-ASCII characters. A block ends
at a line that ends a sentence or at a blank line, so a line-wrapped notice stays in one block.
"""

import math
import re
import string
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.frames import stage_with_row_ids, select_texts
from tallyfold.llm.license_texts import PHRASES, TEMPLATES

DEFAULT_THRESHOLD = 0.9

_SEPARATOR = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATOR}]+"
_BLOCK_END = r"[.!?\n][\t\r ]*+\n"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _words(text: str) -> list[str]:
    words = re.findall(_WORD, text.translate(_LOWER_CASE))
    if not words:
        raise ValueError(f"{text!r} has no words")
    return words


def _phrase_positions(phrase: str, label: str) -> Column:
    """Return the start index (``word``) and ``label`` of each occurrence of the phrase in ``words``."""
    phrase_words = _words(phrase)
    indices = F.expr("sequence(0, size(words) - 1)")
    starts = F.filter(
        indices,
        lambda start: F.slice("words", start + 1, len(phrase_words))
        == F.lit(phrase_words),
    )
    positions = F.transform(
        starts,
        lambda start: F.struct(
            start.cast("long").alias("word"), F.lit(label).alias("label")
        ),
    )
    # Few texts contain the phrase, and a regex prefilter rejects the rest much faster than scanning the word array.
    return F.when(
        F.col("text").rlike(f"[{_SEPARATOR}]++".join(phrase_words)), positions
    ).otherwise(F.array())


def _read(
    docs: DataFrame, vocabulary: list[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Extract ``n_words``, phrase positions (``places``) and template words per block (``blocks``) in one pass."""
    lowercased = select_texts(docs).withColumn(
        "text", F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    )
    blocks = F.transform(
        F.split("text", _BLOCK_END),
        lambda block: F.regexp_extract_all(block, F.lit(_WORD), 0),
    )
    tokenized = lowercased.withColumn("blocks", blocks).withColumn(
        "words", F.flatten("blocks")
    )
    empty_positions = F.array().cast("array<struct<word: long, label: string>>")
    template_words = F.transform(
        "blocks",
        lambda words: F.array_distinct(
            F.filter(words, lambda word: word.isin(vocabulary))
        ),
    )
    return tokenized.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.concat(
            empty_positions, *map(_phrase_positions, phrases, phrases.values())
        ).alias("places"),
        template_words.alias("blocks"),
    )


def _ranked_templates(
    ranked_words: list[str], templates: Mapping[str, str], threshold: float
) -> tuple[Column, int]:
    """Return rows of ``label``, ``template`` (word ranks) and ``needed`` overlap, plus the minimum ``needed``."""
    entries, required_overlaps = [], []
    for text, label in templates.items():
        tokens = sorted({ranked_words.index(word) for word in _words(text)})
        required_overlaps.append(math.ceil(Fraction(str(threshold)) * len(tokens)))
        fields = {"label": label, "template": tokens, "needed": required_overlaps[-1]}
        entries.append(
            F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
        )
    return F.inline(F.array(*entries)), min(required_overlaps)


def _match_templates(
    blocks: DataFrame,
    vocabulary: list[str],
    templates: Mapping[str, str],
    threshold: float,
) -> DataFrame:
    """Join ``blocks`` (``row``, ``block``, ``words``) with the templates that they contain."""
    word_frequencies = dict(
        blocks.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    ranked_words = sorted(vocabulary, key=lambda word: word_frequencies.get(word, 0))
    template_rows, min_overlap = _ranked_templates(ranked_words, templates, threshold)
    template_prefix = "posexplode(slice(template, 1, size(template) - needed + 1)) AS (template_place, token)"
    index = (
        blocks.sparkSession.range(1)
        .select(template_rows)
        .selectExpr("*", template_prefix)
    )

    # Search the most frequent words first so that most lookups finish in a few steps.
    ranks = F.transform(
        "words",
        lambda word: (
            len(ranked_words) - F.array_position(F.lit(ranked_words[::-1]), word)
        ).cast("int"),
    )
    eligible_blocks = blocks.where(F.size("words") >= min_overlap)
    block_prefix = f"posexplode(slice(tokens, 1, size(tokens) - {min_overlap} + 1)) AS (place, token)"
    prefixes = eligible_blocks.select(
        "row", "block", F.sort_array(ranks).alias("tokens")
    ).selectExpr("*", block_prefix)

    position_filter = (
        "least(size(tokens) - place, size(template) - template_place) >= needed"
    )
    candidates = prefixes.join(F.broadcast(index), "token").where(position_filter)
    verified = candidates.withColumn(
        "common", F.array_intersect("template", "tokens")
    ).where("size(common) >= needed")
    # The join emits a pair once per shared prefix word. Keeping only the first deduplicates without a shuffle.
    return verified.where("token = array_min(common)").selectExpr(
        "row", "block", "label", "size(common) / size(template) AS containment"
    )


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    threshold: float = DEFAULT_THRESHOLD,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Detect licenses in the full ``text`` of each row. ``templates`` and ``phrases`` map text to a label.

    - ``doc_id``, ``n_words``.
    - ``n_base``, ``first_word``, ``last_word``, ``base_labels``: the number of occurrences of
      ``phrases``, the zero-based word indices where the first and last start, and their labels.
    - ``matches``: ``block`` index, ``label`` and ``containment`` of every template that meets ``threshold``.
    - ``labels``: phrase and template labels combined. Labels are distinct, sorted and comma-separated.
    - ``score``: 1 if a phrase matches, otherwise the highest containment, or 0 if nothing matches.

    Null or empty text has no words, no labels and null word indices. Rows with a null or duplicate
    ``doc_id`` are scanned independently, and empty input returns an empty result.
    """
    if not templates or not 0 < threshold <= 1:
        raise ValueError("a scan needs templates, and a threshold above 0 and up to 1")
    vocabulary = sorted({word for text in templates for word in _words(text)})
    parsed = stage_with_row_ids(_read(docs, vocabulary, phrases), "license-words")
    matches = _match_templates(
        parsed.selectExpr("row", "posexplode(blocks) AS (block, words)"),
        vocabulary,
        templates,
        threshold,
    )
    doc_matches = matches.groupBy("row").agg(
        F.expr("sort_array(collect_list(struct(block, label, containment))) AS matches")
    )
    joined = (
        parsed.drop("blocks")
        .join(doc_matches, "row", "left")
        .withColumn("matches", F.expr("coalesce(matches, array())"))
    )
    return joined.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places.word) AS first_word",
        "array_max(places.word) AS last_word",
        "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(places.label, matches.label)), ',') AS labels",
        "if(size(places) > 0, 1D, coalesce(array_max(matches.containment), 0D)) AS score",
        "matches",
    )
