"""Main text extraction from web pages by two-pass block classification, based on Pomikálek, "Removing Boilerplate and
Duplicate Content from Web Corpora" (2011).

The first pass is context-free: blocks with high link density are bad, and long blocks with high stop word density
are good. The second pass assigns undecided blocks the label of their nearest decided neighbours.

Markup is also used. Menus, adverts, comments and similar boilerplate are bad regardless of content. If a page marks
up its article, the article boundaries count as good neighbours, and low stop word density inside it, as in
tables or unsupported languages, only leaves a block undecided. Otherwise, the same relaxed rules apply to
blocks that share a container with a good block.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.blocks import map_blocks, columns_ddl
from tallyfold.llm.frames import sanitize_text
from tallyfold.llm.page_blocks import Block, Zone, iter_page_parses

# The most frequent function words in English, German, French and Spanish, one string per language.
STOP_WORDS = frozenset(
    " ".join(
        [
            "a about all an and are as at be been but by can for from had has have he her his i if in is it its not "
            "of on or our she so that the their there they this to was we were which who will with would you",
            "als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat im in "
            "ist mit nach nicht sich sie sind um und von war werden wie wird zu",
            "à au aux avec ce cette dans de des du elle en est et il la le les mais ne nous on ou par pas plus pour "
            "que qui sa se son sont sur un une",
            "a al como con de del el en es esta este ha la las lo los más no o para pero por que se su sus un una y",
        ]
    ).split()
)


class BlockLabel(Enum):
    GOOD = auto()
    BAD = auto()
    NEARLY_GOOD = auto()
    SHORT = auto()


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds.

    Lengths are in code points. Link density is the fraction of a block's characters inside links, and stop word
    density is the fraction of its words found in ``stop_words``.
    """

    short_length: int = 70
    good_length: int = 200
    low_stop_density: float = 0.15
    good_stop_density: float = 0.2
    link_density: float = 0.3
    article_link_density: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS

    def classify(self, block: Block, in_article: bool) -> BlockLabel:
        """Classify a block independently of its neighbours (the first pass)."""
        link_density = block.link_chars / len(block.text)
        if block.zone in (Zone.FURNITURE, Zone.ARTICLE_HEADER):
            return BlockLabel.BAD
        if link_density > (
            self.article_link_density if in_article else self.link_density
        ):
            return BlockLabel.BAD
        if not in_article and "©" in block.text:
            return BlockLabel.BAD
        if len(block.text) < self.short_length:
            return BlockLabel.SHORT
        words = block.text.lower().split()
        stop_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if stop_density >= self.good_stop_density and (
            in_article or len(block.text) >= self.good_length
        ):
            return BlockLabel.GOOD
        return (
            BlockLabel.NEARLY_GOOD
            if in_article or stop_density >= self.low_stop_density
            else BlockLabel.BAD
        )


def _neighbour_labels(
    labels: Sequence[BlockLabel], undecided: set[BlockLabel], edge: BlockLabel
) -> Iterable[tuple[BlockLabel, BlockLabel]]:
    """Return the nearest decided label before and after each block."""

    def preceding_labels(ordered_labels: Iterable[BlockLabel]) -> list[BlockLabel]:
        return list(
            accumulate(
                ordered_labels,
                lambda previous, label: previous if label in undecided else label,
                initial=edge,
            )
        )[:-1]

    return zip(preceding_labels(labels), reversed(preceding_labels(reversed(labels))))


def _select_by_context(
    blocks: Sequence[Block], labels: Sequence[BlockLabel], edge: BlockLabel
) -> list[Block]:
    """Reclassify undecided blocks by context and return the good blocks (the second pass). ``edge`` pads both ends.

    A nearly good block needs one good neighbour. A short block needs one inside a marked-up article and two
    elsewhere, except for a heading, which only needs the following neighbour to be good.
    """
    neighbour_pairs = _neighbour_labels(
        labels, {BlockLabel.NEARLY_GOOD, BlockLabel.SHORT}, edge
    )
    labels = [
        (
            (BlockLabel.GOOD if BlockLabel.GOOD in neighbours else BlockLabel.BAD)
            if label is BlockLabel.NEARLY_GOOD
            else label
        )
        for label, neighbours in zip(labels, neighbour_pairs)
    ]
    content_blocks = []
    for block, label, neighbours in zip(
        blocks, labels, _neighbour_labels(labels, {BlockLabel.SHORT}, edge)
    ):
        prev_is_good, next_is_good = (
            neighbour is BlockLabel.GOOD for neighbour in neighbours
        )
        has_good_context = (
            (prev_is_good or next_is_good)
            if edge is BlockLabel.GOOD
            else next_is_good and (prev_is_good or block.is_heading)
        )
        if label is BlockLabel.GOOD or (label is BlockLabel.SHORT and has_good_context):
            content_blocks.append(block)
    return content_blocks


def _extract_zone_blocks(
    blocks: Sequence[Block], zone: Zone, rules: BlockRules
) -> list[Block]:
    zone_blocks = [block for block in blocks if block.zone is zone]
    return _select_by_context(
        zone_blocks,
        [rules.classify(block, in_article=True) for block in zone_blocks],
        edge=BlockLabel.GOOD,
    )


def _extract_page_blocks(blocks: Sequence[Block], rules: BlockRules) -> list[Block]:
    labels = [rules.classify(block, in_article=False) for block in blocks]
    if BlockLabel.GOOD not in labels and BlockLabel.NEARLY_GOOD in labels:
        # Promote the longest nearly good block so that the second pass has a good label to propagate.
        nearly_good_indices = (
            i for i, label in enumerate(labels) if label is BlockLabel.NEARLY_GOOD
        )
        labels[max(nearly_good_indices, key=lambda i: len(blocks[i].text))] = (
            BlockLabel.GOOD
        )
    content_containers = {
        block.container
        for block, label in zip(blocks, labels)
        if label is BlockLabel.GOOD and block.container
    }
    for i, block in enumerate(blocks):
        if block.container in content_containers and labels[i] is not BlockLabel.GOOD:
            labels[i] = (
                BlockLabel.BAD
                if rules.classify(block, in_article=True) is BlockLabel.BAD
                else BlockLabel.NEARLY_GOOD
            )
    return _select_by_context(blocks, labels, edge=BlockLabel.BAD)


def html_to_main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the text of the good blocks in the article, falling back to the main region and then the whole page."""
    for blocks in iter_page_parses(html):
        zone_blocks = _extract_zone_blocks(
            blocks, Zone.ARTICLE, rules
        ) or _extract_zone_blocks(blocks, Zone.MAIN, rules)
        if content_blocks := zone_blocks or _extract_page_blocks(blocks, rules):
            return "\n".join(block.text for block in content_blocks)
    return ""


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Extract the main text from each page's full ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Blocks are joined with a single newline. Null or empty HTML and pages with no good block produce an empty
    string; malformed markup is parsed on a best-effort basis. Null or duplicate ids and URLs pass through
    unchanged, and empty input returns an empty result. No shuffle is required.
    """

    def extract_batch(block: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.array(
            [html_to_main_text(html, rules) for html in block["text"].to_pylist()],
            pa.string(),
        )
        return block.drop_columns("text").append_column("text", texts)

    sanitized_pages = pages.select(
        "page_id", "url", sanitize_text("html").alias("text")
    )
    extracted = map_blocks(
        sanitized_pages,
        extract_batch,
        columns_ddl(sanitized_pages, *sanitized_pages.columns),
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
