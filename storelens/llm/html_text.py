"""Main text extraction from web pages by two-pass block classification (Pomikálek's thesis, 2011).

The first pass classifies each block independently by length, link density and stop-word density.
The second pass resolves blocks that were too short to classify using their nearest good or bad
neighbours. Both passes use semantic markup for menus, adverts or the article when it is present.
Otherwise, the first pass falls back to layout heuristics.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from storelens.llm import html_layout
from storelens.llm.batches import KeepColumns, annotate, as_valid_utf8
from storelens.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    MAIN,
    UNMARKED,
    Block,
    Page,
    split_blocks,
)

# The most common function words in English, German, French and Spanish, one string per language.
STOP_WORDS = frozenset(
    " ".join(
        [
            "a an and are as at be but by for from had has have he her his i in is it its not of on"
            " or she that the their they this to was we were which will with you",
            "als am auch auf aus bei das dem den der des die ein eine einen er es für hat ich im in"
            " ist mit nach nicht sich sie sind und von war wird zu",
            "à au avec ce d dans de des du elle en est et il l la le les ne nous on ou par pas plus"
            " pour que qui se son sont sur un une",
            "a al como con de del el en es la las lo los más no o para pero por que se su sus un"
            " una y",
        ]
    ).split()
)

GOOD = "good"
NEAR_GOOD = "near_good"
SHORT = "short"
BAD = "bad"

_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds. Lengths are in characters and densities are ratios."""

    short_length: int = 70
    long_length: int = 200
    max_link_density: float = 0.33
    max_link_density_in_article: float = 0.66
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    stop_words: Collection[str] = STOP_WORDS

    def judge(self, block: Block) -> str:
        """Classify a block without considering its neighbours."""
        in_content_zone = block.zone > UNMARKED
        link_threshold = (
            self.max_link_density_in_article
            if in_content_zone
            else self.max_link_density
        )
        is_link_heavy = block.link_chars > link_threshold * len(block.text)
        if block.zone == FURNITURE or (
            is_link_heavy and not (in_content_zone and block.heading == 1)
        ):
            return BAD
        if len(block.text) < self.short_length:
            return SHORT
        words = _WORD.findall(block.text.lower())
        stop_density = sum(map(self.stop_words.__contains__, words)) / max(
            len(words), 1
        )
        if (
            stop_density >= self.high_stop_density
            and len(block.text) >= self.long_length
        ):
            return GOOD
        return NEAR_GOOD if stop_density >= self.low_stop_density else SHORT


def _find_content_zone(blocks: Sequence[Block], labels: Sequence[str]) -> int:
    """Return the most specific marked-up zone with a headline or prose rather than only teasers."""
    has_prose = GOOD in labels
    zones = {
        block.zone
        for block, label in zip(blocks, labels)
        if label == GOOD or (label != BAD and (block.heading == 1 or not has_prose))
    }
    return next((zone for zone in (ARTICLE, MAIN) if zone in zones), UNMARKED)


def _classify_blocks(
    page: Page, rules: BlockRules
) -> tuple[list[Block], list[str], bool]:
    """Return the blocks, their first-pass labels, and whether the markup defines a content zone.

    Blocks outside the content zone are labelled bad, except for headlines when the zone has none.
    If there is no content zone and no good block, the longest undecided block is labelled good.
    """
    labels = [rules.judge(block) for block in page.blocks]

    def mark_boilerplate(detector: Callable[[Page, list[bool]], Iterable[int]]) -> None:
        for index in detector(page, [label != BAD for label in labels]):
            labels[index] = BAD

    mark_boilerplate(html_layout.appendices)
    mark_boilerplate(html_layout.comments)
    mark_boilerplate(html_layout.teasers)
    zone = _find_content_zone(page.blocks, labels)
    if zone != UNMARKED:
        has_headline = any(
            block.heading == 1 and block.zone >= zone for block in page.blocks
        )
        for index, block in enumerate(page.blocks):
            if block.zone < zone and (has_headline or block.heading != 1):
                labels[index] = BAD
        return page.blocks, labels, True
    page = html_layout.collapse_wrappers(page)
    mark_boilerplate(html_layout.surroundings)
    undecided = [index for index, label in enumerate(labels) if label != BAD]
    if undecided and GOOD not in labels:
        labels[max(undecided, key=lambda index: len(page.blocks[index].text))] = GOOD
    return page.blocks, labels, False


def _score_neighbor_support(
    blocks: Sequence[Block], labels: Sequence[str], has_content_zone: bool
) -> list[int]:
    """Score each block based on the nearest preceding good or bad block.

    The score is 0 if that neighbour is bad or missing, 1 if it is good, and 2 if it is good and in
    the same container. Within a marked-up article, the article boundary also scores 2, and a bad
    block only penalises blocks that share its nested container.
    """
    support = []
    last_good = None
    last_bad = None
    region = 0
    for block, label in zip(blocks, labels):
        if has_content_zone and block.region and block.region != region:
            last_good = last_bad = None
        region = block.region if has_content_zone else 0
        if last_bad and (not region or last_bad.container == block.container != region):
            support.append(0)
        elif last_good:
            support.append(1 + (last_good.container == block.container))
        else:
            support.append(2 if region else 0)
        if label == GOOD:
            last_good, last_bad = block, None
        elif label == BAD:
            last_bad = block
    return support


def extract_main_blocks(html: str, rules: BlockRules = BlockRules()) -> list[str]:
    """Return the text of each main content block, in page order."""
    blocks, labels, has_content_zone = _classify_blocks(split_blocks(html), rules)
    support_before = _score_neighbor_support(blocks, labels, has_content_zone)
    support_after = _score_neighbor_support(
        blocks[::-1], labels[::-1], has_content_zone
    )[::-1]
    main_texts = []
    for block, label, before, after in zip(
        blocks, labels, support_before, support_after
    ):
        min_support = {
            GOOD: 0,
            NEAR_GOOD: 1,
            SHORT: 1 if block.heading and after else 2,
        }
        if label != BAD and before + after >= min_support[label]:
            main_texts.append(block.text)
    return main_texts


def extract_main_text(
    pages: DataFrame,
    rules: BlockRules = BlockRules(),
    *,
    separator: str = " ",
    html_col: str = "html",
    output_col: str = "text",
    keep: KeepColumns = None,
) -> DataFrame:
    """Add a column with each full page's main content blocks, joined in order by ``separator``.

    Null, empty and boilerplate-only pages produce an empty string. Malformed HTML is parsed on a
    best-effort basis, and plain text is treated as a single block.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        texts = [
            separator.join(extract_main_blocks(html or "", rules))
            for html in html_batch.to_pylist()
        ]
        return pa.array(texts, pa.string())

    return annotate(
        pages, [as_valid_utf8(html_col)], extract_batch, output_col, "string", keep
    )
