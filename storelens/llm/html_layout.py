"""Layout heuristics for detecting boilerplate that tags and attributes do not identify.

Reader comments, teasers, sidebars and notices often read like article text, so they can only be
detected by position. ``usable`` flags the blocks that, in isolation, could be article content.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby

from storelens.llm.html_blocks import ARTICLE, Block, Page

# Headings of comment and related-content sections in English, German, French and Spanish.
_APPENDIX_HEADING = re.compile(
    r"[\W\d]*+((reader |user )?comments?|replies|leave a (comment|reply)"
    r"|related (articles|posts|stories)|you (may|might) also like"
    r"|(leser)?kommentare|ähnliche (artikel|beiträge)"
    r"|commentaires|laisser un commentaire|articles similaires"
    r"|comentarios|deja un comentario|artículos relacionados)[\W\d]*+",
    re.IGNORECASE,
)
# Reader comment markers: a byline such as "Ann says:" or "Bo, 2 days ago", and a reply link.
_COMMENT_BYLINE = re.compile(
    r".{1,40} (says|wrote|sagt|schrieb|dit|a écrit|dice|escribió)\b.{0,30}:"
    r"|.{0,40}\b(\d+ \w+ ago|(vor|il y a|hace) \d+ \w+)\W{0,2}",
    re.IGNORECASE,
)
_REPLY_LINK = re.compile(r"\W*+(reply|antworten|répondre|responder)\W*+", re.IGNORECASE)
_MAX_MARKER_LENGTH = 80

# Minimum article length, as fractions of the text after the headline: of the total, and of the most
# in any single container. A container with less holds only the headline and a byline or lead.
_MIN_SHARE_OF_TOTAL = 0.2
_MIN_SHARE_OF_LARGEST = 0.5


def _get_last_descendants(page: Page) -> dict[int, int]:
    """Map each container to the highest id in its subtree. Ids in between are also descendants."""
    last_descendants = {container: container for container in [0, *page.parents]}
    for child, parent in reversed(page.parents.items()):
        last_descendants[parent] = max(
            last_descendants[parent], last_descendants[child]
        )
    return last_descendants


def appendices(page: Page, usable: Sequence[bool]) -> Iterator[int]:
    """Yield block indices of sections that follow body text and have a heading like "3 comments".

    A section ends with its heading's container, or before the next heading of equal or higher rank.
    """
    last_descendants = _get_last_descendants(page)
    section_start = None
    has_text = False
    for idx, block in enumerate(page.blocks):
        if section_start:
            is_inside = (
                section_start.container
                <= block.container
                <= last_descendants[section_start.container]
            )
            if not is_inside or 0 < block.heading <= section_start.heading:
                section_start = None
        if not section_start and usable[idx]:
            if block.heading <= 1:
                has_text = not block.heading
            elif has_text and _APPENDIX_HEADING.fullmatch(block.text):
                section_start = block
        if section_start:
            yield idx


def _get_block_ranges(page: Page) -> dict[int, range]:
    """Map each non-empty container to the range of block indices in its subtree."""
    starts, ends = {}, {}
    for idx, block in enumerate(page.blocks):
        starts.setdefault(block.container, idx)
        ends[block.container] = idx + 1
    for child, parent in reversed(page.parents.items()):
        if child in starts:
            starts[parent] = min(starts[child], starts.get(parent, starts[child]))
            ends[parent] = max(ends[child], ends.get(parent, 0))
    return {
        container: range(start, ends[container]) for container, start in starts.items()
    }


def comments(page: Page, usable: Sequence[bool]) -> Iterator[int]:
    """Yield block indices of reader comments.

    A comment is a container that follows body text and starts with a byline or ends with a reply
    link. A single marker may be a false positive, such as a quotation, so a container needs either
    both markers or an adjacent container that also has one.
    """
    markers = [
        (idx, side)
        for idx, block in enumerate(page.blocks)
        for side, pattern in ((0, _COMMENT_BYLINE), (-1, _REPLY_LINK))
        if len(block.text) < _MAX_MARKER_LENGTH and pattern.fullmatch(block.text)
    ]
    if len(markers) < 2:
        return
    block_ranges = _get_block_ranges(page)
    marker_counts = Counter()
    text_indices = (
        i for i, block in enumerate(page.blocks) if usable[i] and not block.heading
    )
    headline_indices = [i for i, block in enumerate(page.blocks) if block.heading == 1]
    min_start = 1 + max([next(text_indices, len(usable)), *headline_indices])
    for idx, side in markers:
        container = page.blocks[idx].container
        while len(block_ranges[container]) == 1:
            container = page.parents[container]
        if (
            block_ranges[container][side] == idx
            and block_ranges[container].start >= min_start
        ):
            marker_counts[
                block_ranges[container].start, block_ranges[container].stop
            ] += 1
    starts, ends = ({span[side] for span in marker_counts} for side in (0, 1))
    for (start, end), n_markers in sorted(marker_counts.items()):
        if n_markers == 2 or start in ends or end in starts:
            yield from range(max(start, min_start), end)
            min_start = max(min_start, end)


def teasers(page: Page, usable: Sequence[bool]) -> Iterator[int]:
    """Yield block indices of article regions that start with a link, except the longest article."""
    text_lengths, starts_with_link = Counter(), {}
    for block, is_usable in zip(page.blocks, usable):
        if block.zone == ARTICLE:
            text_lengths[block.region] += is_usable * len(block.text)
            starts_with_link.setdefault(block.region, not is_usable)
            starts_with_link[block.region] &= block.heading != 1
    max_length = max(text_lengths.values(), default=0)
    for idx, block in enumerate(page.blocks):
        if (
            starts_with_link.get(block.region)
            and text_lengths[block.region] < max_length
        ):
            yield idx


def _expand_to_sibling_sections(
    page: Page, usable: Sequence[bool], container: int
) -> range:
    """Return the id range covering a container's subtree and any siblings that continue its text.

    Such siblings must follow it directly, start with a heading and contain only usable blocks.
    """
    last_descendants = _get_last_descendants(page)
    parent, end = page.parents.get(container), last_descendants[container]
    siblings = [
        node
        for node, node_parent in page.parents.items()
        if node_parent == parent and node > end
    ]
    following_ids = range(end + 1, last_descendants[parent or 0] + 1)
    following_indices = [
        idx for idx, block in enumerate(page.blocks) if block.container in following_ids
    ]
    for rank, group in groupby(
        following_indices, lambda i: bisect(siblings, page.blocks[i].container)
    ):
        indices = list(group)
        if not page.blocks[indices[0]].heading or not all(
            usable[idx] for idx in indices
        ):
            break
        end = max(end, last_descendants[siblings[rank - 1]])
    return range(container, end + 1)


def surroundings(page: Page, usable: Sequence[bool]) -> Iterator[int]:
    """Yield block indices outside the article container and the sibling sections that continue it.

    The article container is the innermost one with the only headline and enough text after it.
    """
    headline_indices = [
        i for i, block in enumerate(page.blocks) if block.heading == 1 and usable[i]
    ]
    if len(headline_indices) != 1:
        return
    text_lengths = Counter()
    for idx, block in enumerate(page.blocks):
        if idx > headline_indices[0] and usable[idx] and not block.heading:
            text_lengths[block.container] += len(block.text)
    if not text_lengths:
        return
    min_length = max(
        _MIN_SHARE_OF_TOTAL * text_lengths.total(),
        _MIN_SHARE_OF_LARGEST * max(text_lengths.values()),
    )
    for child, parent in reversed(page.parents.items()):
        text_lengths[parent] += text_lengths[child]
    container = page.blocks[headline_indices[0]].container
    while text_lengths[container] < min_length:
        container = page.parents[container]
    article_containers = _expand_to_sibling_sections(page, usable, container)
    yield from (
        idx
        for idx, block in enumerate(page.blocks)
        if block.container not in article_containers
    )


def collapse_wrappers(page: Page) -> Page:
    """Merge single-block wrappers at the same depth under a common ancestor into one container."""
    block_counts = Counter(block.container for block in page.blocks)
    for child, parent in reversed(page.parents.items()):
        block_counts[parent] += block_counts[child]
    headline_containers = {
        block.container for block in page.blocks if block.heading == 1
    }
    wrapper_keys = {}
    first_by_key = {}
    canonical_ids = {}
    for child, parent in page.parents.items():
        if block_counts[child] == 1:
            ancestor, depth = wrapper_keys.get(parent, (parent, 0))
            wrapper_keys[child] = ancestor, depth + 1
            if (
                block_counts[ancestor] < len(page.blocks)
                and child not in headline_containers
            ):
                canonical_ids[child] = first_by_key.setdefault(
                    wrapper_keys[child], child
                )
    blocks = [
        block._replace(container=canonical_ids.get(block.container, block.container))
        for block in page.blocks
    ]
    return page._replace(blocks=blocks)
