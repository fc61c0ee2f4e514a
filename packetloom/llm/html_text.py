"""Extract the main text of web pages with a two-pass, rule-based block classifier (based on Pomikálek, 2011).

The first pass classifies each block independently by length, link density and stop-word density. Short blocks carry
too little signal, so the second pass labels them from their nearest classified neighbours. Both passes use markup:
blocks marked as boilerplate are rejected, and the boundaries of an explicitly marked article count as good neighbours.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from packetloom.llm.batches import apply_text_udf
from packetloom.llm.columns import with_struct_fields
from packetloom.llm.html_blocks import (
    HEADINGS,
    TEXT_ELEMENTS,
    Block,
    Zone,
    parse_blocks,
)

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on are as with by be this at from or an have has not but they we you he she
    his her their its which were been will would can there when than so if all also into about
    der die das und in den von zu mit ist des sich nicht auf für ein eine einer dem als auch es an im aus bei nach wie
    le la les de des du un une et est en que qui dans pour pas sur au aux par avec ce il elle ne se son sont plus
    el los las del y un una es por con no para al lo su sus como más pero o este esta se
    """.split())
_SENTENCE_ENDS = tuple(".!?…:;\"'”»。！？")
_NEAR_TITLE_WEIGHT = 3
_CHUNK_BYTES = 4 << 20


class Label(Enum):
    BAD = "bad"
    UNSURE = "unsure"
    NEAR_GOOD = "near good"
    GOOD = "good"


@dataclass(frozen=True)
class BlockRules:
    """Classification thresholds. Lengths are in characters; stop-word densities suit the short default list."""

    short_below: int = 70
    long_from: int = 200
    some_stop_words: float = 0.08
    many_stop_words: float = 0.15
    most_links: float = 0.4
    most_links_in_article: float = 0.8
    stop_words: frozenset[str] = STOP_WORDS

    def label(self, block: Block) -> Label:
        """Classify a block without considering its neighbours."""
        in_article = block.zone > Zone.UNMARKED
        if block.zone == Zone.FURNITURE or (
            not in_article and "©" in block.text[: self.short_below]
        ):
            return Label.BAD
        if block.tag != "h1" and block.link_density > (
            self.most_links_in_article if in_article else self.most_links
        ):
            return Label.BAD
        if len(block.text) < self.short_below:
            return Label.UNSURE
        words = block.text.lower().split()
        stop_word_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if (
            stop_word_density >= self.many_stop_words
            and len(block.text) >= self.long_from
        ):
            return Label.GOOD
        # Tables, code and other languages also lack stop words, so low density alone never rejects a block.
        return (
            Label.NEAR_GOOD
            if stop_word_density >= self.some_stop_words
            else Label.UNSURE
        )


def _find_nearest_classified(
    labels: Sequence[Label], indices: range
) -> dict[int, int | None]:
    """Map each block index to the nearest GOOD or BAD index at or before it in ``indices``, or None."""
    classified = (
        index if labels[index] in (Label.GOOD, Label.BAD) else None for index in indices
    )
    return dict(
        zip(
            indices,
            itertools.accumulate(classified, lambda acc, x: acc if x is None else x),
        )
    )


def _attaches_to_good_neighbour(
    block: Block, label: Label, good_block: Block, is_before: bool
) -> bool:
    """Return whether a block between a good and a bad neighbour should be kept with the good one."""
    if block.tag in HEADINGS:
        return is_before
    if block.zone > Zone.UNMARKED:
        return (
            label == Label.NEAR_GOOD
            or block.tag in TEXT_ELEMENTS
            or block.text.endswith(_SENTENCE_ENDS)
        )
    is_similar = block.tag == good_block.tag and (
        label == Label.NEAR_GOOD or block.text.endswith(_SENTENCE_ENDS)
    )
    return block.container == good_block.container and (
        block.tag in TEXT_ELEMENTS or is_similar
    )


def _classify_by_context(
    blocks: Sequence[Block], labels: Sequence[Label], edges_are_good: bool
) -> list[bool]:
    """Return a mask of the blocks to keep, resolving uncertain labels from the nearest classified neighbours."""
    indices = range(len(blocks))
    before = _find_nearest_classified(labels, indices)
    after = _find_nearest_classified(labels, indices[::-1])

    def is_good(neighbour: int | None) -> bool:
        return edges_are_good if neighbour is None else labels[neighbour] == Label.GOOD

    def should_keep(index: int) -> bool:
        left_good = is_good(before[index])
        right_good = is_good(after[index])
        if left_good == right_good:
            return left_good
        good_index = (before if left_good else after)[index]
        if good_index is None:
            return left_good or _attaches_to_good_neighbour(
                blocks[index], labels[index], blocks[index], is_before=True
            )
        return _attaches_to_good_neighbour(
            blocks[index], labels[index], blocks[good_index], is_before=right_good
        )

    return [should_keep(index) for index in indices]


def _relabel_by_main_container(
    blocks: Sequence[Block], labels: Sequence[Label]
) -> list[Label]:
    """Relabel a page without article markup, treating the container with the most text as the main content.

    That container's longest block is labelled GOOD even if it is short. Notices and comments resemble ordinary
    prose, so GOOD blocks with a different layout are downgraded to NEAR_GOOD and classified by context.
    """
    candidates = [block for block, label in zip(blocks, labels) if label != Label.BAD]
    scores = Counter()
    title_containers = {block.container for block in candidates if block.tag == "h1"}
    for block in candidates:
        scores[block.container] += len(block.text) * (
            _NEAR_TITLE_WEIGHT if block.container in title_containers else 1
        )
    anchor = max(
        candidates, key=lambda block: (scores[block.container], len(block.text))
    )
    downgrade_mask = (
        label == Label.GOOD and block.layout != anchor.layout
        for block, label in zip(blocks, labels)
    )
    labels = [
        Label.NEAR_GOOD if downgrade else label
        for label, downgrade in zip(labels, downgrade_mask)
    ]
    labels[blocks.index(anchor)] = Label.GOOD
    return labels


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the page's main text, one block per line."""
    blocks = parse_blocks(html)
    labels = [rules.label(block) for block in blocks]
    best_zone = max(
        (block.zone for block, label in zip(blocks, labels) if label != Label.BAD),
        default=None,
    )
    if best_zone is None:
        return ""
    if best_zone > Zone.UNMARKED:
        blocks, labels = zip(
            *(
                (block, label)
                for block, label in zip(blocks, labels)
                if block.zone == best_zone
            )
        )
    else:
        labels = _relabel_by_main_container(blocks, labels)
    keep_mask = _classify_by_context(
        blocks, labels, edges_are_good=best_zone > Zone.UNMARKED
    )
    return "\n".join(block.text for block in itertools.compress(blocks, keep_mask))


def _extract_main_texts(pages: pa.Array, rules: BlockRules) -> pa.Array:
    return pa.array([main_text(html, rules) for html in pages.to_pylist()], pa.string())


def extract_main_text(
    pages: DataFrame, html: str = "html", rules: BlockRules = BlockRules()
) -> DataFrame:
    """Add or replace the ``text`` column. Pages are processed independently, with no shuffle or dropped rows.

    Pages are never truncated, and malformed HTML is parsed on a best-effort basis. Null, empty and
    boilerplate-only pages produce an empty string.
    """
    text = apply_text_udf(
        pages, html, partial(_extract_main_texts, rules=rules), "STRING", _CHUNK_BYTES
    )
    return with_struct_fields(pages, struct(text.alias("text")))
