"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The passes follow Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). The first
classifies each block by link density, length and stop-word density. The second labels ambiguous blocks from their
nearest good or bad neighbours. Markup is also used: boilerplate regions are always dropped, and within a marked-up
article the article boundaries, rather than embedded ads, count as a block's neighbours. Article markup only applies to
the blocks inside it: unmarked prose next to an article is classified as on any other page.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import partial
from itertools import accumulate, groupby

from pyspark.sql import DataFrame

from reeltally.llm.batches import add_computed_columns, to_utf8_bytes
from reeltally.llm.html_blocks import Region, TextBlock, parse_text_blocks
from reeltally.llm.stop_words import STOP_WORDS


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass. Lengths are in characters and densities are fractions."""

    max_link_density: float = 0.3
    max_article_link_density: float = 0.7
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS


class Label(Enum):
    GOOD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()
    BAD = auto()


def extract_main_text(
    pages_df: DataFrame, rules: BlockRules = BlockRules()
) -> DataFrame:
    """Add the main ``text`` of each full ``html`` page, one block per line, plus ``n_blocks`` and ``n_kept_blocks``.

    Pages that are null, empty or have no main text produce an empty string. Rows are processed independently without a
    shuffle, so duplicates are preserved.
    """
    extract_batch = partial(map, partial(_extract_page, rules=rules))
    return add_computed_columns(
        pages_df,
        [to_utf8_bytes("html")],
        extract_batch,
        "text string, n_blocks long, n_kept_blocks long",
    )


def select_main_blocks(
    blocks: Sequence[TextBlock], rules: BlockRules = BlockRules()
) -> list[TextBlock]:
    """Return the blocks classified as main text."""
    labelled = _relabel_outside_main(
        [(block, classify_block(block, rules)) for block in blocks]
    )
    labels = _classify_by_context(labelled, Label.BAD)
    article_blocks = [pair for pair in labelled if pair[0].region is Region.ARTICLE]
    # Trust the article markup unless the article is only a teaser next to unmarked prose.
    is_teaser = _total_text_length(article_blocks, *Label) < _total_text_length(
        labelled, Label.GOOD
    ) / 4 and not _total_text_length(article_blocks, Label.GOOD)
    if not is_teaser:
        article_labels = iter(_classify_by_context(article_blocks, Label.GOOD))
        labels = [
            next(article_labels) if block.region is Region.ARTICLE else label
            for block, label in zip(blocks, labels)
        ]
    return [block for block, label in zip(blocks, labels) if label is Label.GOOD]


def classify_block(block: TextBlock, rules: BlockRules = BlockRules()) -> Label:
    """Classify a block independently of its neighbours (first pass)."""
    in_article = block.region is Region.ARTICLE
    if not in_article and block.region is not Region.UNMARKED:
        return Label.BAD
    if block.link_density > (
        rules.max_article_link_density if in_article else rules.max_link_density
    ):
        return Label.SHORT if in_article and block.is_heading else Label.BAD
    if len(block.text) < rules.short_length or block.is_heading:
        is_boilerplate = not in_article and (
            block.link_density > 0 or "©" in block.text
        )
        return Label.BAD if is_boilerplate else Label.SHORT
    words = block.text.lower().split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return Label.GOOD
    # Articles may contain tables, code or a language that the stop-word list does not cover.
    return (
        Label.NEAR_GOOD
        if in_article or stop_density >= rules.low_stop_density
        else Label.BAD
    )


def _relabel_outside_main(
    labelled: list[tuple[TextBlock, Label]],
) -> list[tuple[TextBlock, Label]]:
    """Label non-article blocks outside the main element as bad.

    Skipped if the main element has no candidate text, or if any run of blocks outside it has more good text than that.
    """
    main_length = _total_text_length(
        (pair for pair in labelled if pair[0].in_main),
        Label.GOOD,
        Label.NEAR_GOOD,
        Label.SHORT,
    )
    outside_runs = (
        run
        for in_main, run in groupby(labelled, lambda pair: pair[0].in_main)
        if not in_main
    )
    if not main_length or any(
        _total_text_length(run, Label.GOOD) > main_length for run in outside_runs
    ):
        return labelled
    return [
        (block, label if block.in_main or block.region is Region.ARTICLE else Label.BAD)
        for block, label in labelled
    ]


def _classify_by_context(
    labelled: Sequence[tuple[TextBlock, Label]], boundary: Label
) -> list[Label]:
    """Resolve every label to good or bad (second pass), using ``boundary`` as the neighbour beyond both ends."""
    labels = [label for _, label in labelled]
    # If there are no good blocks, promote the near-good ones so the rest can be resolved against them.
    if Label.GOOD not in labels:
        labels = [Label.GOOD if label is Label.NEAR_GOOD else label for label in labels]
    labels = _resolve_from_neighbours(
        labels, Label.NEAR_GOOD, boundary, ((True, True) for _ in labelled)
    )
    return _resolve_from_neighbours(
        labels,
        Label.SHORT,
        boundary,
        (_context_bias(block, boundary) for block, _ in labelled),
    )


def _resolve_from_neighbours(
    labels: list[Label],
    ambiguous: Label,
    boundary: Label,
    biases: Iterable[tuple[bool, bool]],
) -> list[Label]:
    """Resolve ``ambiguous`` labels from their nearest good or bad neighbours, padding both ends with ``boundary``.

    ``biases`` holds a ``(bias_prev, bias_next)`` pair per block. When the neighbours disagree, the block is good if it
    is biased towards the good one.
    """

    def forward_fill_is_good(ordered_labels: Iterable[Label]) -> list[bool]:
        filled = accumulate(
            ordered_labels,
            lambda acc, x: x if x in (Label.GOOD, Label.BAD) else acc,
            initial=boundary,
        )
        return [label is Label.GOOD for label in filled][:-1]

    contexts = zip(
        labels,
        forward_fill_is_good(labels),
        reversed(forward_fill_is_good(reversed(labels))),
        biases,
    )
    return [
        (
            label
            if label is not ambiguous
            else (
                Label.GOOD
                if prev_good and (next_good or bias_prev) or next_good and bias_next
                else Label.BAD
            )
        )
        for label, prev_good, next_good, (bias_prev, bias_next) in contexts
    ]


def _context_bias(block: TextBlock, boundary: Label) -> tuple[bool, bool]:
    """Return whether a block can inherit a good label from just its ``(previous, next)`` neighbour.

    Headings inherit from the next one. Sentences and other blocks in a marked-up article inherit from either.
    """
    if block.is_heading:
        return False, True
    can_inherit = boundary is Label.GOOD or block.text.rstrip("\"')»”").endswith(
        (".", "!", "?")
    )
    return can_inherit, can_inherit


def _total_text_length(
    labelled: Iterable[tuple[TextBlock, Label]], *labels: Label
) -> int:
    return sum(len(block.text) for block, label in labelled if label in labels)


def _extract_page(html: bytes, rules: BlockRules) -> tuple[str, int, int]:
    blocks = parse_text_blocks(html.decode(errors="replace"))
    main_blocks = select_main_blocks(blocks, rules)
    return "\n".join(block.text for block in main_blocks), len(blocks), len(main_blocks)
