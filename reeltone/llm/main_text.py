"""Extract a page's main text with a two-pass, rule-based block classifier (based on Pomikálek, 2011).

The first pass labels each block using only its length, stop-word density and link density. The second
reclassifies ambiguous blocks from their nearest content or boilerplate neighbours.

User comments and notices can read like article prose, so block-level features cannot tell them apart.
Between the passes, the section whose blocks score highest is therefore selected as the article. Tags, classes
and ids only inform that selection, and boilerplate names on the article's ancestors are ignored.
"""

import enum
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame

from reeltone.llm.batches import batch_to_columns, map_chunks
from reeltone.llm.html_blocks import Block, Element, split_blocks
from reeltone.llm.tables import sanitise_utf8


class _Label(enum.Enum):
    CONTENT, LIKELY, SHORT, UNLIKELY, BOILERPLATE = range(5)


# Per-character weight of each block label when scoring page sections.
_LABEL_WEIGHTS = {
    _Label.CONTENT: 1,
    _Label.LIKELY: 0.25,
    _Label.SHORT: 0.05,
    _Label.UNLIKELY: 0.05,
    _Label.BOILERPLATE: 0,
}
_PROSE_LABELS = (_Label.CONTENT, _Label.LIKELY)
# Each positive markup signal multiplies a section's score by this factor, and each negative one divides it.
_SIGN = 4


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds. Lengths are in UTF-8 bytes, and stop words are Spark's lists for ``languages``.

    A block under ``short_length`` is ambiguous. A longer one is content if it reaches both ``long_length`` and
    ``high_stop_density``, likely content if it reaches ``low_stop_density``, and unlikely otherwise. If no
    stop-word list matches the page, only length and link density are used. A block is unlikely if its link
    density exceeds ``low_link_density``, and boilerplate if it exceeds ``high_link_density``.
    """

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.15
    high_stop_density: float = 0.22
    low_link_density: float = 0.33
    high_link_density: float = 0.75
    languages: Sequence[str] = (
        "english",
        "french",
        "german",
        "spanish",
        "italian",
        "portuguese",
        "dutch",
        "russian",
    )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return ``page_id, url, text`` per input row, where ``text`` joins the content blocks of ``html`` with blank lines.

    The text is empty if the page is null, empty or has no content. If two sections tie, the first is selected
    as the article. Pages are never truncated, rows are not deduplicated, and extra columns are ignored.
    No shuffle is required.
    """
    stop_words = frozenset(
        word
        for language in rules.languages
        for word in StopWordsRemover.loadDefaultStopWords(language)
    )

    def extract_batch(rows: pa.RecordBatch) -> dict:
        texts = [
            extract_page_text(page, rules, stop_words)
            for page in rows["html"].to_pylist()
        ]
        return batch_to_columns(rows) | {"text": texts}

    sanitised_pages = pages.select("page_id", "url", sanitise_utf8("html"))
    return map_chunks(
        sanitised_pages,
        "html",
        extract_batch,
        "page_id bigint, url string, text string",
    )


def extract_page_text(page: str, rules: BlockRules, stop_words: Collection[str]) -> str:
    """Return the content blocks of one page, joined by blank lines."""
    blocks = split_blocks(page)
    labels = _classify_blocks(blocks, rules, stop_words)
    main_element = _find_main_section(blocks, labels, rules.long_length)
    return (
        _reclassify_by_context(
            *zip(*_restrict_to_section(main_element, blocks, labels)),
            edges_count=bool(main_element.area)
        )
        if main_element
        else ""
    )


def _classify_blocks(
    blocks: list[Block], rules: BlockRules, stop_words: Collection[str]
) -> list[_Label]:
    labels, features = [], {}
    for i, block in enumerate(blocks):
        length = len(block.text.encode())
        if block.link_density > rules.low_link_density:
            labels.append(
                _Label.BOILERPLATE
                if block.link_density > rules.high_link_density
                else _Label.UNLIKELY
            )
            continue
        labels.append(_Label.SHORT)
        if (
            length >= rules.short_length
            and not block.is_heading
            and not block.element.is_furniture
        ):
            words = block.text.lower().replace(",", " ").replace(".", " ").split()
            features[i] = length, sum(map(stop_words.__contains__, words)) / max(
                len(words), 1
            )
    # The language counts as known if at least a third of the measured text, by length, reaches low_stop_density.
    is_unknown_language = (
        sum(
            size * (3 * (density >= rules.low_stop_density) - 1)
            for size, density in features.values()
        )
        < 0
    )
    for i, (length, density) in features.items():
        if length >= rules.long_length and (
            is_unknown_language or density >= rules.high_stop_density
        ):
            labels[i] = _Label.CONTENT
        else:
            labels[i] = (
                _Label.LIKELY
                if is_unknown_language or density >= rules.low_stop_density
                else _Label.UNLIKELY
            )
    return labels


def _get_section_key(element: Element) -> tuple[Element | None, Element | None]:
    return element.suspect, element.area


def _find_main_section(
    blocks: list[Block], labels: list[_Label], score_cap: int
) -> Element | None:
    """Return an element of the highest-scoring section. Only an article or main area can qualify without prose.

    Sections whose text score reaches ``score_cap`` are ranked by markup before length, since user comments can be
    longer than the article.
    """
    text_scores, representatives, first_article = Counter(), {}, None
    for (text, _, element), label in zip(blocks, labels):
        if (
            not element.is_furniture
            and not element.is_beside_the_point
            and (element.area or label in _PROSE_LABELS)
        ):
            text_scores[
                representatives.setdefault(_get_section_key(element), element)
            ] += _LABEL_WEIGHTS[label] * len(text)
            if label is _Label.CONTENT and element.area and element.area.is_article:
                first_article = first_article or element.area

    def score_section(element: Element) -> tuple[float, float]:
        area = element.area
        n_signals = (
            1 + area.is_article * (1 + (area is first_article) + 4 * area.holds_title)
            if area
            else 0
        )
        return (
            min(text_scores[element], score_cap)
            * float(_SIGN) ** (n_signals - element.n_suspects),
            text_scores[element],
        )

    return max(+text_scores, key=score_section, default=None)


def _restrict_to_section(
    main_element: Element, blocks: list[Block], labels: list[_Label]
) -> list[tuple[Block, _Label, bool]]:
    """Return ``(block, label, in_article)`` tuples, with other sections dropped or relabelled as boilerplate.

    The article is the enclosing article or main area or, if there is none, the parents of the content blocks.
    Blocks inside it with boilerplate markup are dropped so that they don't affect their neighbours' labels.
    Introductory blocks just before an area are kept.
    """
    area = main_element.area
    hinted_with_prose = {
        block.element.hinted
        for block, label in zip(blocks, labels)
        if label in _PROSE_LABELS
    }

    def is_boilerplate(element: Element) -> bool:
        flagged_ancestors = (
            element.suspect,
            None if element.hinted in hinted_with_prose else element.hinted,
        )
        return element.is_furniture or any(
            ancestor and not ancestor.holds(main_element)
            for ancestor in flagged_ancestors
        )

    if not area:
        labels = [
            _Label.BOILERPLATE if is_boilerplate(block.element) else label
            for block, label in zip(blocks, labels)
        ]
        if _Label.CONTENT not in labels:
            labels = [
                _Label.CONTENT if label is _Label.LIKELY else label for label in labels
            ]
        content_parents = {
            block.element.holder
            for block, label in zip(blocks, labels)
            if label is _Label.CONTENT
        } - {None}
        labelled_blocks = (
            (block, label, block.element.holder in content_parents)
            for block, label in zip(blocks, labels)
        )
        return [
            entry
            for entry in labelled_blocks
            if not (entry[2] and is_boilerplate(entry[0].element))
        ]

    start = next(i for i, block in enumerate(blocks) if area.holds(block.element))
    labelled_blocks = [
        (block, label, True)
        for block, label in zip(blocks, labels)
        if block.element.area is area
    ]
    intro_blocks = []
    for block, label in zip(reversed(blocks[:start]), reversed(labels[:start])):
        in_enclosing_area = block.element.area and block.element.area.holds(area)
        if (
            area.holds_title
            or label is _Label.BOILERPLATE
            or not (in_enclosing_area or block.is_heading)
        ):
            break
        intro_blocks.append((block, label, True))
    return [
        entry
        for entry in (*reversed(intro_blocks), *labelled_blocks)
        if not is_boilerplate(entry[0].element)
    ]


def _reclassify_by_context(
    blocks: Sequence[Block],
    labels: Sequence[_Label],
    in_article: Sequence[bool],
    edges_count: bool,
) -> str:
    """Reclassify the likely blocks, then the remaining ambiguous ones, and return the joined content text.

    A likely block, or an ambiguous block inside the article, needs content on only one side. Outside the article,
    an unlikely block is boilerplate, a heading needs content after it, and any other short block needs content on
    both sides. If ``edges_count`` is set, the start and end of the sequence count as content.
    """
    unlikely_mapping = {True: _Label.SHORT, False: _Label.BOILERPLATE}
    labels = [
        unlikely_mapping[is_inside] if label is _Label.UNLIKELY else label
        for label, is_inside in zip(labels, in_article)
    ]
    for pending_label in (_Label.LIKELY, _Label.SHORT):
        content_before = _follows_content(labels, edges_count)
        content_after = _follows_content(labels[::-1], edges_count)[::-1]
        for i, block in enumerate(blocks):
            if labels[i] is pending_label:
                if pending_label is _Label.LIKELY or in_article[i]:
                    is_content = content_before[i] or content_after[i]
                else:
                    is_content = content_after[i] and (
                        content_before[i] or block.is_heading
                    )
                labels[i] = _Label.CONTENT if is_content else _Label.BOILERPLATE
    return "\n\n".join(
        block.text for block, label in zip(blocks, labels) if label is _Label.CONTENT
    )


def _follows_content(labels: list[_Label], default: bool) -> list[bool]:
    """Return, for each block, whether the nearest preceding unambiguous block is content, or ``default`` if none."""
    flags, is_content = [], default
    for label in labels:
        flags.append(is_content)
        if label in (_Label.CONTENT, _Label.BOILERPLATE):
            is_content = label is _Label.CONTENT
    return flags
