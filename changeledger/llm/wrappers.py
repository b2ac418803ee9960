"""Wrapper induction: align a site's pages into one tree of slots using simple tree matching (Yang, 1991).

Text that is constant within a slot across pages is boilerplate. The article is the layout region where the
varying text is concentrated.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property

from changeledger.llm.dom import HEADING_TAGS, LAYOUT_TAGS, Node

# Above this count, containers with the same label are treated as list items, not layout regions, and share a slot.
_MAX_SAME_LABEL_AREAS = 8
# Limits the size of the child alignment table. Above this limit, siblings are grouped into slots by tag.
_MAX_CHILD_SLOTS = 64
# Siblings that share a label not listed here are treated as sections of the same text.
_GENERIC_LABELS = ("div.", "td.", "tr.")
_BOILERPLATE_THRESHOLD = 0.9
# Articles can share a paragraph or headline by chance, so require this many pages to classify it as boilerplate.
_MIN_PAGES_FOR_PROSE_BOILERPLATE = 5


class Slot:
    """A position in the wrapper tree, holding the DOM nodes aligned to it as (page index, node) pairs."""

    def __init__(self, label: str, fillers: list[tuple[int, Node]]) -> None:
        self.label = label
        self.fillers = fillers
        self.tag = fillers[0][1].tag
        child_nodes = [
            (page, child) for page, node in fillers for child in node.children
        ]
        self.children = _build_slots(child_nodes) if child_nodes else []

    def absorb(self, other: Slot) -> None:
        """Merge a matching slot into this one, merging aligned children and inserting the rest in order."""
        self.fillers += other.fillers
        table = _build_alignment_table(self, other)
        i = len(self.children)
        j = len(other.children)
        merged = []
        while i or j:
            if i and table[i][j] == table[i - 1][j]:
                i -= 1
                merged.append(self.children[i])
            elif table[i][j] == table[i][j - 1]:
                j -= 1
                merged.append(other.children[j])
            else:
                i, j = i - 1, j - 1
                self.children[i].absorb(other.children[j])
                merged.append(self.children[i])
        self.children = merged[::-1]

    def walk(self) -> Iterator[Slot]:
        yield self
        for child in self.children:
            yield from child.walk()

    @cached_property
    def pages(self) -> int:
        return len({page for page, _ in self.fillers})

    @cached_property
    def is_area(self) -> bool:
        """Whether this slot is a layout region rather than a sequence of paragraphs that use a layout tag."""
        return (
            self.tag in LAYOUT_TAGS
            and sum(bool(node.text) for _, node in self.fillers) <= self.pages
        )

    @cached_property
    def varying(self) -> list[Node]:
        """This slot's non-boilerplate text nodes. Non-heading slots with high link density count as navigation."""
        blocks = [node for _, node in self.fillers if node.text]
        total_chars = sum(len(node.text) for node in blocks)
        if (
            self.tag not in HEADING_TAGS
            and sum(node.link_chars for node in blocks) > 0.7 * total_chars
        ):
            return []
        is_multi_block = len(blocks) > self.pages
        min_pages = max(
            (
                _MIN_PAGES_FOR_PROSE_BOILERPLATE
                if is_multi_block or self.tag in HEADING_TAGS
                else 2
            ),
            _BOILERPLATE_THRESHOLD * self.pages,
        )
        page_counts = Counter(
            text for _, text in {(page, node.text) for page, node in self.fillers}
        )
        varying = [node for node in blocks if page_counts[node.text] < min_pages]
        # If most but not all of the paragraph text repeats, the pages are near-duplicates of one article.
        return (
            blocks
            if is_multi_block
            and 0 < 2 * sum(len(node.text) for node in varying) < total_chars
            else varying
        )

    @cached_property
    def weight(self) -> int:
        """The number of non-boilerplate, non-link characters in this slot and its descendants."""
        own_chars = sum(len(node.text) - node.link_chars for node in self.varying)
        return own_chars + sum(child.weight for child in self.children)

    @cached_property
    def headlines(self) -> list[Slot]:
        return [slot for slot in self.walk() if slot.tag == "h1" and slot.varying]


def extract_articles(pages: Sequence[Node]) -> list[str]:
    """Extract the article text from each of the given pages of one site. Pages with identical text count once.

    Pages without the article slot use a different template, so a separate wrapper is induced for them.
    """
    page_contents = [
        tuple(node.text for node in page.walk() if node.text) for page in pages
    ]
    index_by_content = {content: index for index, content in enumerate(page_contents)}
    pending_pages, content_nodes = sorted(index_by_content.values()), set()
    while pending_pages:
        wrapper, *others = (
            Slot("page", [(index, pages[index])]) for index in pending_pages
        )
        for other in others:
            wrapper.absorb(other)
        article_slot, content_slots = _find_article(wrapper)
        matched_pages = {page for page, _ in article_slot.fillers}
        for slot in content_slots:
            content_nodes |= set(slot.varying) & {
                node for page, node in slot.fillers if page in matched_pages
            }
        pending_pages = [index for index in pending_pages if index not in matched_pages]
    articles = {
        content: "\n\n".join(
            node.text for node in pages[index].walk() if node in content_nodes
        )
        for content, index in index_by_content.items()
    }
    return [articles[content] for content in page_contents]


def _build_slots(siblings: list[tuple[int, Node]]) -> list[Slot]:
    """Build one slot per layout region, and one per label for paragraphs and list items, whose count varies by page."""
    label_counts = Counter(node.label for _, node in siblings if node.children)
    group_by_tag = len({node.label for _, node in siblings}) > _MAX_CHILD_SLOTS
    groups = defaultdict(list)
    for position, (page, node) in enumerate(siblings):
        is_area = (
            not group_by_tag
            and node.tag in LAYOUT_TAGS
            and node.children
            and label_counts[node.label] <= _MAX_SAME_LABEL_AREAS
        )
        groups[
            node.tag if group_by_tag else node.label, position if is_area else None
        ].append((page, node))
    return [Slot(label, fillers) for (label, _), fillers in groups.items()]


def _build_alignment_table(left: Slot, right: Slot) -> list[list[int]]:
    """Build the table where [i][j] is the best order- and depth-preserving score for the first i and j children."""
    table = [[0] * (len(right.children) + 1)]
    for left_child in left.children:
        prev_row, row = table[-1], [0]
        for j, right_child in enumerate(right.children):
            row.append(
                max(
                    row[j],
                    prev_row[j + 1],
                    prev_row[j] + _score_match(left_child, right_child),
                )
            )
        table.append(row)
    return table


def _score_match(left: Slot, right: Slot) -> int:
    """Score two slots, or return 0 if their labels differ. A bonus for equal text anchors repetitive layouts."""
    if left.label != right.label:
        return 0
    return (
        1
        + (left.fillers[0][1].text == right.fillers[0][1].text)
        + _build_alignment_table(left, right)[-1][-1]
    )


def _find_article(wrapper: Slot) -> tuple[Slot, list[Slot]]:
    """Descend towards the non-boilerplate text and return the article slot and all slots holding its content."""

    def score_area(area: Slot) -> float:
        has_article_markup = area.headlines or any(
            subslot.tag in ("article", "main") for subslot in area.walk()
        )
        return area.weight * area.pages / slot.pages * (4 if has_article_markup else 1)

    slot, lead_slots = wrapper, []
    while slot.tag != "article":
        children = _drop_trailing_lists(slot)
        areas, prose = [child for child in children if child.is_area], [
            child for child in children if not child.is_area
        ]
        best = max(areas, key=score_area, default=None)
        if best is None or score_area(best) <= max(
            sum(map(score_area, areas)) / 2, 4 * sum(child.weight for child in prose)
        ):
            break
        has_headline = any(child.headlines for child in prose)
        has_repeated_label = (
            sum(area.label == best.label and area.weight > 0 for area in areas) > 1
        )
        if has_repeated_label and (has_headline or best.label not in _GENERIC_LABELS):
            break
        if not best.headlines:
            lead_slots += (
                [child for child in prose if child.tag not in LAYOUT_TAGS]
                if has_headline
                else slot.headlines
            )
        slot = best
    return slot, [
        slot,
        *(
            subslot
            for root in lead_slots + _drop_trailing_lists(slot)
            for subslot in root.walk()
        ),
    ]


def _drop_trailing_lists(slot: Slot) -> list[Slot]:
    """Return the slot's children, excluding record lists (e.g. reader comments) after a headline and its body."""
    retained = []
    has_headline = False
    has_body = False
    for child in slot.children:
        records = [
            subslot
            for subslot in child.children
            if subslot.tag in ("article", "div") and subslot.children
        ]
        is_list = (
            child.is_area
            and 2 * sum(record.weight for record in records) > child.weight
        )
        is_section = child.label not in _GENERIC_LABELS and any(
            sibling.label == child.label for sibling in retained
        )
        is_article_content = is_section or (
            slot.tag == "article" and child.pages == slot.pages
        )
        if is_article_content or not (has_headline and has_body and is_list):
            retained.append(child)
        has_headline |= bool(child.headlines)
        has_body |= (
            5 * (child.weight - sum(headline.weight for headline in child.headlines))
            > slot.weight
        )
    return retained
