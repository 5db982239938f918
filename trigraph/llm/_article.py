"""Extract a page's article, given the mean prose length in the slots under each tag of its host's template."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping

from trigraph.llm._markup import (
    HEADING_TAGS,
    LAYOUT_TAGS,
    ROOT_TOKEN,
    Block,
    Element,
    Page,
    is_boilerplate,
)

# An element marked up as the article is accepted if it has at least this fraction of the top candidate's prose.
# The first threshold applies when a template is available, and the second when there is only a single page.
_CLOSE_CALL, _PLAUSIBLE = 0.75, 0.25
# Tags of list items and table cells.
_ENTRY_TAGS = frozenset("caption dd dt li td th".split())
# Tags that can wrap a repeated record, such as a comment or teaser. Excludes sections, which are parts of one text.
_RECORD_TAGS = LAYOUT_TAGS - {"section"} | {"li"}


def find_boilerplate(page: Page) -> set[Element]:
    """Return the boilerplate elements and their descendants."""
    excluded = set()
    excluded.update(
        elem
        for elem in page.elements[1:]
        if elem.parent in excluded or is_boilerplate(elem, page)
    )
    return excluded


def extract_article_text(page: Page, template: Mapping[int, float]) -> str:
    """Return the article's text blocks, joined by newlines."""
    layout = _ContentLayout(page, template)
    article = layout.article()
    blocks = [block for block in layout.blocks if block.element in article]
    # If most of the article matches the template, the host's pages are duplicates of it, so keep every block.
    static_len = sum(block.prose for block in blocks if block.token in template)
    dynamic_len = max(
        sum(block.prose for block in blocks) - static_len,
        *(template.get(elem.token, 0) for elem in article),
    )
    return "\n".join(
        block.text
        for block in (
            _select_content_blocks(blocks, template)
            if dynamic_len >= static_len
            else blocks
        )
    )


def _select_content_blocks(
    blocks: list[Block], template: Mapping[int, float]
) -> list[Block]:
    """Keep non-template blocks, the template headings above them, and template entries in the same list or table."""
    dynamic_lists = {
        _find_enclosing_list(block.element)
        for block in blocks
        if block.token not in template
    } - {None}
    selected, precedes_content = [], False
    for block in reversed(blocks):
        is_label = (
            precedes_content
            if block.element.tag in HEADING_TAGS - {"h1"}
            else _find_enclosing_list(block.element) in dynamic_lists
        )
        if precedes_content := block.token not in template or is_label:
            selected.append(block)
    return selected[::-1]


def _find_enclosing_list(entry: Element) -> Element | None:
    if entry.tag not in _ENTRY_TAGS:
        return None
    ancestor = entry.parent
    while ancestor.tag in ("tr", "thead", "tbody", "tfoot"):
        ancestor = ancestor.parent
    return ancestor


class _ContentLayout:
    """A page's element tree with boilerplate removed, and the prose length under each element."""

    def __init__(self, page: Page, template: Mapping[int, float]):
        self._hints = page.hints
        self._template = template if template.get(ROOT_TOKEN) else {}
        excluded = find_boilerplate(page)
        title_candidates = [
            block.element for block in page.blocks if block.token not in self._template
        ]
        self._headed = {
            element
            for element in title_candidates
            if element.tag == "h1" and element not in excluded
        }
        self._headed.update(
            element.parent
            for element in reversed(page.elements)
            if element in self._headed
        )
        in_article = set()
        for element in page.elements[1:]:
            if (
                element.tag in ("article", "main", "section")
                or element.parent in in_article
            ):
                in_article.add(element)
            if (
                element.parent in excluded
                or element.header
                and element not in in_article
                and self._heads_site(element)
            ):
                excluded.add(element)

        self.blocks = [block for block in page.blocks if block.element not in excluded]
        self._elements = [
            element for element in page.elements if element not in excluded
        ]
        self._repeats = Counter(element.token for element in self._elements)
        self._prose = Counter()
        self._surplus = Counter()
        self._children = defaultdict(list)
        for block in self.blocks:
            self._prose[block.element] += block.prose
        for element in reversed(self._elements[1:]):
            self._prose[element.parent] += self._prose[element]
            self._children[element.parent].append(element)
            if children := self._children.get(element):
                self._surplus[element] = self._further_records(children)

    def article(self) -> set[Element]:
        """Descend to the innermost container that holds the article; return its subtree and the headline's."""
        node, headlines = self._elements[0], []
        while not (self._hints and node.tag == "article") and (
            main_child := self._main_child(node)
        ):
            headline_children = [
                child for child in self._children[node] if child in self._headed
            ]
            node, headlines = main_child, (
                [] if main_child in self._headed else headlines + headline_children
            )
        article_elements = {node, *headlines}
        article_elements.update(
            element for element in self._elements if element.parent in article_elements
        )
        return article_elements

    def _heads_site(self, header: Element) -> bool:
        """Return whether this is a site header: it lacks the headline, or is top-level with no template to check."""
        return (
            header not in self._headed
            or not self._template
            and header.parent.parent is None
        )

    def _weight(self, element: Element) -> float:
        """Return the mean prose length in the element's template slots, falling back to its length on this page."""
        mean_prose = (
            self._template.get(element.token)
            if self._repeats[element.token] == 1
            else None
        )
        return self._prose[element] if mean_prose is None else mean_prose

    def _further_records(self, children: list[Element]) -> int:
        """If repeated records such as comments dominate, return the prose length of all but the longest."""
        longest = max(children, key=self._prose.__getitem__)
        is_record = longest.tag in _RECORD_TAGS
        surplus = sum(
            self._prose[elem]
            for elem in children
            if is_record and elem.kind == longest.kind and elem != longest
        )
        return surplus or self._surplus[longest]

    def _weight_of_one(self, element: Element) -> float:
        """Return the element's weight, counting only the longest of any repeated records."""
        return self._weight(element) * (
            1 - self._surplus[element] / max(self._prose[element], 1)
        )

    def _main_child(self, node: Element) -> Element | None:
        """Return the child container that holds the whole article, or None if ``node`` itself is the article."""
        children = self._children[node]
        weight = self._weight
        containers = [
            child for child in children if child.tag in LAYOUT_TAGS and not child.header
        ]
        if not containers:
            return None
        best = max(containers, key=weight)
        baseline = max(map(self._weight_of_one, containers))
        if titled := [
            child
            for child in containers
            if child in self._headed and weight(child) >= _CLOSE_CALL * baseline
        ]:
            if weight(candidate := max(titled, key=weight)) > sum(
                weight(child) for child in children if child.tag == "p"
            ):
                return candidate
        min_weight = weight(best) * (_CLOSE_CALL if self._template else _PLAUSIBLE)
        semantic = [
            child
            for child in containers
            if child.tag in ("article", "main") and weight(child) >= min_weight
        ]
        if self._hints and semantic and weight(best) >= _PLAUSIBLE * weight(node):
            return max(semantic, key=weight)

        def is_content_sibling(child: Element) -> bool:
            # Without a template, containers of the same kind are indistinguishable.
            is_similar = (
                child.kind == best.kind
                and child.tag != "td"
                and child.token not in self._template
            )
            has_headline = child in self._headed and node.parent is not None
            return (
                child is not best
                and weight(child) > 0
                and (is_similar or child.tag == "p" or has_headline)
            )

        return (
            best
            if 2 * weight(best) > weight(node)
            and not any(map(is_content_sibling, children))
            else None
        )
