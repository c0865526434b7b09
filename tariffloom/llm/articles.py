"""Extract a page's main article by matching its text slots against the wrapper.

*Prose* is slot text that is neither template text nor a link. The article is the range of slots
from a title through the container with the highest prose score, extended over the other instances
of its repeated group. Comments and teasers are *records*: instances of an optional or repeated
group with a short field, such as a name or a date. A class name can mark a container as
boilerplate, but cannot exclude the article itself.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import pairwise

from tariffloom.llm.html_tokens import (
    HEADING_TAGS,
    PROSE_TAGS,
    TABLE_TAGS,
    Node,
    parse_page_tree,
)
from tariffloom.llm.wrappers import Pattern

# Length thresholds: shorter blocks may be fields (a name or date); longer ones count as sentences.
_FIELD_CHARACTERS, _SENTENCE_CHARACTERS = 40, 60
_NO_HEADING_LEVEL = 7


def article(page: str, wrapper: Pattern | None) -> str:
    """Extract a page's main text. Nodes the wrapper misses are classified from this page alone."""
    elements = _match_wrapper(parse_page_tree(page), wrapper)
    for element in reversed(elements):
        element.measure()
    _mark_replies(elements[0])
    content = list(elements[0].walk(_is_content))
    body = _find_body(elements[0], content)
    start, end = _run(body, _find_title(body, content))
    return "\n\n".join(_blocks(elements[0], content, body, start, end))


class _Element:
    """A page node, its matching wrapper ``part``, and the ``factor`` containing that part.

    :meth:`measure` sets these features. Text statistics exclude boilerplate (``is_apart``) children.

    ``prose``, ``sentences``  number of prose characters and number of long blocks
    ``rank``                  level of the highest heading
    ``first``, ``last``       first and last text slots
    ``is_flow``               whether it is running text (a paragraph or list), not a container
    ``has_paragraphs``        whether the wrapper has a repeated group of running text in it
    """

    def __init__(
        self,
        node: Node,
        parent: "_Element | None",
        part: Pattern,
        factor: list[Pattern],
    ) -> None:
        self.tag, self.name, self.is_frame, self.hint = node.opening
        self.text = node.text
        self.linked = node.linked
        self.start = node.start
        self.end = node.end
        self.parent = parent
        self.part = part
        self.factor = factor
        self.repeats = part.repeated or len(factor) > 1
        self.children: list[_Element] = []
        self.is_listing = False
        # Track the nearest enclosing elements that affect how text is classified.
        is_header = "header" in (self.tag, self.hint)
        self.article = self if self.tag == "article" else parent and parent.article
        self.main = self if self.tag == "main" else parent and parent.main
        self.header = self if is_header else parent and parent.header
        if self.tag in ("article", "main"):
            self.header = None
        if parent:
            parent.children.append(self)

    def walk(self, should_visit: Callable[["_Element"], bool]) -> Iterator["_Element"]:
        """Yield this element and its descendants in pre-order, pruning by ``should_visit``."""
        stack = [self]
        while stack:
            element = stack.pop()
            yield element
            stack += filter(should_visit, reversed(element.children))

    def holds(self, other: "_Element") -> bool:
        return self.start <= other.start < self.end

    def measure(self) -> None:
        """Aggregate features from the children, which must be measured first."""
        if self.text:
            self._measure_slot()
            return
        children = self.children
        included = [child for child in children if child.prose and not child.is_apart]
        self.first, self.last = (
            (children[0].first, children[-1].last) if children else (self, self)
        )
        self.prose = sum(child.prose for child in included)
        self.sentences = sum(child.sentences for child in included)
        self.rank = min((child.rank for child in included), default=_NO_HEADING_LEVEL)
        self.is_links = all(child.is_links for child in children)
        has_repeats = bool(self.part.groups) or any(child.repeats for child in included)
        has_direct = has_repeats and any(
            child.is_flow and child.sentences for child in included
        )
        self.has_paragraphs = has_direct or any(
            child.has_paragraphs for child in included
        )
        # A table is running text if each cell is a single block; otherwise it is a layout table.
        is_cell = self.tag in ("td", "th")
        is_data = (
            self.first is self.last
            if is_cell
            else all(child.is_flow for child in children)
        )
        self.is_flow = self.tag in PROSE_TAGS or self.tag in TABLE_TAGS and is_data
        self.has_main = self.tag == "main" or any(child.has_main for child in included)
        self.is_apart = bool(self.is_frame or self.hint) and not self._is_needed()
        self._mark_records(included)

    def _measure_slot(self) -> None:
        parent, slot = self.parent, self.part
        is_heading = parent.tag in HEADING_TAGS
        is_plain = parent.tag in ("h1", "p") and self.article and not parent.name
        allows_links = (
            parent.tag == "p" or parent.tag == "h1" and (self.article or slot.varies())
        )
        self.is_links = slot.linked > 0.8 * slot.characters and not allows_links
        self.is_template = slot.is_template_text() and not is_plain
        is_prose = not (self.is_links or self.is_template)
        self.prose = max(len(self.text) - self.linked, 1) if is_prose else 0
        self.sentences = int(self.prose >= _SENTENCE_CHARACTERS and not is_heading)
        self.rank = int(parent.tag[1]) if is_heading else _NO_HEADING_LEVEL
        self.first = self.last = self
        self.is_flow, self.has_paragraphs, self.has_main = True, False, False
        self.is_apart = bool(self.header) and not self._is_title_or_lead(is_heading)

    def _is_title_or_lead(self, is_heading: bool) -> bool:
        """Return whether this is the title or lead of an article header, not a site header."""
        container = self.header.parent
        has_intro = container.parent and any(
            child.tag == "p" for child in container.children[:3]
        )
        if self.article or self.main or has_intro:
            return is_heading or self.sentences > 0
        return is_heading and self.part.varies()

    def _is_needed(self) -> bool:
        """Return whether to keep this element even though it looks like boilerplate.

        Some sites wrap the whole page in a form, or in a block named after its sidebar.
        """
        if self.header is self:
            return True
        if self.tag in ("aside", "dialog", "footer", "menu", "nav"):
            return self.tag == "footer" and self.parent.tag in ("blockquote", "figure")
        may_wrap = self.tag == "form" or not self.is_frame
        return may_wrap and (
            self.has_main or self.rank == 1 and self.first is not self.last
        )

    def _mark_records(self, children: list["_Element"]) -> None:
        instances_by_part = defaultdict(list)
        for child in children:
            if child.first is not child.last and (child.repeats or child.part.optional):
                instances_by_part[child.part].append(child)
        for instances in instances_by_part.values():
            if all(
                instance.has_field() and instance.rank > 1 for instance in instances
            ):
                for instance in instances:
                    instance.is_listing = True
        non_records = [child for child in children if not child.is_listing]
        is_caption = (
            c.tag in HEADING_TAGS or c.prose < _FIELD_CHARACTERS for c in non_records
        )
        self.is_listing = (
            len(non_records) < len(children) and all(is_caption) and self.rank > 1
        )

    def has_field(self) -> bool:
        """Return whether this container starts or ends with a short block and has no title."""
        if (
            self.tag in PROSE_TAGS | TABLE_TAGS
            or self.first.rank <= 3
            and not self.first.is_links
        ):
            return False
        non_field_tags = TABLE_TAGS | {"dd", "dt", "figcaption", "li", "pre", "summary"}
        if self.tag == "li":
            non_field_tags |= {"p"}
        # A short last paragraph is not a field if it matches the same wrapper part as the first.
        ends_match = self.last.parent.part is self.first.parent.part
        boundary_slots = [self.first] if ends_match else [self.first, self.last]
        candidates = (
            s for s in boundary_slots if len(s.text) < _FIELD_CHARACTERS or s.is_links
        )
        return any(slot.parent.tag not in non_field_tags for slot in candidates)


def _match_wrapper(nodes: list[Node], wrapper: Pattern | None) -> list[_Element]:
    matches = wrapper.match(nodes) if wrapper else [None] * len(nodes)
    if None in matches:
        matches = [
            m or default
            for m, default in zip(matches, Pattern.of_page(nodes).match(nodes))
        ]
    elements: list[_Element] = []
    for node, match in zip(nodes, matches):
        elements.append(
            _Element(node, elements[node.parent] if elements else None, *match)
        )
    return elements


def _is_content(element: _Element) -> bool:
    return not (element.is_apart or element.is_listing)


def _mark_replies(root: _Element) -> None:
    """Mark an ``article`` as a reply if it follows titled text and has no heading of equal rank.

    A much longer, multi-paragraph ``article`` is exempt: the preceding text was only a lead.
    """
    title_rank, prose_chars = _NO_HEADING_LEVEL, 0
    for elem in list(root.walk(_is_content)):
        if elem.tag == "article" and prose_chars and elem.rank > title_rank:
            is_body = (
                elem.sentences > 1
                and elem.prose > 2 * prose_chars
                and not elem.has_field()
            )
            is_nested = elem.parent.article is not None
            elem.is_listing = not is_body and (
                is_nested or prose_chars >= _SENTENCE_CHARACTERS
            )
        elif elem.text and elem.prose and elem.rank < title_rank:
            title_rank, prose_chars = elem.rank, 0
        elif elem.text and elem.rank == _NO_HEADING_LEVEL:
            prose_chars += elem.prose


def _find_body(root: _Element, content: list[_Element]) -> _Element:
    """Return the ``article`` with the title, or else the container with the most direct prose."""

    def score_prose(container: _Element) -> tuple[bool, int]:
        flow = [
            c for c in container.children if c.prose and c.is_flow and _is_content(c)
        ]
        score = sum(child.prose for child in flow) * (1 + container.has_paragraphs)
        return any(child.tag not in HEADING_TAGS for child in flow), score

    def find_best_container(is_candidate: Callable[[_Element], bool]) -> _Element:
        return max(
            root.walk(lambda e: not e.is_flow and is_candidate(e)), key=score_prose
        )

    def is_common_container(element: _Element) -> bool:
        on_every_page = element.part.pages > 2 and not element.part.optional
        return not element.is_frame and on_every_page and element.sentences > 1

    titled = [
        element for element in content if element.tag == "article" and element.rank == 1
    ]
    if titled:
        return max(titled, key=lambda element: element.prose)
    body = find_best_container(_is_content)
    if not score_prose(body)[0] and not body.article:
        body = find_best_container(
            lambda element: _is_content(element) or is_common_container(element)
        )
    return body.article or body


def _find_title(body: _Element, content: list[_Element]) -> _Element:
    """Return the highest heading before the body text (the nearest on ties), or else the body."""
    slots = [
        slot for slot in content if slot.text and slot.prose and slot.start < body.end
    ]
    text_starts = (
        s.start for s in slots if body.holds(s) and s.rank == _NO_HEADING_LEVEL
    )
    first_text = next(text_starts, body.end)
    headings = [
        slot
        for slot in slots
        if slot.rank < _NO_HEADING_LEVEL and slot.start < first_text
    ]
    return min(reversed(headings), key=lambda slot: slot.rank, default=body)


def _run(body: _Element, title: _Element) -> tuple[int, int]:
    """Return the node range covering the title, body and continuations at any ancestor level."""
    start, end, child = min(title.start, body.start), body.end, body

    def extends_body(sibling: _Element) -> bool:
        if sibling.factor is child.factor or sibling.is_flow and child.repeats:
            return True
        if sibling.start < child.start:
            return False
        under_title = child.parent.start < title.start < child.start
        if sibling.is_flow:
            return under_title and (sibling.sentences > 0 or sibling.last.part.varies())
        if child.parent.first is title and under_title:
            if (
                sibling.tag == "section"
                or sibling.first.rank < _NO_HEADING_LEVEL
                and sibling.sentences
            ):
                return True
        if sibling.first.is_template:
            return False
        if sibling.part.optional or not sibling.sentences:
            return False
        has_enough_prose = sibling.has_paragraphs and 2 * sibling.prose >= body.prose
        return not body.has_paragraphs or has_enough_prose and sibling.part.pages > 2

    while child.parent and child.tag not in ("article", "main"):
        for sibling in child.parent.children:
            if sibling.is_listing and sibling.start > child.start:
                return start, end
            if (
                sibling is not child
                and sibling.prose
                and _is_content(sibling)
                and extends_body(sibling)
            ):
                start = min(start, sibling.start)
                end = max(end, sibling.end)
        child = child.parent
    return start, end


def _blocks(
    root: _Element, content: list[_Element], body: _Element, start: int, end: int
) -> Iterator[str]:
    """Return the text blocks in the node range, excluding embedded and trailing boilerplate."""
    text_starts = (
        e.start for e in content if e.text and e.prose and e.rank == _NO_HEADING_LEVEL
    )
    last_text = max(
        (position for position in text_starts if position < end), default=start
    )

    def should_include(element: _Element) -> bool:
        is_inner = body.start < element.start < last_text
        if element.holds(body) or not (start < element.end and element.start < end):
            return element.holds(body)
        if element.is_apart:
            is_section = (
                element.tag == "section" and element.first.rank < _NO_HEADING_LEVEL
            )
            return (
                is_section
                and is_inner
                and element.sentences > 0
                and not element.is_frame
            )
        if element.is_listing:
            is_reply = (
                element.part.optional
                or element.last.article is not element.parent.article
            )
            has_heading = element.rank < _NO_HEADING_LEVEL
            is_subsection = element.parent is body and element.repeats and has_heading
            return (
                is_inner
                or bool(element.parent.article or is_subsection)
                and not is_reply
            )
        if (
            element.prose
            or element.parent.is_flow
            or element.parent.tag in ("dd", "dt", "li")
        ):
            return True
        if element.tag in HEADING_TAGS:
            return element.start < last_text
        if element.is_links:
            return (
                element.tag in PROSE_TAGS
                and bool(element.article)
                and not element.first.is_template
            )
        return element.is_flow and element.tag != "p" and not element.text

    included = list(root.walk(should_include))
    orphan_headings = {
        heading
        for element in included
        for heading, sibling in pairwise(element.children)
        if heading.tag in HEADING_TAGS
        and heading.rank > 1
        and heading.start > last_text
        if (sibling.hint or sibling.is_listing or sibling.is_links)
        and not should_include(sibling)
    }
    return (
        slot.text
        for slot in included
        if slot.text and slot.parent not in orphan_headings
    )
