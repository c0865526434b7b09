"""Tokenize HTML into a well-nested stream of block tags and the text between them."""

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by their role in text extraction. Unlisted tags count as inline formatting.
HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
PROSE_TAGS = HEADING_TAGS | _names("blockquote dl figure ol p pre ul")
TABLE_TAGS = _names("caption table tbody td tfoot th thead tr")
_BOILERPLATE_TAGS = _names("aside dialog footer form header menu nav")
_CONTAINER_TAGS = _names(
    "address article center dd details div dt fieldset figcaption hgroup legend li main section "
    "summary"
)
_BLOCK_TAGS = PROSE_TAGS | TABLE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_RAW_TEXT_TAGS = _names("script style")
_SKIPPED_TAGS = _RAW_TEXT_TAGS | _names(
    "audio button canvas iframe noscript object select svg template textarea title video"
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"th": ("td", "th"), "tr": ("td", "th", "tr")}
_INLINE_TAGS = _names("a b em font i ins label small span strong")
_CONTENT_LABELLED_TAGS = _names("div section table td tr")

# ARIA roles of elements that are not part of an article.
_BOILERPLATE_ROLES = _names(
    "banner complementary contentinfo dialog menu navigation search"
)

# A class or id suggests boilerplate if it ends in a boilerplate word, optionally followed by layout
# words ("cookie-notice", "ad-slot"), unless it also contains a qualifier ("no-sidebar").
_BOILERPLATE_WORDS = _names(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright disclaimer foot footer header login logo masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "replies reply responses share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget"
)
_LAYOUT_WORDS = _names(
    "area articles bar block body bottom box buttons column container content form inline inner "
    "item left link links list panel post posts right section slot text thread top unit "
    "wrap wrapper"
)
_QUALIFIERS = _names("category has hide no show tag topic with without")
# A header named with one of these words, such as "post-header", is content.
_CONTENT_WORDS = _names("article entry post section story table")

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
      | <(/?)([a-zA-Z][^\s/>]*) ((?:=\s*"[^"]*" | =\s*'[^']*' | [^>])*) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class StartTag(NamedTuple):
    """The start tag of a block element.

    ``frame`` is true if its tag, role or style marks it as boilerplate. ``hint`` is the word in
    its class or id that suggests boilerplate, if any.
    """

    tag: str
    name: str = ""
    frame: bool = False
    hint: str = ""


class Text(NamedTuple):
    """A block of text, with the number of its characters that are inside links."""

    text: str
    linked: int


END_TAG = None
TEXT_SLOT = StartTag("#text")


class Node:
    """An element or text node at pre-order index ``start``, with subtree ``[start, end)``."""

    __slots__ = (
        "opening",
        "label",
        "parent",
        "children",
        "text",
        "linked",
        "start",
        "end",
    )

    def __init__(
        self,
        opening: StartTag,
        parent: int,
        start: int,
        text: str = "",
        linked: int = 0,
    ):
        self.opening, self.label = opening, (*opening, 0)
        self.parent = parent
        self.start = start
        self.end = start + 1
        self.text, self.linked = text, linked
        self.children: list[Node] = []


def parse_page_tree(page: str) -> list[Node]:
    """Parse a page into its root, text nodes and elements containing text, in document order.

    An unnamed container's ``label`` hashes its leading tags to distinguish it from its siblings.
    """
    nodes = [Node(StartTag("html"), 0, 0)]
    stack = nodes[:]
    for token in tokens(page):
        parent = stack[-1]
        if type(token) is Text:
            nodes.append(Node(TEXT_SLOT, parent.start, len(nodes), *token))
            parent.children.append(nodes[-1])
        elif token is not END_TAG:
            nodes.append(Node(token, parent.start, len(nodes)))
            stack.append(nodes[-1])
        elif (closed := stack.pop()).children:
            closed.end = len(nodes)
            stack[-1].children.append(closed)
            if not closed.opening.name and closed.opening.tag in _CONTENT_LABELLED_TAGS:
                tag, *_, structure_hash = closed.children[0].label
                closed.label = (
                    *closed.opening,
                    zlib.crc32(tag.encode(), structure_hash),
                )
        else:
            nodes.pop()
    nodes[0].end = len(nodes)
    return nodes


def tokens(page: str) -> Iterator[StartTag | Text | None]:
    """Tokenize any string as HTML, inserting missing end tags and dropping unmatched ones.

    A single ``<br>`` is whitespace, and two in a row end a block. Inline elements that are hidden
    or marked as boilerplate, such as an advert within a sentence, are skipped. Class and id hints
    are ignored inside code.
    """
    stack, depths, buffer, link_chars, in_link, prev_tag = (
        [],
        Counter(),
        [],
        0,
        False,
        "",
    )
    # The inline tag being skipped, its nesting count, and the depth of its enclosing block.
    skip_tag, skip_nesting, skip_block_depth = "", 0, 0

    def flush():
        nonlocal link_chars
        text = " ".join("".join(buffer).split())
        if text:
            yield Text(text, min(link_chars, len(text)))
        buffer.clear()
        link_chars = 0

    def close_block():
        nonlocal skip_nesting
        depths[stack.pop()] -= 1
        skip_nesting *= len(stack) >= skip_block_depth

    for text, closing, tag, attributes in _iter_tags(page):
        follows_break, prev_tag = prev_tag == "br" and not text.strip(), tag
        if text and not skip_nesting:
            buffer.append(html.unescape(text))
            link_chars += in_link * len(buffer[-1].strip())
        if tag == "a":
            in_link = not closing and "href" in attributes.lower()
        if tag in _INLINE_TAGS:
            if skip_nesting:
                skip_nesting += (tag == skip_tag) * (-1 if closing else 1)
            elif attributes and _is_omitted(
                tag, attributes, depths["pre"] or depths["code"]
            ):
                skip_tag, skip_nesting, skip_block_depth = tag, 1, len(stack)
        elif tag == "code":
            depths[tag] = not closing
        elif tag == "br" and not follows_break:
            buffer.append(" ")
        elif tag in ("br", "hr", "body"):
            yield from flush()
        elif tag in _BLOCK_TAGS and closing:
            yield from flush()
            in_link, target_depth = False, depths[tag] - 1
            while 0 <= target_depth < depths[tag]:
                close_block()
                yield END_TAG
        elif tag in _BLOCK_TAGS:
            yield from flush()
            while stack and (
                stack[-1] == "p"
                or stack[-1] in _IMPLIED_END_TAGS.get(tag, HEADING_TAGS)
            ):
                close_block()
                yield END_TAG
            yield _parse_start_tag(tag, attributes)
            stack.append(tag)
            depths[tag] += 1
    yield from flush()
    yield from [END_TAG] * len(stack)


def _iter_tags(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is end tag, name, attributes) per tag, omitting skipped elements."""
    position, unclosed_tags = 0, set()
    while match := _MARKUP.search(page, position):
        closing, tag, attributes = match.groups("")
        text = page[position : match.start()]
        tag = tag.lower()
        position = match.end()
        is_open = not closing and not attributes.endswith("/")
        if tag in _SKIPPED_TAGS and is_open and tag not in unclosed_tags:
            end = re.compile(rf"</{re.escape(tag)}(?:\s[^>]*)?>", re.I).search(
                page, position
            )
            if end or tag in _RAW_TEXT_TAGS:
                position = end.end() if end else len(page)
                tag = ""
            else:
                unclosed_tags.add(tag)
        yield text, bool(closing), tag, "" if closing else attributes
    yield page[position:], False, "", ""


def _is_omitted(tag: str, attributes: str, in_code: bool) -> bool:
    _, _, is_boilerplate, hint = _parse_start_tag(tag, attributes)
    hint_applies = bool(hint) and not in_code and tag in ("ins", "small", "span")
    return (is_boilerplate or hint_applies) and not attributes.endswith("/")


def _parse_start_tag(tag: str, attributes: str) -> StartTag:
    """Parse a start tag, naming it by its first class (or a container's id) without digits."""
    if not attributes:
        return StartTag(tag, "", tag in _BOILERPLATE_TAGS)
    values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    classes, ids = (values.get(key, "").split() for key in ("class", "id"))
    names = classes if tag in PROSE_TAGS or tag == "section" else classes + ids
    hidden = "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style", "")))
    return StartTag(
        tag,
        "-".join(_NAME_WORD.findall(names[0])) if names else "",
        tag in _BOILERPLATE_TAGS
        or hidden
        or values.get("role", "").lower() in _BOILERPLATE_ROLES,
        (
            ""
            if tag in HEADING_TAGS
            else next(filter(None, map(_boilerplate_hint, classes + ids)), "")
        ),
    )


def _boilerplate_hint(name: str) -> str:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    hint = next((word for word in reversed(words) if word not in _LAYOUT_WORDS), "")
    is_content = hint == "header" and not _CONTENT_WORDS.isdisjoint(words)
    return (
        hint
        if hint in _BOILERPLATE_WORDS
        and _QUALIFIERS.isdisjoint(words)
        and not is_content
        else ""
    )
