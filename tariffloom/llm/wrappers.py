"""Wrapper induction: infer a site's template as a union-free regular expression over page tokens.

This follows RoadRunner (Crescenzi, Mecca and Merialdo, 2001). The first page is the initial
wrapper, which is generalised by aligning it with further pages: mismatched texts become slots, a
recurring tag starts a repeated group, and a tag missing from either side becomes optional. Two
wrappers align the same way, so tasks can learn partial wrappers for a site and merge them. All
traversals are iterative, so pages may nest to any depth.
"""

import json
import zlib
from collections.abc import Iterator, Mapping
from difflib import SequenceMatcher
from hashlib import blake2b
from itertools import pairwise

from tariffloom.llm.html_tokens import TEXT_SLOT, Node, StartTag, parse_page_tree

# Placeholder for markup that is too rare to be part of the template.
WILDCARD = StartTag("#any")


class Pattern:
    """A template node (an element or a text slot) and its observed statistics.

    Sibling labels are unique. ``groups`` holds pairs of labels in the same repeated group.
    For a slot, ``texts`` and ``articles`` hold the digests observed by this process, and
    ``variety`` holds the site-wide distinct counts of both, once they are available.
    """

    def __init__(self, label: tuple) -> None:
        self.label = label
        self.children: list[Pattern] = []
        self.groups: set[tuple[tuple, tuple]] = set()
        self.optional = self.repeated = False
        self.pages = self.instances = 1
        self.characters = self.linked = 0
        self.texts: set[int] = set()
        self.articles: set[int] = set()
        self.variety = (0, 0)

    @classmethod
    def of_page(cls, page: str | list[Node]) -> "Pattern":
        """Build a wrapper from a single page, identifying its article by its longest text."""
        nodes = parse_page_tree(page) if isinstance(page, str) else page
        article_digest = _digest(max((node.text for node in nodes), key=len))
        stack = []
        for node in reversed(nodes):
            pattern = cls(node.label)
            if node.text:
                pattern.characters, pattern.linked = len(node.text), node.linked
                pattern.texts, pattern.articles = {_digest(node.text)}, {article_digest}
            else:
                for first, duplicate in pattern._fold(
                    [stack.pop() for _ in node.children]
                ):
                    first.absorb(duplicate, same_page=True)
            stack.append(pattern)
        return stack.pop()

    def absorb(self, other: "Pattern", same_page: bool = False) -> "Pattern":
        """Merge ``other`` into this pattern in place. ``other`` must not be reused afterwards."""
        pairs = [(self, other)]
        while pairs:
            target, source = pairs.pop()
            target.optional |= source.optional
            target.repeated |= source.repeated
            target.pages += 0 if same_page else source.pages
            target.instances += source.instances
            if target.characters:
                target.characters += source.characters
                target.linked += source.linked
                target.texts |= source.texts
                target.articles |= source.articles
            else:
                target.groups |= source.groups
                pairs += target._align(source.children)
        return self

    def _align(self, incoming: list["Pattern"]) -> list[tuple["Pattern", "Pattern"]]:
        """Align ``incoming`` with the existing children and return the pairs left to merge."""
        existing, aligned, pairs = self.children, [], []
        a = [child.label for child in existing]
        b = [child.label for child in incoming]
        if a == b:
            return list(zip(existing, incoming))
        for opcode, i, i_end, j, j_end in SequenceMatcher(
            None, a, b, autojunk=False
        ).get_opcodes():
            aligned += existing[i:i_end]
            if opcode == "equal":
                pairs += zip(existing[i:i_end], incoming[j:j_end])
                continue
            aligned += incoming[j:j_end]
            for mismatch in existing[i:i_end] + incoming[j:j_end]:
                mismatch.optional = True
        return pairs + self._fold(aligned)

    def _fold(self, children: list["Pattern"]) -> list[tuple["Pattern", "Pattern"]]:
        """Deduplicate children by label, record repeats and return (first, duplicate) pairs."""
        first: dict[tuple, Pattern] = {}
        duplicates = [
            child
            for child in children
            if first.setdefault(child.label, child) is not child
        ]
        self.children = list(first.values())
        if duplicates:
            positions = {label: i for i, label in enumerate(first)}
            for a, b in set(pairwise(child.label for child in children)):
                first[a].repeated |= a == b
                if positions[b] < positions[a]:
                    self.groups.add((b, a))
        return [(first[child.label], child) for child in duplicates]

    def factors(self) -> list[list["Pattern"]]:
        """Split the children into ordered factors, each a single child or a repeated group."""
        joined = {
            i
            for first, last in self._group_places()
            for i in range(first + 1, last + 1)
        }
        factors = []
        for position, child in enumerate(self.children):
            if position not in joined:
                factors.append([])
            factors[-1].append(child)
        return factors

    def match(
        self, nodes: list[Node]
    ) -> list[tuple["Pattern", list["Pattern"]] | None]:
        """Return the matching pattern and its factor for each page node, or None if unmatched.

        Sibling labels are unique, so matching is deterministic with one token of lookahead.
        """
        matches = [(self, [self])] + [None] * (len(nodes) - 1)
        transitions: dict[Pattern, dict] = {}
        for node in nodes:
            if node.children and matches[node.start]:
                parent, _ = matches[node.start]
                if parent not in transitions:
                    pairs = (
                        (child, factor)
                        for factor in parent.factors()
                        for child in factor
                    )
                    transitions[parent] = {
                        child.label: (child, factor) for child, factor in pairs
                    }
                for child in node.children:
                    matches[child.start] = transitions[parent].get(child.label)
        return matches

    def varies(self) -> bool:
        """Return whether this slot's text varies across pages and is not boilerplate."""
        return self.pages > 1 and self._variety()[0] > 1 and not self.is_template_text()

    def is_template_text(self) -> bool:
        """Return whether this slot is boilerplate, repeating the same texts across articles."""
        n_texts, n_articles = self._variety()
        per_page = self.instances / self.pages
        return (
            n_articles >= 3
            and n_texts < n_articles
            and n_texts <= per_page - 1 + n_articles / 3
        )

    def _variety(self) -> tuple[int, int]:
        return max(self.variety, (len(self.texts), len(self.articles)))

    def walk(self) -> Iterator[tuple[int, "Pattern"]]:
        """Yield (path key, pattern) for this pattern and its descendants, in pre-order."""
        stack = [(0, self)]
        while stack:
            key, pattern = stack.pop()
            yield key, pattern
            stack += (
                (_path_key(key, child.label), child)
                for child in reversed(pattern.children)
            )

    def settle(self, site_stats: Mapping[int, tuple[int, int]]) -> "Pattern":
        """Apply the distinct counts in ``site_stats`` and replace unlisted nodes with wildcards."""
        for key, pattern in self.walk():
            pattern.variety = site_stats.get(key, (0, 0))
            rare = {
                c.label
                for c in pattern.children
                if _path_key(key, c.label) not in site_stats
            }
            if rare:
                slot = Pattern((*WILDCARD, 0))
                slot.optional = slot.repeated = True
                renamed = dict.fromkeys(rare, slot.label)
                pattern.groups = {
                    (renamed.get(a, a), renamed.get(b, b)) for a, b in pattern.groups
                }
                pattern._fold(
                    [
                        slot if child.label in rare else child
                        for child in pattern.children
                    ]
                )
        return self

    def expression(self) -> str:
        """Render the wrapper as a regex over ``<tag.name>``, ``</tag>``, ``#text`` and ``#any``.

        Overlapping groups are merged, and every member is optional in each repetition of a group.
        """
        tokens, stack = [], [self]
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                tokens.append(item)
            else:
                stack += reversed(item._spelling())
        return "".join(tokens)

    def _spelling(self) -> list["str | Pattern"]:
        tag, name, *_ = self.label
        body = [tag]
        if tag not in (TEXT_SLOT.tag, WILDCARD.tag):
            body = [f"<{tag}{'.' * bool(name)}{name}>"]
            for factor in self.factors():
                group_body = [
                    token for member in factor for token in ("(", member, ")?")
                ]
                body += ["(", *group_body, ")+"] if len(factor) > 1 else factor
            body.append(f"</{tag}>")
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return ["(", *body, f"){quantifier}"] if quantifier else body

    def _group_places(self) -> list[tuple[int, int]]:
        positions = {child.label: i for i, child in enumerate(self.children)}
        return sorted(
            {tuple(sorted((positions[a], positions[b]))) for a, b in self.groups}
        )

    def to_json(self) -> str:
        """Serialize the learned wrapper as a JSON list of its nodes, in pre-order."""
        states = [
            [
                pattern.label,
                len(pattern.children),
                pattern._group_places(),
                pattern._variety(),
            ]
            + [pattern.optional, pattern.repeated, pattern.pages, pattern.instances]
            + [pattern.characters, pattern.linked]
            for _, pattern in self.walk()
        ]
        return json.dumps(states, separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> "Pattern":
        """Deserialize a wrapper written by :meth:`to_json`."""
        stack = []
        for label, n_children, groups, variety, *stats in reversed(json.loads(text)):
            node = cls(tuple(label))
            node.optional, node.repeated, node.pages, node.instances = stats[:4]
            node.characters, node.linked = stats[4:]
            node.children, node.variety = [
                stack.pop() for _ in range(n_children)
            ], tuple(variety)
            node.groups = {
                (node.children[a].label, node.children[b].label) for a, b in groups
            }
            stack.append(node)
        return stack.pop()


def _digest(text: str) -> int:
    return zlib.crc32(text.encode()) - 2**31


def _path_key(parent_key: int, label: tuple) -> int:
    digest = blake2b(repr((parent_key, label)).encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)
