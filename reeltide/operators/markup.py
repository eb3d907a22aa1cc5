"""A lenient HTML parser that ``extraction`` uses to find elements in each page.

Tag and attribute names are case-insensitive and quotes are optional. Comments, scripts, styles and
unmatched end tags are ignored. An unclosed element ends with its parent or the page, and a tag
truncated by the end of the page is discarded.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from html import unescape
from itertools import accumulate, chain
from typing import NamedTuple

# The HTML elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Within a tag, ">" and "/" are treated as literal text only inside an attribute value.
_VALUE_PATTERN = r"""=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
_ATTRIBUTES_PATTERN = rf"[^>=]*+(?:{_VALUE_PATTERN}[^>=]*+)*+"
_SELF_CLOSING_RE = re.compile(rf"(?:[^=]*+{_VALUE_PATTERN})*+[^=]*/", re.ASCII)
_SCRIPT_STYLE_PATTERN = "|".join(
    rf"{tag}(?=[\s>]){_ATTRIBUTES_PATTERN}>.*?(?:</{tag}\s*>|\Z)"
    for tag in ("script", "style")
)
_MARKUP_RE = re.compile(
    rf"<(?:(?i:{_SCRIPT_STYLE_PATTERN})|(/?[A-Za-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>|/?[A-Za-z].*"
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.ASCII | re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


class Element(NamedTuple):
    """A selector that matches elements by tag, CSS class, attribute and ancestor.

    With ``equals``, the attribute must have exactly that value. With ``first``, only the first
    match on the page is selected.
    """

    tag: str | None = None
    css_class: str | None = None
    attribute: str | None = None
    equals: str | None = None
    inside: "Element | None" = None
    first: bool = False


class ParsedPage:
    """A tokenized HTML page. Each element is identified by the index of its start tag."""

    def __init__(self, html: str) -> None:
        tokens = _MARKUP_RE.split(html)
        self._texts = tokens[0::3]
        names = tokens[1::3]
        self._sources = tokens[2::3]
        self._parsed: dict[str, dict[str, str]] = {}
        self._by_tag: dict[str, list[int]] = defaultdict(list)
        self.ends = ends = [len(names)] * len(names)

        open_tags: list[tuple[str, int]] = []
        depth: dict[str, int] = defaultdict(int)
        for index, (name, raw_attrs) in enumerate(
            zip(names, self._sources, strict=True)
        ):
            if name is None:
                continue
            tag = name.lower()
            if tag[0] != "/":
                self._by_tag[tag].append(index)
                if tag in VOID_TAGS or (
                    raw_attrs.endswith("/") and _SELF_CLOSING_RE.fullmatch(raw_attrs)
                ):
                    ends[index] = index
                else:
                    open_tags.append((tag, index))
                    depth[tag] += 1
            elif depth[tag := tag[1:]]:
                closed_tag = None
                while closed_tag != tag:
                    closed_tag, start = open_tags.pop()
                    depth[closed_tag] -= 1
                    ends[start] = index

    def find(self, element: Element) -> list[int]:
        """Return the indices of the matching elements in document order."""
        tag, css_class, attribute, equals, inside, first = element
        matches = self._by_tag[tag] if tag else sorted(chain(*self._by_tag.values()))
        if inside:
            matches = self._within(matches, self.find(inside))
        if css_class:
            candidates = (i for i in matches if css_class in unescape(self._sources[i]))
            matches = [
                i for i in candidates if css_class in self.value(i, "class", "").split()
            ]
        if attribute:
            values = ((i, self.value(i, attribute)) for i in matches)
            matches = [
                i
                for i, value in values
                if value is not None and equals in (None, value)
            ]
        return matches[:1] if first else matches

    def text(self, index: int) -> str:
        """Return all text inside an element, with HTML entities decoded."""
        return "".join(map(unescape, self._texts[index + 1 : self.ends[index] + 1]))

    def value(
        self, index: int, attribute: str, default: str | None = None
    ) -> str | None:
        """Return an attribute's value with entities decoded, using the first if it is repeated."""
        raw_attrs = self._sources[index]
        if raw_attrs not in self._parsed:
            pairs = reversed(_ATTRIBUTE_RE.findall(raw_attrs))
            self._parsed[raw_attrs] = {
                name.lower(): unescape("".join(v)) for name, *v in pairs
            }
        return self._parsed[raw_attrs].get(attribute, default)

    def _within(self, elements: list[int], ancestors: list[int]) -> list[int]:
        max_ends = [
            -1,
            *accumulate((self.ends[ancestor] for ancestor in ancestors), max),
        ]
        return [i for i in elements if i < max_ends[bisect_left(ancestors, i)]]
