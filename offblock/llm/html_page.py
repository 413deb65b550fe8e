"""Parse an HTML page into a sequence of text fragments and the hashed subtrees that contain them.

The parser is single-pass and non-recursive, and accepts any input: unclosed elements are closed
automatically and unmatched end tags are ignored.
"""

import re
from collections import defaultdict
from collections.abc import Container, Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import accumulate, groupby
from typing import NamedTuple

from xxhash import xxh3_64_intdigest


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Block elements start a new text block, void elements have no content, and raw text is not markup.
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = _HEADING_TAGS | _name_set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul"
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _name_set(
    "iframe noembed noframes noscript script style textarea title"
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": _name_set("li"),
    "dd": _name_set("dd dt"),
    "dt": _name_set("dd dt"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
}

# Tags and class, id or role keywords that identify boilerplate.
_BOILERPLATE_TAGS = _name_set(
    "aside audio button canvas dialog footer form menu nav object select svg template video"
)
_BOILERPLATE_WORDS = _name_set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget"
)
# A header is boilerplate unless it is inside a content element or has a content keyword itself.
_HEADER_WORDS = _name_set("header masthead topbar")
_CONTENT_WORDS = _name_set("article content entry main post story")
# Names with one of these before the last word are modifiers (e.g. "has-sidebar") and are ignored.
_QUALIFIERS = _name_set("category has no tag with without")

# Main text scopes in priority order, with the fraction of the page's text each must exceed. An
# article without the title may be just a teaser next to main text that has no semantic markup.
_SCOPES = {"titled": 0.0, "article": 0.2, "main": 0.0}

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^=>]++|=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"\b(?:class|id|role|style|hidden)\b", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMERIC_REFERENCE = re.compile(r"&#0*(\d{8})\d*")


class Subtree(NamedTuple):
    """A block element spanning the text fragments from ``start`` to ``end`` (exclusive)."""

    digest: int
    in_article: bool
    start: int
    end: int


@dataclass(slots=True)
class _Element:
    tag: str
    start: int
    nearest_block: int
    in_content: bool = False
    is_furniture: bool = False
    holds_main: bool = False
    children: list[str] = field(default_factory=list)


@lru_cache(maxsize=4096)
def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the words in an element's class, id and role, and whether the element is hidden."""
    words, is_hidden = set(), False
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "id", "role"):
            for token in value.split():
                parts = [word.lower() for word in _NAME_WORD.findall(token)]
                if _QUALIFIERS.isdisjoint(parts[:-1]):
                    words.update(parts)
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            is_hidden = True
    return frozenset(words), is_hidden


class Page:
    """A parsed HTML page, excluding any boilerplate identified by its markup.

    Text is restricted to the ``article`` containing the title, falling back to all articles and
    then to ``main``. ``subtrees`` lists the block elements that contain any of that text. Their
    digests include tag names and text, but exclude attributes and nested boilerplate.
    """

    def __init__(self, html: str):
        # Text fragments, with None marking block boundaries.
        self._pieces: list[str | None] = []
        self._ranges: dict[str, list[tuple[int, int]]] = defaultdict(list)
        self._stack = [_Element("", 0, 0)]
        self._open: dict[str, list[int]] = defaultdict(list)
        self.subtrees: list[Subtree] = []
        self._read(html)

        self._is_shown = [
            not depth for depth in self._covered(self._ranges["furniture"])
        ]
        self._scope = next(filter(self._confine_to, _SCOPES), None)
        offsets = list(accumulate(self._sizes(self._is_shown), initial=0))
        self.subtrees = [
            tree for tree in self.subtrees if offsets[tree.end] > offsets[tree.start]
        ]

    def text(self, template: Container[int] = ()) -> str:
        """Return one text block per line, excluding subtrees whose digest is in ``template``.

        Unless the text is scoped to articles, blocks with high link density are dropped as menus.
        """
        in_template = self._covered(
            tree[2:] for tree in self.subtrees if tree.digest in template
        )
        in_link = self._covered(
            [] if self._scope in ("titled", "article") else self._ranges["a"]
        )
        fragments = (
            (text, is_link)
            for text, visible, is_template, is_link in zip(
                self._pieces, self._is_shown, in_template, in_link
            )
            if text is None or (visible and not is_template)
        )
        blocks = []
        for is_boundary, run in groupby(fragments, lambda item: item[0] is None):
            if not is_boundary:
                run = list(run)
                block = " ".join("".join(text for text, _ in run).split())
                if 3 * sum(
                    len(text.strip()) for text, is_link in run if is_link
                ) < 2 * len(block):
                    blocks.append(block)
        return "\n".join(blocks)

    def _covered(self, ranges: Iterable[tuple[int, int]]) -> list[int]:
        deltas = [0] * (len(self._pieces) + 1)
        for start, end in ranges:
            deltas[start] += 1
            deltas[end] -= 1
        return list(accumulate(deltas))

    def _sizes(self, mask: list[bool]) -> list[int]:
        pairs = zip(self._pieces, mask)
        return [
            len(text.strip()) if is_selected and text else 0
            for text, is_selected in pairs
        ]

    def _confine_to(self, scope: str) -> bool:
        """Restrict visible text to ``scope`` if it passes its threshold. Return whether it did."""
        depths = self._covered(self._ranges[scope])
        mask = [visible and depth > 0 for visible, depth in zip(self._is_shown, depths)]
        above_threshold = sum(self._sizes(mask)) > _SCOPES[scope] * sum(
            self._sizes(self._is_shown)
        )
        if above_threshold:
            self._is_shown = mask
        return above_threshold

    def _read(self, html: str) -> None:
        position = 0
        while match := _MARKUP.search(html, position):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            is_end_tag, tag, attributes = match.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag not in _RAW_TEXT_TAGS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        self._add_text(html[position:])
        self._close_from(1)

    def _add_text(self, text: str) -> None:
        if "&" in text:
            # Truncate numeric references to eight digits, which is already out of Unicode range,
            # to stay within Python's limit on integer string conversion.
            text = unescape(_LONG_NUMERIC_REFERENCE.sub(r"&#\1", text))
        self._pieces.append(text)
        if stripped := text.strip():
            self._stack[-1].children.append(stripped)

    def _start(self, tag: str, attributes: str) -> None:
        stack, is_block = self._stack, tag in _BLOCK_TAGS
        if is_block:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                name := stack[stack[-1].nearest_block].tag
            ) == "p" or name in tags_to_close:
                self._close_from(stack[-1].nearest_block)
        if is_block or tag == "br":
            self._pieces.append(None)
        if tag in _VOID_TAGS or (
            not is_block and attributes[-2:] in ("/", " /", '"/', "'/")
        ):
            return

        parent = stack[-1]
        in_article = bool(self._open["article"])
        nearest_block = len(stack) if is_block else parent.nearest_block
        element = _Element(tag, len(self._pieces), nearest_block)
        element.in_content = parent.in_content or tag in _CONTENT_WORDS
        element.holds_main = tag == "main" or (tag == "h1" and in_article)
        # Treat a nested <article> as a comment on the enclosing article.
        element.is_furniture = tag in _BOILERPLATE_TAGS or (
            tag == "article" and in_article
        )
        is_header = tag == "header"
        if (
            attributes
            and tag not in ("html", "body")
            and _RELEVANT_ATTRIBUTE.search(attributes)
        ):
            words, is_hidden = _parse_attributes(attributes)
            element.is_furniture |= is_hidden
            # Skip headings and code: their classes and IDs describe topic or syntax, not layout.
            if not (tag in _HEADING_TAGS or self._open["pre"] or self._open["code"]):
                element.in_content |= not words.isdisjoint(_CONTENT_WORDS)
                element.is_furniture |= not words.isdisjoint(_BOILERPLATE_WORDS)
                is_header |= not words.isdisjoint(_HEADER_WORDS)
        element.is_furniture |= is_header and not element.in_content
        self._open[tag].append(len(stack))
        stack.append(element)

    def _end(self, tag: str) -> None:
        depths = self._open[tag]
        may_close_blocks = tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS
        if depths and (may_close_blocks or depths[-1] > self._stack[-1].nearest_block):
            self._close_from(depths[-1])
        elif tag in ("p", "br"):
            self._pieces.append(None)

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack.pop()
            tag = element.tag
            parent = self._stack[-1]
            span = (element.start, len(self._pieces))
            in_article = bool(self._open["article"])
            self._open[tag].pop()
            parent.holds_main |= element.holds_main
            if tag in ("a", "article", "main"):
                self._ranges[tag].append(span)
            if tag == "article" and element.holds_main:
                self._ranges["titled"].append(span)

            # Keep layout wrappers around the main content, even if flagged as boilerplate.
            if element.is_furniture and not element.holds_main:
                self._ranges["furniture"].append(span)
            elif element.children:
                digest = (
                    xxh3_64_intdigest("\0".join([tag, *element.children]).encode()) >> 2
                )
                parent.children.append(str(digest))
                if tag in _BLOCK_TAGS:
                    self.subtrees.append(
                        Subtree(2 * digest + in_article, in_article, *span)
                    )
            if tag in _BLOCK_TAGS:
                self._pieces.append(None)
