"""Extract the visible lines of a web page and classify them using its markup."""

import re
from collections import defaultdict
from enum import IntEnum
from html import unescape
from itertools import zip_longest
from operator import attrgetter
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?                               # a comment or declaration
      | <(script|style|title)(?=[\s>])[^>]*+>.*?(?:</\1[^>]*+>?|\Z)     # an element of raw text
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?  # any other tag
    """,
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)

# HTML elements by kind.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set("audio canvas iframe noscript object svg template video".split())
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav search select textarea".split()
)
_PROSE_TAGS = set(
    "article blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_LAYOUT_TAGS = set(
    "address body br center details div dl figure hr main ol section table tr ul".split()
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | _PROSE_TAGS | _LAYOUT_TAGS
# Maps a start tag to the elements it implicitly closes, whose end tags are optional.
_IMPLIED_END_TAGS = {
    tag: group for group in ({"li"}, {"dd", "dt"}, {"td", "th"}) for tag in group
}

_SEMANTIC_ATTRIBUTES = ("class", "id", "role", "itemprop")
# Keywords in a class, id or role that mark an element as boilerplate or content.
_BOILERPLATE_WORD_PATTERN = re.compile(
    "ads?|adv|advert.*|alert|aside|banner|breadcrumbs?|comments?|complementary|consent|contentinfo"
    "|cookies?|copyright|dialog|disqus|foot|footer|gdpr|header|masthead|menu|menubar|modal|nav"
    "|navbar|navigation|newsletter|notice|pager|pagination|popup|promo|related|replies|reply"
    "|search|share|sharing|side|sidebar|signup|social|sponsor.*|subscribe|toolbar|topbar|widgets?"
)
_CONTENT_WORD_PATTERN = re.compile("article|content|entry|main|post|story")
# Modifiers such as "has-sidebar" or "tag-social" do not indicate the element's own role.
_MODIFIER_PATTERN = re.compile(
    r"(?:^|[-_])(?:category|has|no|tag|with|without)[-_].*", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Link density above which a line is a list of links, and the separator length allowed per link.
_MOSTLY_LINKS, _LINK_GAP = 0.7, len(" | ")
_ARTICLE = 2


class LineRole(IntEnum):
    """A line's role as inferred from markup: boilerplate (``FURNITURE``), undeclared, or prose."""

    FURNITURE = 0
    UNDECLARED = 1
    PROSE = 2


class _Place(NamedTuple):
    """An open element's inherited context. ``content`` is 1 in a content area, 2 in an article."""

    tag: str = ""
    block: str = ""
    invisible: bool = False
    furniture: bool = False
    heading_area: bool = False
    content: int = 0
    link: bool = False

    def enter(self, tag: str, raw_attributes: str) -> "_Place":
        """Return the context of a child element, given its tag and unparsed attributes."""
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        tokens = (
            _tokenize_attributes(attributes)
            if attributes and tag not in ("html", "body")
            else []
        )
        hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        is_main = tag == "main" or attributes.get("role") == "main"
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or not is_main
            and any(map(_BOILERPLATE_WORD_PATTERN.fullmatch, tokens))
        )
        is_content = (
            is_main
            or not is_boilerplate
            and any(map(_CONTENT_WORD_PATTERN.fullmatch, tokens))
        )
        # The title in an article's header is content, though the rest of the header is boilerplate.
        is_article_header = (
            self.content > 0 and not self.furniture and "header" in (tag, *tokens)
        )
        resets_boilerplate = is_main or self.heading_area and tag in ("h1", "h2")
        return _Place(
            tag,
            tag if tag in _BLOCK_TAGS else self.block,
            self.invisible or tag in _INVISIBLE_TAGS or bool(hidden),
            is_boilerplate
            and not (is_article_header and tag == "h1")
            or self.furniture
            and not resets_boilerplate,
            is_article_header or self.heading_area and not is_boilerplate,
            max(self.content, _ARTICLE if tag == "article" else int(is_content)),
            self.link or tag == "a" and "href" in attributes,
        )


def _tokenize_attributes(attributes: dict[str, str]) -> list[str]:
    names = [
        name
        for key in _SEMANTIC_ATTRIBUTES
        if key in attributes
        for name in attributes[key].split()
    ]
    return [
        token.lower()
        for name in names
        for token in _NAME_TOKEN_PATTERN.findall(_MODIFIER_PATTERN.sub("", name))
    ]


class _Line(NamedTuple):
    """A block's text and context. ``kinship`` counts ancestors shared with the previous line."""

    text: str
    place: _Place
    mostly_links: bool
    kinship: int


class _LineParser:
    """Walks a page's tags and collects its ``lines``."""

    def __init__(self, html: str) -> None:
        self.lines: list[_Line] = []
        self._stack = [_Place()]
        self._open = defaultdict(int)
        self._parts = []
        self._kinship = 0
        tokens = _MARKUP_PATTERN.split(html)
        for text, closing, tag, attributes in zip_longest(
            *(tokens[i::5] for i in (0, 2, 3, 4))
        ):
            if text and not self._stack[-1].invisible:
                self._parts.append((unescape(text), self._stack[-1]))
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._end_line()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            if tag != "br" and self._stack[-1].block == "p":
                self._end("p")
            if self._stack[-1].block in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._stack[-1].block)
        if tag not in _VOID_TAGS and not (
            tag in _INVISIBLE_TAGS and attributes.endswith("/")
        ):
            self._stack.append(self._stack[-1].enter(tag, attributes))
            self._open[tag] += 1

    def _end(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            if (closed_tag := self._stack[-1].tag) in _BLOCK_TAGS:
                self._end_line()
            self._stack.pop()
            self._open[closed_tag] -= 1
            self._kinship = min(self._kinship, len(self._stack))

    def _end_line(self) -> None:
        parts, self._parts = self._parts, []
        if not (contexts := [context for data, context in parts if data.strip()]):
            return
        line_context = min(contexts, key=attrgetter("furniture"))
        if not line_context.furniture:
            parts = [
                (data, context) for data, context in parts if not context.furniture
            ]
        text = " ".join("".join([data for data, _ in parts]).split())
        link_chars = sum(
            [len(data.strip()) + _LINK_GAP for data, context in parts if context.link]
        )
        self.lines.append(
            _Line(
                text,
                line_context,
                link_chars > _MOSTLY_LINKS * len(text),
                self._kinship,
            )
        )
        self._kinship = len(self._stack)


def extract_lines(html: str) -> list[tuple[str, LineRole]]:
    """Return the whitespace-normalized text and role of each visible block, in document order.

    Anything outside the page's most specific content markup is boilerplate. Without an article
    element, so is anything outside the element that contains the title and most of the text.
    Malformed markup is parsed roughly as a browser would parse it, and never raises an error.
    """
    lines = _LineParser(html).lines
    candidates = [
        line for line in lines if not (line.mostly_links or line.place.furniture)
    ]
    # Some sites wrap the whole page in a form or leave a menu unclosed; fall back to the article.
    content_level = max((line.place.content for line in candidates), default=_ARTICLE)
    content_range = (
        range(len(lines)) if content_level == _ARTICLE else _find_title_container(lines)
    )

    def classify_line(index: int, line: _Line) -> LineRole:
        context = line.place
        if (
            context.content < content_level
            or context.furniture
            and candidates
            or index not in content_range
        ):
            return LineRole.FURNITURE
        if line.mostly_links and (
            context.content < _ARTICLE or context.block in _LAYOUT_TAGS
        ):
            return LineRole.FURNITURE
        return (
            LineRole.PROSE
            if context.content and context.block in _PROSE_TAGS
            else LineRole.UNDECLARED
        )

    return [(line.text, classify_line(index, line)) for index, line in enumerate(lines)]


def _find_title_container(lines: list[_Line]) -> range:
    """Find the line range of the smallest element with the title and over half the other text."""
    sizes = [
        0 if line.mostly_links or line.place.furniture else len(line.text)
        for line in lines
    ]
    title_indices = [
        index for index, line in enumerate(lines) if line.place.block == "h1"
    ]
    if not title_indices:
        return range(len(lines))
    start, stop, sizes[title_indices[-1]] = title_indices[-1], title_indices[-1] + 1, 0
    shared_depths = [*(line.kinship for line in lines), 0]
    chars_needed = sum(sizes) / 2
    while chars_needed >= 0 and (
        depth := max(shared_depths[start], shared_depths[stop])
    ):
        while shared_depths[start] >= depth:
            start, chars_needed = start - 1, chars_needed - sizes[start - 1]
        while shared_depths[stop] >= depth:
            stop, chars_needed = stop + 1, chars_needed - sizes[stop]
    return range(start, stop)
