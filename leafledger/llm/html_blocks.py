"""Parse an HTML page into blocks of visible text, each annotated with its DOM context."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# HTML tags grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_PROSE_TAGS = set(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td th "
    "thead tr ul".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
# Maps elements with an optional end tag to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())

# Boilerplate levels, by increasing markup evidence that text is not part of the article. An element
# at level MENTIONED or NAMED may still turn out to wrap the page's main content.
CLEAR, MENTIONED, NAMED, NOTICE, EXCLUDED = range(5)
# Keywords in a class, id or ARIA role that indicate non-article content, by boilerplate level.
_BOILERPLATE_KEYWORDS = {
    EXCLUDED: set("comment comments complementary contentinfo replies reply".split()),
    NOTICE: set(
        "ad ads advert advertisement advertising consent cookie cookies copyright disclaimer gdpr "
        "modal newsletter popup promo sponsor sponsored subscribe".split()
    ),
    NAMED: set(
        "alert banner breadcrumb breadcrumbs footer masthead menu nav navbar navigation notice "
        "pagination related share sharing sidebar social toolbar topbar widget".split()
    ),
}
# Keywords that do not weaken a boilerplate match, as in ``related-posts`` or ``sidebar-left``.
_NEUTRAL_KEYWORDS = set(
    "area article articles bar block bottom box buttons container entry icons inner left links "
    "list media page panel post posts primary right secondary section site stories this top wrap "
    "wrapper".split()
).union(*_BOILERPLATE_KEYWORDS.values())
# Tags, classes and ids that identify the site header when used outside an article.
_SITE_HEADERS = {"header", "site-header"}
# A class with one of these words describes the page, as in ``has-sidebar`` or ``tag-social``.
_QUALIFIERS = set("category closed has no open tag with without".split())
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# The pages of a site share a layout, so most element contexts are cache hits.
_CONTEXT_CACHE_SIZE = 4096
_context_cache: dict[tuple, ElementContext] = {}


class ElementContext(NamedTuple):
    """Properties of a text node, derived from its enclosing elements.

    ``slot`` is a hash of their tags and classes. ``flow`` is the same hash but skips trailing
    classless paragraphs, headings and lists, so it is constant across running text. ``doubt`` is
    the boilerplate level: how strongly the markup indicates a menu, header, footer, sidebar, form,
    notice, ad or comment. ``doubted_by`` is the slot of the innermost element flagged as such.
    ``in_main`` is true inside a main or article element. ``is_paragraph`` marks running-text
    elements, and ``is_prose`` marks the headline and classless running-text elements that are
    ``in_main``.
    """

    tag: str = ""
    slot: int = 0
    flow: int = 0
    invisible: bool = False
    doubt: int = CLEAR
    doubted_by: int = 0
    in_main: bool = False
    in_article: bool = False
    is_paragraph: bool = False
    is_prose: bool = False
    is_heading: bool = False


class Block(NamedTuple):
    """A block of visible text. ``with_headline`` is true inside the first headline's parent."""

    words: list[str]
    n_linked: int
    place: ElementContext
    with_headline: bool = False


def parse_blocks(html: str) -> list[Block]:
    """Return the non-empty text blocks, with character references decoded. Accepts invalid HTML."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    return parser.blocks


def _get_boilerplate_level(name: str, is_anchor: bool) -> int:
    """Return the boilerplate level of a single class, role or id.

    ``is_anchor`` marks the id of a heading or section, which is often just its title.
    """
    tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)}
    level = next(
        (
            candidate
            for candidate, keywords in _BOILERPLATE_KEYWORDS.items()
            if tokens & keywords
        ),
        CLEAR,
    )
    if tokens & _QUALIFIERS:
        return CLEAR
    if tokens <= _NEUTRAL_KEYWORDS or level == EXCLUDED:
        return level
    return CLEAR if is_anchor else {NAMED: MENTIONED}.get(level, level)


def _is_hidden_element(tag: str, attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return tag in _INVISIBLE_TAGS or "hidden" in attributes or "display:none" in style


def _build_context(
    parent: ElementContext,
    tag: str,
    hidden: bool,
    classes: str,
    element_id: str,
    role: str,
) -> ElementContext:
    if tag in _INLINE_TAGS or tag in _INVISIBLE_TAGS:
        return parent._replace(tag=tag, invisible=hidden)
    is_main = "main" in (tag, role)
    in_main = parent.in_main or is_main or tag == "article"
    levels = [
        _get_boilerplate_level(name, is_anchor=False)
        for name in f"{classes} {role}".split()
    ]
    levels.append(
        _get_boilerplate_level(
            element_id, is_anchor=tag in _HEADING_TAGS or tag == "section"
        )
    )
    classes = re.sub("[0-9]", "", classes)
    if tag in _BOILERPLATE_TAGS or not (
        in_main or _SITE_HEADERS.isdisjoint((tag, classes, element_id))
    ):
        levels.append(EXCLUDED)
    own_level = max(*levels, NAMED if tag == "form" else CLEAR)
    # Inside an article, MENTIONED is too weak on its own, so defer to repeat detection.
    if (
        is_main
        or tag in ("html", "body")
        or (own_level == MENTIONED and parent.in_article)
    ):
        own_level = CLEAR

    # Outer wrapper names describe the whole page, so main and article elements override them.
    inherited_level = CLEAR if is_main else parent.doubt
    if tag == "article" and inherited_level == NOTICE:
        inherited_level = NAMED
    slot = xxhash.xxh32_intdigest(f"{tag}.{classes}".encode(), parent.slot)
    is_plain = tag in _PROSE_TAGS and not classes
    return ElementContext(
        tag=tag,
        slot=slot,
        flow=parent.flow if is_plain else slot,
        invisible=hidden,
        doubt=max(own_level, inherited_level),
        doubted_by=slot if own_level else parent.doubted_by,
        in_main=in_main,
        in_article=parent.in_article or tag == "article",
        is_paragraph=tag in _PROSE_TAGS,
        is_prose=tag == "h1" or (in_main and is_plain),
        is_heading=tag in _HEADING_TAGS,
    )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [ElementContext()]
        self._n_open = Counter()
        self._pieces = []
        self._n_linked = 0
        self._place = None
        # Index of the first block of each open element.
        self._first_blocks = [0]
        # Depth of the first headline's parent: 0 until it is found, and -1 once it is closed.
        self._headline_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._end_block()
        elif tag not in _VOID_TAGS:
            is_block = tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS
            current = self._open[-1]
            if is_block and (
                not current.invisible or current.tag in ("p", *_IMPLICITLY_CLOSED_BY)
            ):
                self._end_block()
                self._close_implied(tag)
            if tag == "h1" and self._open[-1].doubt <= MENTIONED:
                self._headline_depth = self._headline_depth or len(self._open)
            self._open.append(self._place_of(tag, dict(attrs)))
            self._first_blocks.append(len(self.blocks))
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if (
            tag not in _INLINE_TAGS
            and tag not in _VOID_TAGS
            and not self._open[-1].invisible
        ):
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].invisible:
            self._pieces.append(data)
            self._place = self._place or self._open[-1]
            if self._n_open["a"]:
                self._n_linked += len(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()
        while self._open:
            self._pop()

    def _end_block(self) -> None:
        if self._pieces:
            if words := "".join(self._pieces).split():
                self.blocks.append(Block(words, self._n_linked, self._place))
            self._pieces, self._n_linked, self._place = [], 0, None

    def _close(self, tag: str) -> None:
        target_count = self._n_open[tag] - 1
        while self._n_open[tag] > target_count >= 0:
            self._pop()

    def _pop(self) -> None:
        first_block = self._first_blocks.pop()
        if len(self._open) == self._headline_depth:
            span, self._headline_depth = slice(first_block, None), -1
            self.blocks[span] = (
                block._replace(with_headline=True) for block in self.blocks[span]
            )
        self._n_open[self._open.pop().tag] -= 1

    def _close_implied(self, tag: str) -> None:
        self._close("p")
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
            self._close(self._open[-1].tag)

    def _place_of(self, tag: str, attributes: dict[str, str | None]) -> ElementContext:
        parent, get_attr = self._open[-1], attributes.get
        hidden = parent.invisible or _is_hidden_element(tag, attributes)
        cache_key = (
            parent,
            tag,
            hidden,
            get_attr("class") or "",
            get_attr("id") or "",
            get_attr("role") or "",
        )
        if (context := _context_cache.get(cache_key)) is None:
            if len(_context_cache) >= _CONTEXT_CACHE_SIZE:
                _context_cache.clear()
            context = _context_cache[cache_key] = _build_context(*cache_key)
        return context
