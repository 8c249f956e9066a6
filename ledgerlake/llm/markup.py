"""Fault-tolerant HTML tokenizer that annotates tags and text with their structural context."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import chain, groupby
from typing import NamedTuple

# Elements whose content is never rendered as page text.
_NON_RENDERED_TAGS = "script|style|title|textarea|noscript|template|svg|iframe"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    rf"|<(?P<unseen>{_NON_RENDERED_TAGS})(?=[\s>])[^>]*+(?<!/)>.*?(?:</(?P=unseen)\s*+>|\Z)"
    r"|<(?P<closes>/?)(?P<name>[a-z][^\s/>]*+)"
    r"""(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_LETTER = re.compile(r"\w")

INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
TEXT_BLOCK_TAGS = frozenset(
    "blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre table tbody "
    "td tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset("article body div html main section td".split())
_KNOWN_TAGS = INLINE_TAGS | TEXT_BLOCK_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Start tag -> the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(["td", "th"], ("td", "th")),
    **dict.fromkeys(["dd", "dt"], ("dd", "dt")),
}

BOILERPLATE = "furniture"
# An element is boilerplate if it has one of these tags, or these words in its class, id or role.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe".split()
)
# Words indicating that a class describes an element's layout or topic rather than its role.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
# A higher rank is a stronger signal that the element holds the main content.
_CONTENT_TAG_RANKS = {"main": 1, "article": 2}
_MIN_MENU_LINKS = 3
_MAX_TITLE_WORDS = 40


class Token(NamedTuple):
    """A tag or text node. `text` is its rendered text, which is a space for block-level tags."""

    feature: str
    words: int
    text: str
    rank: int


class Page(NamedTuple):
    """A page's `tokens` and the token index range of the container with the most prose."""

    tokens: list[Token]
    densest: range


def parse_page(html: str) -> Page:
    """Tokenize an HTML page in linear time.

    A tag's feature is its name, e.g. "<p" or "</p". A text node's feature is its enclosing block,
    e.g. "p", or "link" inside a link. Inside boilerplate, the features are "<furniture" and
    `BOILERPLATE` respectively. Consecutive links in link-only blocks are treated as a menu.
    """
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        _, closing_slash, name, attributes = match.groups()
        if closing_slash:
            parser.end_tag(name.lower())
        elif name:
            parser.start_tag(name.lower(), attributes)
    parser.text(html[position:])
    return parser.finish()


@dataclass(slots=True)
class _Element:
    """An open element. Its words count toward the `prose` score of its enclosing containers."""

    name: str
    start: int
    block: str = "body"
    is_furniture: bool = False
    is_link: bool = False
    rank: int = 0
    container: "_Element | None" = None
    prose: float = 0


class _PageParser:
    def __init__(self) -> None:
        self._tokens: list[Token] = []
        self._stack = [_Element("", 0)]
        self._open = Counter([""])
        self._most_prose, self._densest = 0, range(0)

    def text(self, raw: str) -> None:
        text, parent = unescape(raw), self._stack[-1]
        feature = (
            BOILERPLATE
            if parent.is_furniture
            else "link" if parent.is_link else parent.block
        )
        n_words = len(text.split())
        self._tokens.append(Token(feature, n_words, text, parent.rank))
        if feature == parent.block:
            container = (
                parent if parent.name in _CONTAINER_TAGS else parent.container or parent
            )
            container.prose += n_words
            if container.container:
                # Text without its own block suggests that the container is used as a paragraph.
                container.container.prose += n_words * (
                    0.9 if feature == "div" else 0.6
                )

    def start_tag(self, name: str, attributes: str) -> None:
        is_inline = name in INLINE_TAGS
        if self._stack[-1].block == "p" and not is_inline and name not in _VOID_TAGS:
            self._close("p")
        while self._stack[-1].block in _IMPLIED_END_TAGS.get(name, ()):
            self._close(self._stack[-1].block)
        parent = self._stack[-1]
        is_boilerplate = _is_boilerplate(name, attributes, parent)
        self._add_tag("<", name, is_boilerplate)
        if name not in _VOID_TAGS and (
            name in _KNOWN_TAGS or not attributes.endswith("/")
        ):
            element = _Element(name, len(self._tokens), is_furniture=is_boilerplate)
            element.block = (
                parent.block if is_inline else name if name in _KNOWN_TAGS else "other"
            )
            element.is_link = name == "a" or (is_inline and parent.is_link)
            element.rank = max(parent.rank, _CONTENT_TAG_RANKS.get(name, 0))
            element.container = (
                parent if parent.name in _CONTAINER_TAGS else parent.container or parent
            )
            self._stack.append(element)
            self._open[name] += 1

    def end_tag(self, name: str) -> None:
        element = self._close(name) if self._open[name] else self._stack[-1]
        self._add_tag("</", name, element.is_furniture)

    def finish(self) -> Page:
        self._close("")
        for k in _find_menu_entries(self._tokens):
            self._tokens[k] = self._tokens[k]._replace(feature=BOILERPLATE)
        return Page(self._tokens, _extend_to_title(self._tokens, self._densest))

    def _add_tag(self, bracket: str, name: str, is_boilerplate: bool) -> None:
        feature = (
            f"<{BOILERPLATE}"
            if is_boilerplate
            else bracket + (name if name in _KNOWN_TAGS else "other")
        )
        self._tokens.append(
            Token(feature, 0, "" if name in INLINE_TAGS else " ", self._stack[-1].rank)
        )

    def _close(self, name: str) -> _Element:
        while True:
            element = self._stack.pop()
            self._open[element.name] -= 1
            if element.prose > self._most_prose:
                self._most_prose = element.prose
                self._densest = range(element.start, len(self._tokens))
            if element.name == name:
                return element


def _find_menu_entries(tokens: list[Token]) -> list[int]:
    """Return text token indices for runs of link-only blocks with enough links to be a menu."""
    is_block_boundary = [
        token.text == " " and token.feature[0] == "<" for token in tokens
    ]
    blocks = groupby(range(len(tokens)), is_block_boundary.__getitem__)
    text_blocks = ([k for k in block if tokens[k].words] for _, block in blocks)

    def is_all_links(block: list[int]) -> bool:
        non_link_texts = [tokens[k].text for k in block if tokens[k].feature != "link"]
        return len(non_link_texts) < len(block) and not any(
            map(_LETTER.search, non_link_texts)
        )

    menu_indices = []
    for only_links, group in groupby(filter(None, text_blocks), is_all_links):
        run = list(chain.from_iterable(group)) if only_links else []
        if sum(tokens[k].feature == "link" for k in run) >= _MIN_MENU_LINKS:
            menu_indices += run
    return menu_indices


def _extend_to_title(tokens: list[Token], body: range) -> range:
    """Extend `body` back to a closely preceding h1 title, unless it already contains one."""
    n_words = 0
    if not any(tokens[k].feature == "<h1" for k in body):
        for k in reversed(range(body.start)):
            if tokens[k].feature == "<h1":
                return range(k, body.stop)
            if (n_words := n_words + tokens[k].words) > _MAX_TITLE_WORDS:
                break
    return body


def _is_boilerplate(name: str, attributes: str, parent: _Element) -> bool:
    # Some sites wrap the whole page in a form or in a layout named after its sidebar.
    if name in ("html", "body", "main"):
        return False
    # An article's title is content, even inside the article's header.
    if name == "h1" and parent.rank:
        return False
    if parent.is_furniture or name in _BOILERPLATE_TAGS:
        return True
    for key, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        key, value = key.lower(), value.strip("\"'")
        if key == "hidden" or (
            key == "style" and "display:none" in value.lower().replace(" ", "")
        ):
            return True
        for label in value.split() if key in ("class", "id", "role") else ():
            words = [word.lower() for word in _NAME_WORD.findall(label)]
            has_boilerplate_word = not _BOILERPLATE_WORDS.isdisjoint(
                words[:1] + words[-1:]
            )
            if has_boilerplate_word and _MODIFIER_WORDS.isdisjoint(words):
                return True
    return False
