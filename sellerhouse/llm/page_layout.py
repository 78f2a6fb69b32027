"""Lenient, linear-time parsing of an HTML page into nested containers and text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

# HTML elements grouped by their role in a page.
CONTAINER_TAGS = frozenset("article center div form main section td".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
LIST_TAGS = frozenset("dl ol table ul".split())
PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd details dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup "
    "legend li p pre summary th tr".split()
)
CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
NON_RENDERED_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = CONTAINER_TAGS | BOILERPLATE_TAGS | LIST_TAGS | PARAGRAPH_TAGS

# The open elements that each start tag implicitly closes. Any block also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate an element's purpose.
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
COMMENT_WORDS = frozenset(
    "comment comments discussion replies reply respond responses".split()
)
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs complementary "
    "consent contentinfo cookie cookies copyright dialog foot footer gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related search share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)
      (?P<attributes>(?:[^>=]+ | =\s*(?:"[^"]*"|'[^']*')?)*)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in NON_RENDERED_TAGS
}
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Classes that describe a page's topic or layout rather than the element's purpose.
_INCIDENTAL_CLASS = re.compile(r"(?:author|category|has|is|no|tag|with)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(frozen=True)
class ElementRole:
    """The role of an element, inferred from its start tag.

    ``step`` is its DOM path segment: the tag and the classes, falling back to the id, with numbers
    replaced by "#" and a trailing "!" for boilerplate (``furniture``).
    """

    tag: str
    step: str
    article: bool = False
    furniture: bool = False
    # Boilerplate detected only by name, such as "content-sidebar-wrap", may still wrap the article.
    may_wrap: bool = True


@dataclass(eq=False, slots=True)
class Element:
    """An element, with character counts for the text blocks it directly contains."""

    role: ElementRole
    parent: "Element | None" = None
    chars: int = 0
    link_chars: int = 0


class PageLayout:
    """A page's ``elements`` and its non-empty text ``blocks``, both in document order."""

    def __init__(self, html: str):
        self.elements = [Element(ElementRole("body", "body"))]
        self.blocks: list[tuple[Element, str]] = []
        self._open = list(self.elements)
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0
        # Stack depth of an open inline element whose text is suppressed, such as a button.
        self._muted_at: int | None = None

        position = 0
        while markup := _MARKUP.search(html, position):
            self._text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["end"]:
                self._end(tag)
            elif tag in NON_RENDERED_TAGS and not markup["attributes"].endswith("/"):
                position = _END_TAG_PATTERNS[tag].search(html, position).start()
            elif tag and tag not in ("html", "head", "body"):
                self._start(tag, markup["attributes"])
        self._text(html[position:])
        self._flush()

    def _text(self, raw: str) -> None:
        if raw and self._muted_at is None:
            self._pieces.append(_decode_entities(raw))
            if self._in_link:
                self._link_chars += len(self._pieces[-1].strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._text(" ")
        if tag in VOID_TAGS or (
            tag not in BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        role = _infer_role(tag, attributes)
        if tag in BLOCK_TAGS:
            self._end("p")
            self._flush()
            while self._block.role.tag in IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._block.role.tag)
            self.elements.append(element := Element(role, self._block))
        else:
            element = Element(role, self._block)
            self._in_link |= tag == "a" and "href" in attributes.lower()
            if role.furniture and self._muted_at is None:
                self._muted_at = len(self._open)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. Unmatched end tags are ignored."""
        if not self._open_tags[tag]:
            return
        # An inline end tag cannot close a block, as in <b><p></b>, unless it ends suppressed text.
        if (
            tag not in BLOCK_TAGS
            and self._open[-1] is self._block
            and self._muted_at is None
        ):
            self._in_link &= tag != "a"
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open[-1].role.tag
            if closed_tag in BLOCK_TAGS:
                self._flush()
            self._open.pop()
            self._open_tags[closed_tag] -= 1
            self._in_link &= closed_tag != "a"
            if self._muted_at == len(self._open):
                self._muted_at = None

    def _flush(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._block.chars += len(text)
            self._block.link_chars += min(self._link_chars, len(text))
            self.blocks.append((self._block, text))
        self._pieces, self._link_chars = [], 0

    @property
    def _block(self) -> Element:
        """The innermost open block element, which is the parent of any open inline one."""
        innermost = self._open[-1]
        return (
            innermost
            if innermost.role.tag in BLOCK_TAGS
            else innermost.parent or innermost
        )


def _decode_entities(raw: str) -> str:
    if "&" not in raw:
        return raw
    # Python's int() rejects strings with thousands of digits. They are invalid code points anyway.
    return unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", raw))


@lru_cache(maxsize=4096)
def _infer_role(tag: str, attributes: str) -> ElementRole:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = [
        name
        for name in attrs.get("class", "").split()
        if not _INCIDENTAL_CLASS.match(name)
    ]
    names = " ".join(
        [*classes, *(attrs.get(name, "") for name in ("id", "role", "itemprop"))]
    )
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDING_STYLE.search(attrs.get("style", "")))
    )
    has_boilerplate_tag = tag in BOILERPLATE_TAGS - {"form"} or tag in CONTROL_TAGS
    is_definite_boilerplate = (
        is_hidden or has_boilerplate_tag or bool(words & COMMENT_WORDS)
    )
    is_boilerplate = (
        is_definite_boilerplate or tag == "form" or bool(words & BOILERPLATE_WORDS)
    )
    normalized_names = {
        re.sub(r"\d+", "#", name.lower())
        for name in classes or attrs.get("id", "").split()
    }
    return ElementRole(
        tag,
        step=".".join([tag, *sorted(normalized_names)]) + "!" * is_boilerplate,
        article=tag in ("article", "main") or bool(words & ARTICLE_WORDS),
        furniture=is_boilerplate,
        may_wrap=not is_definite_boilerplate,
    )
