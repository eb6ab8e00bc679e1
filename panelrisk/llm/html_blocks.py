"""Parse possibly malformed HTML into a tree of containers and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by their role in text extraction.
_VOID_TAGS = _words(
    "area base br col embed hr img input link meta param source track wbr"
)
_INLINE_TAGS = _words(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr"
)
_IGNORED_TAGS = _words(
    "audio button canvas iframe noscript object script select style svg template textarea title video"
)
_BOILERPLATE_TAGS = _words("aside dialog footer form header menu nav")
_CONTAINER_TAGS = _words("article body center div form main section td")
# Maps elements with an optional end tag to the start tags that implicitly close them.
_IMPLIED_END_TAGS = {"li": {"li"}, "dt": {"dd", "dt"}, "dd": {"dd", "dt"}, "tr": {"tr"}}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Keywords in a class, id or role that indicate boilerplate or article content.
_BOILERPLATE_KEYWORDS = _words(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header masthead menu "
    "menubar modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply search "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
)
_ARTICLE_KEYWORDS = _words("article content entry main post story")
# Classes such as "has-sidebar" or "tag-cookies" describe an element's context or topic, not the element itself.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMBER = re.compile(r"\d+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TRUNCATED_MARKUP = re.compile(r"<[A-Za-z/!?]")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``prose`` and ``linked`` count the non-link and link characters in its direct text nodes."""

    tag: str
    parent: Element | None
    step: str
    is_furniture: bool = False
    is_unread: bool = False
    is_article: bool = False
    prose: int = 0
    linked: int = 0
    content: list[str | Element] = field(default_factory=list)

    @property
    def is_container(self) -> bool:
        return self.tag in _CONTAINER_TAGS

    def text(self) -> str:
        """Return the visible non-boilerplate text, with blocks joined by a space and whitespace collapsed."""
        parts, stack = [], self.content[::-1]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
                continue
            separator = (
                "" if node.tag in _INLINE_TAGS or node.tag in _IGNORED_TAGS else " "
            )
            parts.append(separator)
            if not (node.is_furniture or node.is_unread):
                stack += [separator, *reversed(node.content)]
        return " ".join("".join(parts).split())


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> Element:
    element = Element(
        tag,
        parent,
        tag,
        tag in _BOILERPLATE_TAGS,
        tag in _IGNORED_TAGS,
        tag in ("article", "main"),
    )
    if not attributes.keys() <= {"href"}:
        classes = _MODIFIER_CLASS.sub("", attributes.get("class") or "")
        names = " ".join(
            [
                classes,
                *(attributes.get(name) or "" for name in ("id", "role", "itemprop")),
            ]
        )
        # Heading and paragraph ids are anchors generated from their text, so they do not indicate a role.
        words = {
            part.lower()
            for part in _NAME_PART.findall(
                classes if tag[0] in "hp" and len(tag) < 3 else names
            )
        }
        # Strip digits from class names: they identify a page or position, which the DOM path should not depend on.
        element.step = ".".join(
            [
                tag,
                *sorted(
                    set(_NUMBER.sub("", classes or attributes.get("id") or "").split())
                ),
            ]
        )
        if tag not in ("h1", "main") and parent.tag not in ("code", "pre"):
            element.is_furniture |= bool(words & _BOILERPLATE_KEYWORDS)
        element.is_article |= bool(words & _ARTICLE_KEYWORDS)
        element.is_unread |= "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
    return element


class _ElementParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body", None, "body")]
        self._open = self.elements[:]
        self._open_tags = Counter()

    def _close(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self._open[-1].content.append(" ")
            return
        if tag == "a":
            self.handle_endtag("a")
        elif tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS:
            if (
                self._open_tags["p"]
                and not self._open[-1].is_unread
                or self._open[-1].tag == "p"
            ):
                self.handle_endtag("p")
            while tag in _IMPLIED_END_TAGS.get(self._open[-1].tag, ()):
                self._close()
        element = _build_element(tag, dict(attrs), self._open[-1])
        self._open[-1].content.append(element)
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag == "p":
            self._open[-1].content.append(" ")

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        element.content.append(data)
        if self._open_tags["a"]:
            element.linked += len(data.strip())
        else:
            element.prose += len(data.strip())

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![`` sections as browsers do; the base class raises on unknown section types."""
        return self.parse_bogus_comment(start)


def parse_elements(html: str) -> list[Element]:
    """Return elements in document order, body first. Unclosed ones end with their parent; a truncated tag is dropped."""
    parser = _ElementParser()
    parser.feed(html)
    if not _TRUNCATED_MARKUP.match(parser.rawdata):
        parser.close()
    return parser.elements
