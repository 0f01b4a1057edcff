"""Parse a page into lines of text using the standard library's event-based HTML parser.

Source lines are meaningless in minified pages, so a line here is the text between two block boundaries.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("p li dt dd pre blockquote".split())
ARTICLE_TAGS = frozenset(("article", "main"))

_CONTAINER_TAGS = ARTICLE_TAGS | frozenset("div section td center form".split())
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog search".split())
_BLOCK_TAGS = PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
_BLOCK_TAGS |= frozenset(
    "ul ol dl table caption tr th figure figcaption address details summary fieldset hgroup".split()
)

# Elements whose content isn't rendered as page text, and void elements, which have no content.
_IGNORED_TAGS = frozenset(
    "title script style noscript template svg iframe object canvas audio video select textarea button label".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Keywords in a class, id or role that mark a block as boilerplate. Ad keywords also apply to inline elements.
_AD_KEYWORDS = frozenset(
    "ad ads adbox adsbygoogle advert adverts advertisement advertising sponsor sponsored promo".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | frozenset(
    """nav navbar navigation topnav subnav menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar tags
    header masthead banner footer contentinfo copyright sidebar aside complementary related recommended
    cookie cookies consent gdpr notice alert disclaimer popup modal dialog
    newsletter subscribe signup login share sharing social comment comments commentlist reply replies disqus""".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MODIFIER_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:(?:category|tag)-\S*|\S*-(?:enabled|disabled))|\b(?:has|with|no)[-_]\S*|(?:article|entry|post)-header"
)
_HIDDEN_CLASSES = frozenset(("sr-only", "screen-reader-text", "visually-hidden"))
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """A block element spanning lines `first` to `end` (exclusive). `outer` is its enclosing container."""

    tag: str
    classes: str
    is_furniture: bool
    outer: "Element | None"
    first: int
    end: int = 0

    @property
    def container(self) -> "Element":
        return self if self.tag in _CONTAINER_TAGS or self.outer is None else self.outer


@dataclass
class Line:
    """A line of text. `plain_chars` counts non-link characters; `n_tags` counts tags since the previous line."""

    text: str
    plain_chars: int
    n_tags: int
    element: Element


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's lines and block elements in document order. Malformed HTML is parsed on a best-effort basis."""
    parser = _LineParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("body", "", False, None, 0)]
        self._blocks = self.elements[:]
        self._open: list[tuple[str, bool]] = []
        self._depths = Counter()
        self._pieces: list[str] = []
        self._n_unseen = self._n_tags = self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        if tag in _VOID_TAGS:
            self._n_tags += 1
            if tag == "hr" or tag == "br" and self._after_break:
                self._end_line()
            elif tag == "br":
                self.handle_data(" ")
                self._after_break = True
            return
        attributes = {name: value or "" for name, value in attrs}
        is_ignored = (
            tag in _IGNORED_TAGS
            or bool(attributes)
            and tag not in ("html", "body")
            and _is_hidden(attributes)
        )
        if is_block := _is_block(tag):
            self._open_block(tag, attributes)
        elif attributes and tag not in ("html", "body"):
            is_ignored |= not _AD_KEYWORDS.isdisjoint(
                _extract_name_tokens(tag, attributes)
            )
        if tag == "a" and self._open and self._open[-1][0] == "a":
            self.handle_endtag("a")
        self._n_tags += 1
        if (
            is_block
            or is_ignored
            or self._n_unseen
            or tag == "a"
            and self._leads_away(attributes.get("href"))
        ):
            self._open.append((tag, is_ignored))
            self._depths[tag] += 1
            self._n_unseen += is_ignored

    def handle_endtag(self, tag):
        if tag == "p" and not self._depths["p"]:
            self._end_line()
        closed_tag = None
        while self._depths[tag] and closed_tag != tag:
            closed_tag, is_ignored = self._open.pop()
            if _is_block(closed_tag):
                self._end_line()
                self._blocks.pop().end = len(self.lines)
            self._depths[closed_tag] -= 1
            self._n_unseen -= is_ignored

    def handle_data(self, data):
        if not self._n_unseen:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._depths["a"]:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i, report=1):
        """Parse `<![...>` as a comment, as browsers do; some versions of the parser raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        # An unterminated tag or comment consumes the rest of the page, as in a browser. Some versions of
        # the parser would otherwise retry from every subsequent "<", which takes quadratic time.
        if self.rawdata.startswith("<") and len(self.rawdata) > 1:
            self.rawdata = ""
        super().close()
        self._n_unseen = 0
        self._end_line()
        for element in self._blocks:
            element.end = len(self.lines)

    def _open_block(self, tag: str, attributes: dict[str, str]) -> None:
        for implied_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            if (
                self._blocks[-1].tag == implied_tag
                and self._open[-1][0] not in _IGNORED_TAGS
            ):
                self.handle_endtag(implied_tag)
        self._end_line()
        hints = (
            {tag} & _BOILERPLATE_TAGS
            if tag in _BLOCK_TAGS
            else _BOILERPLATE_KEYWORDS.intersection(tag.split("-"))
        )
        if attributes:
            hints |= _BOILERPLATE_KEYWORDS & _extract_name_tokens(tag, attributes)
        if tag in HEADING_TAGS or self._depths["article"] or self._depths["main"]:
            hints -= {"header"}
        role = (
            attributes.get("role")
            if tag in _CONTAINER_TAGS and attributes.get("role") in ARTICLE_TAGS
            else tag
        )
        element = Element(
            role,
            attributes.get("class", ""),
            bool(hints),
            self._blocks[-1].container,
            len(self.lines),
        )
        self.elements.append(element)
        self._blocks.append(element)

    def _leads_away(self, href: str | None) -> bool:
        """Return whether an anchor counts as a link. Fragment links in headings (permalinks) do not."""
        is_permalink = self._blocks[-1].tag in HEADING_TAGS and re.match(
            "#.", href or ""
        )
        return href is not None and not is_permalink

    def _end_line(self) -> None:
        if self._n_unseen or not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(
                    text,
                    max(len(text) - self._link_chars, 0),
                    max(self._n_tags, 1),
                    self._blocks[-1],
                )
            )
            self._n_tags = 0
        self._pieces, self._link_chars = [], 0


def _is_block(tag: str) -> bool:
    """Return whether a tag is a block, including custom elements with boilerplate names such as `cookie-banner`."""
    return (
        tag in _BLOCK_TAGS
        or "-" in tag
        and not _BOILERPLATE_KEYWORDS.isdisjoint(tag.split("-"))
    )


def _extract_name_tokens(tag: str, attributes: dict[str, str]) -> set[str]:
    # Skip the id of headings and inline elements: it is usually generated from their text, not their role.
    attr_names = (
        ("class", "role", "id")
        if tag in _BLOCK_TAGS and tag not in HEADING_TAGS
        else ("class", "role")
    )
    attr_text = _MODIFIER_NAME_PATTERN.sub(
        "", " ".join(attributes.get(name, "") for name in attr_names)
    )
    return set(map(str.lower, _NAME_TOKEN_PATTERN.findall(attr_text)))


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    hidden |= not _HIDDEN_CLASSES.isdisjoint(attributes.get("class", "").split())
    return hidden or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
