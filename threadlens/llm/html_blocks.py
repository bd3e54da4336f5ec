"""Lenient HTML parser that extracts a page's text blocks and their enclosing containers."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

import xxhash

from threadlens.llm.html_tags import (
    BOILERPLATE_TAGS,
    HEADINGS,
    BoilerplateLikelihood,
    Tag,
)

NO_HEADING = 7

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_WORD_CHARACTER = re.compile(r"\w")
_OVERLONG_NUMBER = re.compile(r"&#\d{100,};?")

# HTML elements grouped by structural role.
_CONTAINER_TAGS = frozenset(
    "article aside center dialog div figure footer form header main menu nav section table td".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote br caption dd details dl dt fieldset figcaption hr legend li ol p pre summary th tr ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | HEADINGS | _TEXT_BLOCK_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("body head html".split())

# Maps elements with optional end tags to the open elements that their start tag implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("tr",),
}
_LIST_SCOPES = frozenset("dl menu ol table ul".split())


@dataclass(eq=False, slots=True)
class Container:
    """An element that may contain all or part of the article.

    `in_article` is set if it or an ancestor has an article hint, and `is_ruled_out` if any is definite boilerplate.
    """

    tag: Tag
    parent: Container | None = field(repr=False)
    path_key: int = 0
    suspicion: BoilerplateLikelihood = BoilerplateLikelihood.NONE
    in_article: bool = False
    in_article_element: bool = False
    is_ruled_out: bool = False

    def child(self, tag: Tag, likelihood: BoilerplateLikelihood) -> Container:
        path_key = xxhash.xxh3_64_intdigest(tag.step.encode(), self.path_key) >> 1
        article_flags = (
            self.in_article or tag.hinted,
            self.in_article_element or tag.name == "article",
        )
        return Container(
            tag,
            self,
            path_key,
            likelihood,
            *article_flags,
            self.is_ruled_out or likelihood == BoilerplateLikelihood.CERTAIN,
        )

    @property
    def path(self) -> str:
        """The normalised DOM path: tags and sorted classes from the body down, without ids, numbers or positions."""
        segments, container = [], self
        while container:
            segments.append(container.tag.step)
            container = container.parent
        return ">".join(reversed(segments))


@dataclass(slots=True)
class Block:
    """A text block. `rank` is its heading level, and `has_own_words` is set if it has words outside of links."""

    text: str
    link_chars: int
    links: int
    has_own_words: bool
    rank: int
    container: Container


class Page:
    """A parsed page with its `blocks` and `containers` in document order. The first container is the body."""

    def __init__(self, html: str):
        self.containers = [Container(Tag("body", ""), None)]
        self.blocks: list[Block] = []
        # Stack of open elements as (tag name, container, heading level). Inline boilerplate has no container.
        self._open: list[tuple[str, Container | None, int]] = [
            ("", self.containers[0], NO_HEADING)
        ]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._tags: dict[tuple[str, str], Tag] = {}
        self._pieces: list[str] = []
        self._holder = self._open[0]
        self._link_chars = 0
        self._links = 0
        self._has_own_words = False
        position = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            _, closing, name, attributes = markup.groups()
            if name and closing:
                self._end(name.lower())
            elif name:
                self._start(name.lower(), attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if self._open[-1][1]:
            if "&" in text:
                text = unescape(_OVERLONG_NUMBER.sub("\ufffd", text))
            self._pieces.append(text)
            self._holder = self._open[-1]
            if self._depths["a"]:
                self._link_chars += len(text.strip())
            elif _WORD_CHARACTER.search(text):
                self._has_own_words = True

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                (_, container, level), link_chars = self._holder, min(
                    self._link_chars, len(text)
                )
                self.blocks.append(
                    Block(
                        text,
                        link_chars,
                        self._links,
                        self._has_own_words,
                        level,
                        container,
                    )
                )
            self._pieces, self._link_chars, self._has_own_words = [], 0, False
        self._links = 0

    def _start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block()
            if self._depths["p"] and name != "br":
                self._end_unclosed(("p",), _CONTAINER_TAGS)
            if name in _IMPLICITLY_CLOSED_TAGS:
                self._end_unclosed(_IMPLICITLY_CLOSED_TAGS[name], _LIST_SCOPES)
        if (
            name in _VOID_TAGS
            or name in _IMPLIED_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        ):
            return
        tag = self._tags.get((name, attributes)) or self._tags.setdefault(
            (name, attributes), Tag(name, attributes)
        )
        _, container, level = self._open[-1]
        container = container and self._container_for(tag, container)
        self._depths[name].append(len(self._open))
        self._open.append(
            (name, container, int(name[1]) if name in HEADINGS else level)
        )
        self._links += name == "a"

    def _container_for(self, tag: Tag, parent: Container) -> Container | None:
        likelihood = tag.suspicion_within(parent.in_article)
        # Inside code blocks, classes such as "comment" indicate syntax highlighting rather than boilerplate.
        if (
            likelihood
            and tag.name not in BOILERPLATE_TAGS
            and (self._depths["pre"] or self._depths["code"])
        ):
            likelihood = BoilerplateLikelihood.NONE
        if tag.name not in _BLOCK_TAGS:
            # Drop inline boilerplate, such as a button, without splitting its paragraph.
            return (
                None
                if likelihood >= BoilerplateLikelihood.NAMED
                or tag.name == "label"
                and self._depths["form"]
                else parent
            )
        if not likelihood and tag.name not in _CONTAINER_TAGS:
            return parent
        self.containers.append(parent.child(tag, likelihood))
        return self.containers[-1]

    def _end(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block()
        while self._depths[name]:
            innermost = self._open[-1][0]
            if innermost in _BLOCK_TAGS:
                if (
                    name not in _BLOCK_TAGS
                    and name not in BOILERPLATE_TAGS
                    and name != "a"
                ):
                    return
                self._end_block()
            self._open.pop()
            self._depths[innermost].pop()
            if innermost == name:
                return

    def _end_unclosed(self, names: tuple[str, ...], scopes: frozenset[str]) -> None:
        """Close the innermost open element in `names`, unless an element in `scopes` is open inside it."""
        depth = max(
            (
                self._depths[name][-1]
                for name in (*names, *scopes)
                if self._depths[name]
            ),
            default=0,
        )
        if self._open[depth][0] in names:
            self._end(self._open[depth][0])
