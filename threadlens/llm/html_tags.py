"""Heuristics for classifying HTML elements as content or boilerplate by tag name and attributes."""

from __future__ import annotations

import re
from enum import IntEnum
from functools import cached_property

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DIGITS = re.compile(r"\d+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LANDMARKS = frozenset("article main".split())

# Elements and ARIA roles that are never part of an article.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alertdialog banner complementary contentinfo dialog menu navigation search".split()
)

# Elements whose class or id describes their topic or styling, and so does not indicate boilerplate.
_ALWAYS_TEXT_TAGS = HEADINGS | frozenset("code main pre th thead tr".split())

# Class and id keywords by category: article content, user comments, other boilerplate, and ambiguous words that
# can indicate either boilerplate ("related-posts") or just a topic ("related-work").
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_COMMENT_WORDS = frozenset("comment commentlist comments disqus replies".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs footer masthead nav navbar newsletter
    pager pagination popup promo sidebar signup sponsored subscribe""".split()
)
_AMBIGUOUS_WORDS = _COMMENT_WORDS | frozenset(
    """advertising alert banner consent cookie cookies dialog header menu modal navigation notice recommended related
    search share sharing social sponsor toolbar""".split()
)

# Keywords that describe a position or component type rather than a topic. The first set marks page-level wrappers.
_WRAPPER_WORDS = frozenset("content layout page wrap wrapper".split())
_LAYOUT_WORDS = _WRAPPER_WORDS | frozenset(
    """area articles author bar block body bottom box button buttons container count form global icons inline inner
    item items left link links list message meta outer panel posts primary reader right secondary section site slot
    stories text thread title tools top unit user widget""".split()
)
_KNOWN_WORDS = _CONTENT_WORDS | _AMBIGUOUS_WORDS | _LAYOUT_WORDS

# A class with one of these prefixes describes a state or topic, as in "has-sidebar" or "tag-social".
_QUALIFIERS = frozenset("category has is no tag with without".split())


class BoilerplateLikelihood(IntEnum):
    """How likely an element is to be boilerplate rather than article content."""

    NONE = 0
    DOUBTFUL = 1
    NAMED = 2
    CERTAIN = 3


class Tag:
    """A parsed start tag.

    `hinted` means its name or attributes suggest an article. `may_wrap` means it could enclose one despite its name.
    """

    def __init__(self, name: str, attributes: str):
        self.name = name
        matches = _ATTRIBUTE.findall(attributes)
        self._values = attrs = {
            key.lower(): double or single or unquoted
            for key, double, single, unquoted in matches
        }
        names = " ".join(
            attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
        ).split()
        tokens = (
            [part.lower() for part in _NAME_PART.findall(label)] for label in names
        )
        word_sets = [
            set(words) for words in tokens if words and words[0] not in _QUALIFIERS
        ]
        flagged = [
            words
            for words in word_sets
            if _classify_boilerplate(words) and name not in _ALWAYS_TEXT_TAGS
        ]
        has_article_hint = any(
            words & _CONTENT_WORDS for words in word_sets if words not in flagged
        )

        self.hinted = name in LANDMARKS or has_article_hint
        self.is_header = name == "header" or any("header" in words for words in flagged)
        self.may_wrap = name == "form" or any(
            words & _WRAPPER_WORDS for words in word_sets
        )
        self.suspicion = max(
            map(_classify_boilerplate, flagged), default=BoilerplateLikelihood.NONE
        )
        is_hidden = (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _INVISIBLE.search(attrs.get("style", ""))
        )
        if (
            is_hidden
            or name in BOILERPLATE_TAGS
            or attrs.get("role") in _BOILERPLATE_ROLES
        ):
            self.suspicion = BoilerplateLikelihood.CERTAIN
        elif name in ("form", "header"):
            self.suspicion = max(self.suspicion, BoilerplateLikelihood.NAMED)
        self._heads_article = any(
            words & _CONTENT_WORDS - {"main"} for words in word_sets
        )

    def suspicion_within(self, in_article: bool) -> BoilerplateLikelihood:
        """Return the boilerplate likelihood in context. Article headers count as content, unlike site headers."""
        is_article_header = self.is_header and (in_article or self._heads_article)
        return (
            BoilerplateLikelihood.NONE
            if is_article_header and self.suspicion < BoilerplateLikelihood.CERTAIN
            else self.suspicion
        )

    @cached_property
    def step(self) -> str:
        return ".".join(
            [
                self.name,
                *sorted(
                    set(_DIGITS.sub("", self._values.get("class", "").lower()).split())
                ),
            ]
        )


def _classify_boilerplate(words: set[str]) -> BoilerplateLikelihood:
    if words & _AMBIGUOUS_WORDS and words <= _KNOWN_WORDS:
        return (
            BoilerplateLikelihood.CERTAIN
            if words & _COMMENT_WORDS
            else BoilerplateLikelihood.NAMED
        )
    if words & _BOILERPLATE_WORDS:
        return BoilerplateLikelihood.NAMED
    return (
        BoilerplateLikelihood.DOUBTFUL
        if words & _AMBIGUOUS_WORDS
        else BoilerplateLikelihood.NONE
    )
