"""Locate the article in a single web page, optionally using the consensus of other pages on its host."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from typing import NamedTuple

import xxhash

from threadlens.llm.html_blocks import NO_HEADING, Block, Container, Page
from threadlens.llm.html_tags import LANDMARKS, BoilerplateLikelihood

# A container inherits this fraction of its children's weight, so a wrapper wins only if it adds substantial text.
_INHERITED_SCORE_WEIGHT = 0.75
_HINT_BONUS = 1.5
_TITLE_BONUS = 2.0
_AMBIGUITY_PENALTY = 0.5


class PageVote(NamedTuple):
    """A page's vote: hashes of its best `path`, and of its article's first block (`opening`) and fragments (`boxes`)."""

    path: int | None
    opening: int | None
    boxes: list[int]


class ScoredPage:
    """A page whose containers are scored by how much text they hold outside links and boilerplate."""

    def __init__(self, html: str):
        self._page = page = Page(html)
        self._furniture = _furniture(page)
        weights: dict[Container, float] = defaultdict(float)
        with_title = {block.container for block in page.blocks if block.rank == 1}
        for block in page.blocks:
            weights[block.container] += len(block.text) - 2 * block.link_chars
        for container in reversed(page.containers[1:]):
            weights[container] *= (
                _AMBIGUITY_PENALTY
                if container.suspicion and not container.tag.hinted
                else 1
            )
            if container not in self._furniture:
                weights[container.parent] += _INHERITED_SCORE_WEIGHT * max(
                    weights[container], 0
                )
                if container in with_title:
                    with_title.add(container.parent)

        scores: dict[Container, float] = {}
        for container in page.containers:
            if container not in self._furniture and (
                container.parent is None or container.parent in scores
            ):
                bonus = (_HINT_BONUS if container.tag.hinted else 1) * (
                    _TITLE_BONUS if container in with_title else 1
                )
                scores[container] = weights[container] * bonus
        self._candidates = scores.keys()
        top_candidate = max(scores, key=scores.__getitem__)
        self.best = self._widened(top_candidate) if scores[top_candidate] > 0 else None

    def ballot(self) -> PageVote:
        blocks, fragments = self._article(self.best.path_key) if self.best else ([], {})
        if not blocks:
            return PageVote(None, None, [])
        return PageVote(
            self.best.path_key, _key(blocks[0].text), list(fragments.values())
        )

    def extract(
        self, winners: Sequence[int] = (), repeated: Collection[int] = ()
    ) -> tuple[str, str | None, bool]:
        """Return the article text, its path, and whether that path is one of `winners`.

        Fragments in `repeated` are removed unless they make up most of the article, which indicates duplicate pages.
        """
        for path_key in [*winners, *([self.best.path_key] if self.best else [])]:
            blocks, fragments = self._article(path_key)
            if blocks:
                text = "\n".join(block.text for block in blocks)
                filtered = "\n".join(
                    block.text
                    for block in blocks
                    if fragments.get(block.container.path_key) not in repeated
                )
                path = next(
                    container.path
                    for container in self._page.containers
                    if container.path_key == path_key
                )
                return (
                    filtered if 2 * len(filtered) >= len(text) else text,
                    path,
                    path_key in winners,
                )
        return "", None, False

    def _article(self, path_key: int) -> tuple[list[Block], dict[int, int]]:
        """Return the blocks in all containers on a path, and a fragment hash (path and text) per descendant path."""
        included = set()
        for container in self._page.containers:
            is_selected = container.path_key == path_key and not container.is_ruled_out
            if (
                is_selected
                or container.parent in included
                and container not in self._furniture
            ):
                included.add(container)
        blocks = [block for block in self._page.blocks if block.container in included]
        texts = defaultdict(list)
        for block in blocks:
            texts[block.container.path_key].append(block.text)
        return blocks, {
            path: _key("\n".join(lines), path)
            for path, lines in texts.items()
            if path != path_key
        }

    def _widened(self, top_candidate: Container) -> Container:
        """Expand the top candidate, often just the article body, to include its title, lead and other sections."""
        first_blocks: dict[Container, Block] = {}
        for block in self._page.blocks:
            node = block.container if block.container in self._candidates else None
            while node and node not in first_blocks:
                first_blocks[node], node = block, node.parent
        with_prose = {
            block.container for block in self._page.blocks if block.rank == NO_HEADING
        }

        selected = top_candidate
        ancestor = top_candidate.parent
        while ancestor and selected.tag.name != "article":
            first_block = first_blocks[selected]
            title = first_blocks[ancestor]
            has_title = first_block.rank != NO_HEADING
            node = title.container
            is_ancestor_title = (
                node is ancestor
                or node.tag.is_header
                or node.parent is ancestor
                and node not in with_prose
            )
            is_complete = (
                has_title
                and (selected.tag.hinted or not ancestor.parent)
                and not ancestor.tag.hinted
            )
            adds_title = (
                title.rank < first_block.rank and is_ancestor_title and not is_complete
            )
            adds_sections = (
                ancestor.tag.hinted
                and ancestor is selected.parent
                and (not has_title or selected.tag.name == "section")
            )
            if ancestor.tag.name == "article" or adds_title or adds_sections:
                selected = ancestor
            ancestor = ancestor.parent
        return selected


def _furniture(page: Page) -> set[Container]:
    """Return the containers that are clearly boilerplate: link lists, and those flagged by tag or name.

    A name-based match is ignored if the container holds most of the page's prose, appears to wrap or contain an
    article, and the text of the page's `article` elements is not mostly outside it.
    """
    prose_chars = Counter()
    article_chars = Counter()
    link_counts = Counter()
    with_content = set()
    with_landmark = {block.container for block in page.blocks if block.rank == 1}
    for block in page.blocks:
        num_chars = (
            len(block.text) - block.link_chars if block.rank == NO_HEADING else 0
        )
        prose_chars[block.container] += num_chars
        article_chars[block.container] += num_chars * block.container.in_article_element
        link_counts[block.container] += block.links
        if block.has_own_words or block.container.tag.name in ("table", "td"):
            with_content.add(block.container)
    for container in reversed(page.containers[1:]):
        if container.tag.name in LANDMARKS:
            with_landmark.add(container)
        if container.suspicion < BoilerplateLikelihood.CERTAIN:
            for totals in (prose_chars, article_chars, link_counts):
                totals[container.parent] += totals[container]
            for flagged in (with_landmark, with_content):
                if container in flagged:
                    flagged.add(container.parent)

    def is_boilerplate(container: Container) -> bool:
        if container.suspicion < BoilerplateLikelihood.NAMED:
            return link_counts[container] > 1 and container not in with_content
        body = page.containers[0]
        has_most_prose = (
            2 * prose_chars[container] > prose_chars[body]
            and 2 * article_chars[container] >= article_chars[body]
        )
        wraps_article = has_most_prose and (
            container.tag.may_wrap or container in with_landmark
        )
        return container.suspicion == BoilerplateLikelihood.CERTAIN or not wraps_article

    return set(filter(is_boilerplate, page.containers[1:]))


def _key(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1
