"""Classify a page's blocks as article content, using its markup and its host's repeated text.

Blocks from many pages are stored in one table, and each rule is vectorized across those pages.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from leafledger.llm.html_blocks import CLEAR, MENTIONED, NAMED, Block

BLOCK_DTYPE = np.dtype(
    [(name, "<u4") for name in ("slot", "flow", "doubted_by", "n_words")]
    + [("doubt", "u1")]
    + [(name, bool) for name in ("is_links", "is_prose", "is_paragraph", "is_headline")]
    + [
        (name, bool)
        for name in ("is_heading", "in_main", "in_article", "with_headline")
    ]
)

# Candidate article containers in priority order, and the share of the page's text each must exceed.
# An <article> or <main> element that contains the headline qualifies regardless of its share.
_ARTICLE_CONTAINER_WEIGHTS = {"in_article": 0.5, "in_main": 0.2, "with_headline": 0.6}
_MAX_LINK_SHARE = 0.8
# Weight of a repeated word relative to a page-specific word when locating the article body.
_REPEATED_WEIGHT = 1 / 8
# Minimum word count for text to qualify as a body on length alone.
_MIN_BODY_WORDS = 16
# Two boilerplate notices inside a body produce this many transitions. More imply a near-duplicate.
_MAX_BOILERPLATE_TRANSITIONS = 4
# An element named like boilerplate is still the body if it outweighs the rest by this factor.
_OVERRIDE_FACTOR = 4


def build_block_table(blocks: list[Block]) -> np.ndarray:
    rows = [
        (
            *(
                context.slot,
                context.flow,
                context.doubted_by,
                len(words),
                context.doubt,
            ),
            n_linked > _MAX_LINK_SHARE * len(words) and not context.is_prose,
            *(
                context.is_prose,
                context.is_paragraph,
                context.tag == "h1",
                context.is_heading,
            ),
            *(context.in_main, context.in_article, with_headline),
        )
        for words, n_linked, context, with_headline in blocks
    ]
    return np.array(rows, BLOCK_DTYPE)


class ArticleClassifier:
    """Classifies ``blocks``, given each block's page index and boilerplate word count.

    ``n_transitions`` counts each block's transitions between boilerplate and page-specific words.

    Attributes:
        spared: Mask of blocks that keep their repeated words, as their page is a near-duplicate.
        kept: Mask of blocks that belong to their page's article.
    """

    def __init__(
        self,
        blocks: np.ndarray,
        page_indices: np.ndarray,
        n_repeated: np.ndarray,
        n_transitions: np.ndarray,
    ):
        self._blocks = blocks
        self._page = page_indices
        self._n_repeated = n_repeated
        self._n_words = blocks["n_words"].astype(np.int64)
        self._weights = self._n_words - (1 - _REPEATED_WEIGHT) * n_repeated
        allowed = self._allowed()
        self.spared = self._copied_bodies(allowed, n_transitions)
        n_remaining = allowed * np.where(
            self.spared, self._n_words, self._n_words - n_repeated
        )
        self.kept = (n_remaining > 0) & self._in_holder(n_remaining)

    def _allowed(self) -> np.ndarray:
        """Exclude blocks whose markup suggests boilerplate, unless the page has no other body."""
        blocks = self._blocks
        is_text = ~self._blocks["is_links"]
        unflagged = is_text & (blocks["doubt"] == CLEAR)
        candidate = self._heaviest(
            "doubted_by", is_text & ~unflagged & (blocks["doubt"] <= NAMED)
        )
        candidate_weight = self._total(self._weights * candidate)
        unflagged_weight = self._total(
            self._weights * (unflagged & ~blocks["is_heading"])
        )

        def only_candidate_has(field: str) -> np.ndarray:
            return self._any(candidate & blocks[field]) & ~self._any(
                unflagged & blocks[field]
            )

        is_long = candidate_weight >= _MIN_BODY_WORDS
        has_title = only_candidate_has("is_headline") | only_candidate_has("is_heading")
        is_likely_body = has_title | self._any(
            candidate & (blocks["doubt"] == MENTIONED)
        )
        is_likely_body &= is_long | ~self._mostly_repeats(candidate)
        is_body = (
            (is_likely_body | only_candidate_has("in_article"))
            & (candidate_weight > unflagged_weight)
        ) | (is_long & (candidate_weight > _OVERRIDE_FACTOR * unflagged_weight))
        fallback_headline = blocks["is_headline"] & (blocks["doubt"] <= NAMED)
        fallback_headline &= ~self._any((unflagged | candidate) & blocks["is_headline"])
        return unflagged | (is_body & (candidate | fallback_headline))

    def _copied_bodies(
        self, allowed: np.ndarray, n_transitions: np.ndarray
    ) -> np.ndarray:
        """Mark the article blocks of near-duplicate pages.

        A page's highest-weight text flow is never boilerplate, no matter how many pages share it.
        """
        in_main = self._blocks["in_main"]
        body = self._heaviest(
            "flow", allowed & (in_main | ~self._any(allowed & in_main))
        )
        is_duplicate = self._mostly_repeats(body) | (
            self._total(n_transitions * body) > _MAX_BOILERPLATE_TRANSITIONS
        )
        is_duplicate &= self._total(self._n_words * body) >= _MIN_BODY_WORDS
        related_blocks = (in_main & self._blocks["is_paragraph"]) | self._blocks[
            "is_headline"
        ]
        return is_duplicate & (body | related_blocks)

    def _in_holder(self, n_remaining: np.ndarray) -> np.ndarray:
        """Mark each page's headline and article container, or all its blocks if none qualifies."""
        is_headline = self._blocks["is_headline"] & (n_remaining > 0)
        n_total = self._total(n_remaining)
        conditions = []
        choices = []
        for field, min_share in _ARTICLE_CONTAINER_WEIGHTS.items():
            in_container = self._blocks[field]
            has_headline = self._any(in_container & is_headline)
            has_enough_text = (
                self._total(n_remaining * (in_container & ~is_headline))
                > min_share * n_total
            )
            conditions.append(
                has_enough_text | (has_headline & (field != "with_headline"))
            )
            choices.append(in_container | (is_headline & ~has_headline))
        return np.select(conditions, choices, default=True)

    def _heaviest(self, group_field: str, mask: np.ndarray) -> np.ndarray:
        """Group the masked blocks by ``group_field`` and mark each page's highest-weight groups."""
        group_ids = pd.factorize(self._page << 32 | self._blocks[group_field])[0]
        group_weights = np.bincount(group_ids, self._weights * mask)[group_ids]
        max_weights = np.zeros(self._page[-1] + 1)
        np.maximum.at(max_weights, self._page, group_weights)
        return mask & (group_weights == max_weights[self._page])

    def _mostly_repeats(self, mask: np.ndarray) -> np.ndarray:
        return self._total((2 * self._n_repeated - self._n_words) * mask) > 0

    def _total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per page and broadcast each sum back to that page's blocks."""
        return np.bincount(self._page, values)[self._page]

    def _any(self, mask: np.ndarray) -> np.ndarray:
        return self._total(mask) > 0
