"""Extract main text as the maximum-scoring subsequence of a page (Pasternack and Roth 2009).

Words score positive and tags negative, and one linear scan finds the contiguous region with the
highest sum. The weights are learned from labelled pages. If ``p`` is the fraction of a feature's
tokens inside the labelled region, a word scores ``p`` and a tag ``log p``. A tag that is common
within articles therefore has almost no penalty, while one that only delimits them outweighs many
words.

A word is down-weighted for each enclosing element that ``evidence`` marks as likely boilerplate.
Such an element inside the region, for example an ad between two paragraphs, is dropped from the
text unless it contributes most of the region's score.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from geopanel.llm.batches import as_objects, map_texts
from geopanel.llm.html.evidence import BESIDE_FEATURES, extract_element_features, prior
from geopanel.llm.html.tokens import (
    LINK_WORD,
    PROSE_TAGS,
    WORD,
    Page,
    tokens_to_text,
    is_tag,
)

# Placeholder for the outer tags of any likely boilerplate element (one with negative log odds).
DOUBTED_TAG = "<doubted>"

# Prior probability that each feature occurs inside the main text, and the strength of that prior
# as a token pseudocount.
_WORD_PRIORS = {WORD: 0.9, LINK_WORD: 0.15}
_PRIOR_OF_PROSE_TAGS = 0.9
_PRIOR_OF_OTHER_TAGS = 0.1
_PRIOR_TOKENS = 20
# Tag penalty multipliers. In explicitly marked content, a tag is weaker evidence of a boundary.
_TAG_COSTS = {
    "holds article": 0.02,
    "inside article": 0.02,
    "inside headline": 0.1,
    "inside main": 0.2,
}
# Elements below these log odds are always dropped, even if the page has no other content.
_LOG_ODDS_CUTOFF = -2.0


class ScoredPage(NamedTuple):
    """A page with each element's features, own ``log_odds`` and word weight (``worth``)."""

    page: Page
    features: list[set[str]]
    log_odds: list[float]
    worth: list[float]

    def token_features(self) -> Iterator[str | None]:
        """Yield the feature used to score each token, or None for tags nested in boilerplate.

        This gives a large ad the same penalty as a small one.
        """
        is_content = self.page.inherited([odds >= 0 for odds in self.log_odds])
        for feature, _, _, element in self.page.tokens:
            if is_content[element] or not is_tag(feature):
                yield feature
            else:
                yield (
                    DOUBTED_TAG
                    if is_content[self.page.elements[element].parent]
                    else None
                )


@dataclass(frozen=True)
class TokenWeights:
    """Weights for tokens (``learned``) and element features (``evidence``); defaults to priors."""

    learned: Mapping[str, float] = field(default_factory=dict)
    evidence: Mapping[str, float] = field(default_factory=dict)

    def of(self, feature: str) -> float:
        """Return the score of a single word or tag."""
        return self.learned.get(feature) or token_weight(feature, 0, 0)

    def read(self, html: str) -> ScoredPage:
        """Parse and score a page. ``BESIDE_FEATURES`` lower ``worth`` but not ``log_odds``."""
        page = Page(html)
        features = extract_element_features(page)
        log_odds = [self._log_odds(feats - BESIDE_FEATURES) for feats in features]
        adjusted = (
            odds + self._log_odds(feats & BESIDE_FEATURES)
            for odds, feats in zip(log_odds, features)
        )
        # Twice the probability, capped at 1, so elements with probability >= 0.5 have no penalty.
        factors = [1 + math.tanh(min(0, odds) / 2) for odds in adjusted]
        return ScoredPage(page, features, log_odds, page.inherited(factors))

    def extract(self, html: str) -> str:
        """Return the text of the page's highest-scoring region."""
        page, _, log_odds, _ = scored_page = self.read(html)
        scores = list(self._scores(scored_page))
        region = best_region(scores)
        element_scores = page.totals(
            zip(page.tokens[region], (max(0, s) for s in scores[region]))
        )
        thresholds = (
            _LOG_ODDS_CUTOFF if 2 * score > element_scores[0] else 0
            for score in element_scores
        )
        is_kept = page.inherited(
            [odds >= threshold for odds, threshold in zip(log_odds, thresholds)]
        )
        return tokens_to_text(
            t for t in page.tokens[region] if is_kept[t.element] or t.text is None
        )

    def _log_odds(self, features: Iterable[str]) -> float:
        return math.fsum(
            self.evidence.get(feature) or prior(feature) for feature in features
        )

    def _scores(self, scored_page: ScoredPage) -> Iterator[float]:
        for token, feature in zip(
            scored_page.page.tokens, scored_page.token_features()
        ):
            word_weight = scored_page.worth[token.element]
            if feature is None:
                yield 0.0
            elif is_tag(feature):
                parent = scored_page.page.elements[token.element].parent
                in_content = word_weight == 1 or (
                    feature == DOUBTED_TAG and scored_page.worth[parent] == 1
                )
                position_features = (
                    _TAG_COSTS.keys() & scored_page.features[token.element]
                    if in_content
                    else ()
                )
                yield min(
                    map(_TAG_COSTS.get, position_features), default=1.0
                ) * self.of(feature)
            else:
                yield token.count * word_weight * self.of(feature)


def best_region(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), empty if no sum is positive."""
    best = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best, best_sum = slice(start, end), running_sum
    return best


def token_weight(feature: str, n_inside: int, n_seen: int) -> float:
    """Return the smoothed score of a token found in main text ``n_inside`` of ``n_seen`` times."""
    is_prose = feature.strip("</>") in PROSE_TAGS
    prior_share = _WORD_PRIORS.get(
        feature, _PRIOR_OF_PROSE_TAGS if is_prose else _PRIOR_OF_OTHER_TAGS
    )
    share = (n_inside + prior_share * _PRIOR_TOKENS) / (n_seen + _PRIOR_TOKENS)
    return math.log(share) if is_tag(feature) else share


def with_main_text(
    pages: DataFrame, weights: TokenWeights, name: str = "text"
) -> DataFrame:
    """Add or replace column ``name`` with the main text extracted from each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null, empty or content-free HTML produces an empty string. Ties between regions
    go to the first. All rows and other columns are preserved.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [weights.extract(html) for html in as_objects(htmls)], pa.string()
        )

    return pages.withColumn(name, map_texts("html", extract, "string"))
