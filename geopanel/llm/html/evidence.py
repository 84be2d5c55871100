"""Features that predict whether an element contains main text, given that its parent does.

Features cover an element's tag, the words in its class, id and role, its content and its position.
Their weights sum to log odds, so no single name is decisive: a wrapper named ``sidebar-wrap``
counts as content if it contains the article, as does a section named ``market-share`` if it
contains paragraphs.
"""

import math
import re

from geopanel.llm.html.threads import find_thread_posts
from geopanel.llm.html.tokens import LINK_WORD, PROSE_TAGS, WORD, Element, Page

# Features of elements that branch off the path from the root to the article, main or headline.
BESIDE_FEATURES = frozenset(("beside article", "beside main", "beside headline"))

# Prior weights, used before any training on labelled pages: for tags, for words in names,
# and for an element's content and position.
_TAGS_BY_WEIGHT = {
    8: "article h1 h2 h3 h4 h5 h6 main",
    5: "section",
    -4: "form header",
    -8: "aside audio button canvas dialog footer iframe label menu nav noscript object select svg "
    "template video",
}
_DEFAULT_TAG_WEIGHT = 4
_NAMES_BY_WEIGHT = {
    2: "article content entry post story",
    -5: "alert banner notice promo related share social",
    -7: "dialog header masthead menu modal navigation pagination popup sidebar widget",
    -10: "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer nav navbar newsletter replies reply "
    "sponsor sponsored subscribe",
}
# Extra penalty when a name starts with a negatively weighted word.
_FIRST_WORD_WEIGHT = -2
_PRIORS = {
    **{
        f"tag {tag}": weight
        for weight, tags in _TAGS_BY_WEIGHT.items()
        for tag in tags.split()
    },
    **{
        f"name {w}": weight
        for weight, words in _NAMES_BY_WEIGHT.items()
        for w in words.split()
    },
    "hidden": -14,
    "data ad": -8,
    "header of content": 4,
    "has heading": 1,
    "has paragraphs": 1.5,
    "list of links": -6,
    "mostly nested articles": -12,
    "mostly posts": -14,
    "side column": -8,
    "most of the prose": 3,
    "holds article": 14,
    "holds main": 14,
    "holds headline": 8,
    "beside article": -14,
    "beside main": -14,
    "beside headline": -9,
}
# Match compound names that start with a long known word, such as "commentlist".
_LONG_NAMES = re.findall("[a-z]{6,}", " ".join(_NAMES_BY_WEIGHT.values()))
_COMPOUND = re.compile(f"^({'|'.join(_LONG_NAMES)})[a-z]{{4,}}")
_HEADER_FEATURES = frozenset(("tag header", "name header", "first header"))
_CONTENT_NAMES = frozenset(f"name {word}" for word in _NAMES_BY_WEIGHT[2].split())
_CHILD_TAG_FEATURES = {
    "p": "has paragraphs",
    **{f"h{n}": "has heading" for n in range(1, 7)},
}
# Minimum share of the prose that distinguishes an article from a teaser: without a headline, and
# with a headline but inside likely boilerplate.
_MARKED_SHARE, _HEADLINED_SHARE = 1 / 3, 0.03
# A headline's section is its smallest enclosing element with more than this share.
_SECTION_SHARE = 1 / 4
# Lower bound on an element's word weight in those shares, however negative its names are.
_MIN_WORD_WEIGHT = 0.05
_MIN_LIST_LINKS = 3


def prior(feature: str) -> float:
    """Return the prior weight, used for a feature not seen in any labelled page."""
    if feature in _PRIORS:
        return _PRIORS[feature]
    kind, _, word = feature.partition(" ")
    if kind not in ("name", "first"):
        return _DEFAULT_TAG_WEIGHT * (kind == "tag")
    weight = _PRIORS.get("name " + _COMPOUND.sub(r"\1", word), 0)
    return weight if kind == "name" else _FIRST_WORD_WEIGHT * (weight < 0)


def extract_element_features(page: Page) -> list[set[str]]:
    """Return the feature set of each element in the page."""
    outline = _Outline(page)
    if articles := outline.marked("tag article"):
        outline.add_places("article", articles | outline.outer_headline(articles))
        outline.add_nested_articles(articles)
    else:
        outline.add_places("main", outline.marked("tag main"))
        outline.add_places(
            "headline", outline.headline_sections() or outline.lesser_section()
        )
    outline.add_threads()
    for features in outline.features:
        if features & _HEADER_FEATURES and features & {
            "inside article",
            "inside main",
            *_CONTENT_NAMES,
        }:
            features -= _HEADER_FEATURES
            features.add("header of content")
    return outline.features


class _Outline:
    """Accumulates ``features`` and content statistics for each element in a page."""

    def __init__(self, page: Page) -> None:
        self.features = [set(element.declared) for element in page.elements]
        self._page = page
        self._parents = [element.parent for element in page.elements]
        self._prose, self._linked, self._headlines, n_links = (
            page.totals(
                (token, token.count)
                for token in page.tokens
                if token.feature == feature
            )
            for feature in (WORD, LINK_WORD, "<h1>", "<a>")
        )
        # Down-weight words under boilerplate-like names when computing each element's prose share.
        self._worth = page.inherited(
            [_discount_factor(element) for element in page.elements]
        )
        words = (token for token in page.tokens if token.feature == WORD)
        weighted_counts = page.totals(
            (token, token.count * self._worth[token.element]) for token in words
        )
        self._shares = [count / (weighted_counts[0] or 1) for count in weighted_counts]

        for n, (name, parent, _) in enumerate(page.elements):
            if name in _CHILD_TAG_FEATURES and self._prose[n]:
                self.features[parent].add(_CHILD_TAG_FEATURES[name])
            if (
                n_links[n] >= _MIN_LIST_LINKS
                and name not in PROSE_TAGS
                and not self._headlines[n]
            ):
                if (
                    self._linked[n] > self._prose[n]
                    and self._shares[n] <= _SECTION_SHARE
                ):
                    self.features[n].add("list of links")
            if self._shares[n] > 2 / 3:
                self.features[n].add("most of the prose")

    def marked(self, tag: str) -> set[int]:
        """Return the ``tag`` elements that mark content: the top-scoring one and any near it."""
        scores = {
            n: share + _SECTION_SHARE * bool(self._headlines[n])
            for n, share in enumerate(self._shares)
            if tag in self.features[n]
            if share >= _MARKED_SHARE
            or (
                self._headlines[n]
                and (share >= _HEADLINED_SHARE or self._worth[n] == 1)
            )
        }
        threshold = max(scores.values(), default=0) * 3 / 4
        return {n for n, score in scores.items() if score >= threshold}

    def outer_headline(self, articles: set[int]) -> set[int]:
        """Return an untitled article's previous sibling if it has a headline and no link text."""
        first = min(articles)
        prev_sibling = [
            n for n in range(1, first) if self._parents[n] == self._parents[first]
        ][-1:]
        is_nested = self._page.elements[self._parents[first]].name not in ("", "body")
        needs_headline = is_nested and not self._headlines[first]
        return {
            n
            for n in prev_sibling
            if needs_headline and self._headlines[n] and not self._linked[n]
        }

    def headline_sections(self) -> set[int]:
        """Return the smallest elements with a headline and a large share of the prose.

        An element that spans the whole page is excluded unless it is down-weighted.
        """
        candidates = {
            n for n, share in enumerate(self._shares) if share > _SECTION_SHARE
        }
        candidates = {n for n in candidates if self._headlines[n]}
        n_words = self._prose[0] + self._linked[0]
        smallest = candidates - {self._parents[n] for n in candidates}
        whole_page = {
            n for n in smallest if self._prose[n] + self._linked[n] == n_words
        }
        return smallest - {n for n in whole_page if self._worth[n] == 1}

    def lesser_section(self) -> set[int]:
        """Return a standalone element with most of the prose, for pages with no headline section.

        It must contain every subheading or be named as an article. A ``section``, or a sibling of
        paragraphs or a heading, is only part of a text, so its parent is used instead.
        """
        h2_tokens = (token for token in self._page.tokens if token.feature == "<h2>")
        headings = self._page.totals(
            (token, self._worth[token.element] == 1) for token in h2_tokens
        )
        candidates = (n for n, share in enumerate(self._shares) if share > 1 / 2)
        titled = (
            n for n in candidates if headings[n] or "name article" in self.features[n]
        )
        n = max((n for n in titled if headings[n] == headings[0]), default=0)
        while n and (
            "tag section" in self.features[n]
            or self.features[self._parents[n]].intersection(
                _CHILD_TAG_FEATURES.values()
            )
        ):
            n = self._parents[n]
        return {n} if self._prose[n] < self._prose[0] else set()

    def add_places(self, kind: str, content_roots: set[int]) -> None:
        """Add positional features to elements containing, inside or beside ``content_roots``.

        A containing element's names describe the whole layout, so they become wrapper features.
        """
        on_path, inside = set(), set(content_roots)
        for n in content_roots:
            while n not in on_path:
                on_path.add(n)
                n = self._parents[n]
        for n, parent in enumerate(self._parents):
            if n in on_path:
                renamed = (
                    re.sub("^(name|first) ", "wrapper ", feature)
                    for feature in self.features[n]
                )
                self.features[n] = {*renamed, f"holds {kind}"}
            if parent in inside:
                inside.add(n)
                self.features[n].add(f"inside {kind}")
            elif parent in on_path and n not in on_path:
                self.features[n].add(f"beside {kind}")
                if (
                    "tag td" in self.features[n]
                    and "most of the prose" not in self.features[n]
                ):
                    self.features[n].add("side column")

    def add_nested_articles(self, articles: set[int]) -> None:
        """Flag nested articles, which the HTML standard treats as comments or related content."""
        required_features = {"tag article", "inside article"}
        nested = {
            n
            for n, features in enumerate(self.features)
            if required_features <= features
        } - articles
        for n in self._mostly_made_of(nested):
            if "inside article" in self.features[n]:
                self.features[n].add("mostly nested articles")

    def add_threads(self) -> None:
        """Flag user posts and any ancestors that contain little else."""
        for n in self._mostly_made_of(find_thread_posts(self._page, self._worth)):
            self.features[n].add("mostly posts")

    def _mostly_made_of(self, subtrees: set[int]) -> list[int]:
        """Return the elements with no headline and little prose outside ``subtrees``."""
        if not subtrees:
            return []
        is_outside = self._page.inherited(
            [n not in subtrees for n in range(len(self.features))]
        )
        words = (token for token in self._page.tokens if token.feature == WORD)
        outside_counts = self._page.totals(
            (t, t.count * is_outside[t.element]) for t in words
        )
        return [
            n
            for n, count in enumerate(outside_counts)
            if count < self._prose[n] / 4
            and 2 * count < outside_counts[0]
            and not self._headlines[n]
        ]


def _discount_factor(element: Element) -> float:
    log_odds = min(0, sum(map(prior, element.declared)))
    return (element.name != "h1") * max(_MIN_WORD_WEIGHT, math.exp(log_odds / 2))
