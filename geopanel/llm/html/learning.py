"""Learn token weights and element feature weights from labelled pages."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from geopanel.llm.batches import as_objects, map_texts, sanitize_text
from geopanel.llm.html.evidence import extract_element_features, prior
from geopanel.llm.html.extraction import (
    DOUBTED_TAG,
    TokenWeights,
    best_region,
    token_weight,
)
from geopanel.llm.html.tokens import (
    PROSE_TAGS,
    TEXT,
    Page,
    Token,
    tokens_to_text,
    is_tag,
)
from geopanel.llm.logistic import SparseMatrix, fit_logistic
from geopanel.llm.sampling import bounded_sample
from geopanel.storage import checkpoint

MAX_PAGES = 5_000
MAX_PATTERNS = 50_000

# Ridge penalties that shrink weights towards their priors. Names vary by site; structure does not.
_NAME_RIDGE, _STRUCTURE_RIDGE = 0.1, 5.0
# Delimiter between an element's features. It cannot occur within a feature.
_SEPARATOR = "\n"

# (pattern, count in main text, total count)
_Observation = tuple[str, int, int]


def label_by_markup(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Return ``html`` and a ``text`` label for pages whose markup identifies their main text.

    Samples up to ``max_pages`` page ids and looks for an ``article`` containing only unnamed prose
    elements. Its full text is the label, so weights do not affect what the label contains.
    """

    def extract_labels(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_marked_text(Page(html)) for html in as_objects(htmls)],
            pa.string(),
        )

    sampled_ids = bounded_sample(pages.select("page_id"), "page_id", max_pages)
    sample = pages.join(F.broadcast(sampled_ids), "page_id", "left_semi")
    labelled = sample.select(
        "html", map_texts("html", extract_labels, "string").alias("text")
    )
    return labelled.filter("text <> ''")


def fit_weights(labelled: DataFrame, max_patterns: int = MAX_PATTERNS) -> TokenWeights:
    """Fit weights to each page's ``html`` and labelled main ``text``, using two aggregations.

    Tags and names have unbounded cardinality, so only the ``max_patterns`` most frequent element
    patterns and as many token features are used. Everything else keeps its prior. Pages that do
    not contain their labelled text are ignored, and empty input leaves the priors unchanged.
    """
    pages = checkpoint(
        labelled.select(*(sanitize_text(c).alias(c) for c in ("html", "text")))
    )
    element_weights = _fit_element_weights(
        _aggregate_observations(pages, _observe_elements, max_patterns)
    )
    token_counts = _aggregate_observations(
        pages, partial(_observe_tokens, TokenWeights({}, element_weights)), max_patterns
    )
    return TokenWeights(
        {row.pattern: token_weight(*row) for row in token_counts}, element_weights
    )


def _extract_marked_text(page: Page) -> str:
    inside = {
        index
        for index, features in enumerate(extract_element_features(page))
        if "inside article" in features
    }
    elements = (page.elements[index] for index in inside)
    is_plain = all(
        (e.name in PROSE_TAGS or e.name == TEXT) and len(e.declared) == 1
        for e in elements
    )
    return (
        tokens_to_text(t for t in page.tokens if t.element in inside or not t.count)
        if is_plain
        else ""
    )


def _token_agreement_scores(tokens: list[Token], text: str) -> list[float]:
    """Score each token by its word bigram overlap with the labelled main text.

    Unmatched words get only a small penalty so that an ad does not split the text in two.
    """
    lines = set(text.splitlines())
    bigrams = set(pairwise(text.split()))

    def score_agreement(words: list[str]) -> float:
        if len(words) == 1:
            return float(words[0] in lines)
        share = sum(bigram in bigrams for bigram in pairwise(words)) / max(
            1, len(words) - 1
        )
        return len(words) * (1 if share > 0.9 else -0.1)

    return [
        0 if is_tag(token.feature) else score_agreement(token.text.split())
        for token in tokens
    ]


def _observe_elements(html: str, text: str) -> Iterable[_Observation]:
    """Return a page's deduplicated observations for elements whose parent contains main text."""
    page = Page(html)
    scores = _token_agreement_scores(page.tokens, text)
    region = range(len(scores))[best_region(scores)]
    words = [
        (i, t) for i, t in enumerate(page.tokens) if t.count and not is_tag(t.feature)
    ]
    main_counts = page.totals(
        (token, i in region and scores[i] > 0) for i, token in words
    )
    other_counts = page.totals(
        (token, i not in region or scores[i] < 0) for i, token in words
    )
    return {
        (_SEPARATOR.join(sorted(features)), int(main_counts[index] > 0), 1)
        for index, features in enumerate(extract_element_features(page))
        if main_counts[page.elements[index].parent]
        and main_counts[index] + other_counts[index]
    }


def _observe_tokens(
    weights: TokenWeights, html: str, text: str
) -> Iterator[_Observation]:
    """Yield observations for tokens that the element weights alone do not rule out."""
    scored_page = weights.read(html)
    tokens = scored_page.page.tokens
    region = range(len(tokens))[best_region(_token_agreement_scores(tokens, text))]
    # The tags that open the first block and close the last count as neither inside nor outside.
    boundaries = region.start - 1, region.stop
    for index, (token, feature) in enumerate(zip(tokens, scored_page.token_features())):
        is_candidate = feature == DOUBTED_TAG or (
            feature and scored_page.worth[token.element] == 1
        )
        if region and is_candidate and index not in boundaries:
            yield feature, token.count * (index in region), token.count


def _aggregate_observations(
    pages: DataFrame, observe: Callable[[str, str], Iterable[_Observation]], limit: int
) -> list[Row]:
    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inside, seen = Counter(), Counter()
            for page in zip(as_objects(batch["html"]), as_objects(batch["text"])):
                for pattern, n_inside, n_seen in observe(*page):
                    inside[pattern] += n_inside
                    seen[pattern] += n_seen
            if seen:
                columns = [list(seen), list(inside.values()), list(seen.values())]
                yield pa.record_batch(columns, ["pattern", "inside", "seen"])

    counts = (
        pages.mapInArrow(count_patterns, "pattern string, inside bigint, seen bigint")
        .groupBy("pattern")
        .agg(F.sum("inside").alias("inside"), F.sum("seen").alias("seen"))
    )
    return counts.orderBy(F.desc("seen"), "pattern").limit(limit).collect()


def _fit_element_weights(pattern_counts: list[Row]) -> dict[str, float]:
    """Fit a logistic regression with a ridge penalty towards the priors.

    Each pattern is weighted by the log of its page count, since pages built from the same template
    are highly correlated.
    """
    if not pattern_counts:
        return {}
    feature_lists = [row.pattern.split(_SEPARATOR) for row in pattern_counts]
    names = sorted({name for features in feature_lists for name in features})
    column_by_name = {name: column for column, name in enumerate(names)}
    columns = np.array(
        [column_by_name[name] for features in feature_lists for name in features]
    )
    rows = np.arange(len(feature_lists)).repeat(
        [len(features) for features in feature_lists]
    )
    design = SparseMatrix(
        rows, columns, np.ones(len(rows)), (len(feature_lists), len(names))
    )

    inside, seen = np.array([row[1:] for row in pattern_counts], float).T
    priors = np.array([prior(name) for name in names], float)
    is_name = [name.startswith(("name ", "first ", "data ")) for name in names]
    ridge = np.where(is_name, _NAME_RIDGE, _STRUCTURE_RIDGE)
    fit_kwargs = {"offset": design.times(priors), "counts": np.log1p(seen)}
    deltas = fit_logistic(
        design, inside / seen, lambda delta: ridge * delta, **fit_kwargs
    )
    return dict(zip(names, (priors + deltas).tolist()))
