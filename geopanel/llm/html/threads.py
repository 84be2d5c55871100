"""Detect user posts by their structure, regardless of a site's naming or language.

A post is a byline followed by paragraphs. It has a signature if the byline contains a ``cite`` or
a name and a ``time``, or if the post ends in a link such as "Reply". Siblings that share a
signature and follow other prose form a thread. Tips, questions, quotations and dated events have
no such signature.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate

from geopanel.llm.html.tokens import LINK_WORD, TEXT, WORD, Page, Token, is_tag

_POST_TAGS = frozenset(("div", "li"))
_SECTION_HEADINGS = frozenset(("h1", "h2", "h3"))
# Maximum number of elements in a byline. This also keeps the runtime linear for nested threads.
_BYLINE_ELEMENTS = 16
# Posts preceded by fewer words than this are the main content, as in a forum, not comments.
_ARTICLE_WORDS = 20
_BYLINE_SIGNATURE = "<byline>"


def find_thread_posts(page: Page, word_weights: Sequence[float]) -> set[int]:
    """Return the indices of elements that are thread posts, given per-element ``word_weights``."""
    candidates = [
        n for n, element in enumerate(page.elements) if element.name in _POST_TAGS
    ]
    if len(candidates) < 2:
        return set()
    runs = {
        token.element: token
        for token in page.tokens
        if token.count and not is_tag(token.feature)
    }
    last_runs = _last_run_indices(page)
    threads = defaultdict(list)
    for n in candidates:
        if signature := _post_signature(page, runs, n, last_runs[n]):
            threads[page.elements[n].parent, signature].append(n)

    weighted_counts = {
        n: run.count * word_weights[n] for n, run in runs.items() if run.feature == WORD
    }
    cumulative_words = list(
        accumulate(weighted_counts.get(n, 0) for n in range(len(page.elements)))
    )
    comment_threads = (
        posts
        for posts in threads.values()
        if cumulative_words[posts[0]] >= _ARTICLE_WORDS
    )
    return {n for posts in comment_threads if len(posts) > 1 for n in posts}


def _last_run_indices(page: Page) -> list[int]:
    """Return the index of the last text run inside each element, or 0 if it has none."""
    last_runs = [n * (element.name == TEXT) for n, element in enumerate(page.elements)]
    for n in range(len(last_runs) - 1, 0, -1):
        parent = page.elements[n].parent
        last_runs[parent] = max(last_runs[parent], last_runs[n])
    return last_runs


def _post_signature(
    page: Page, runs: Mapping[int, Token], post: int, last_run: int
) -> str | None:
    leading_tags = [
        e.name for e in page.elements[post : min(last_run, post + _BYLINE_ELEMENTS)]
    ]
    byline = leading_tags[: leading_tags.index("p")] if "p" in leading_tags else []
    if TEXT not in byline or _SECTION_HEADINGS.intersection(byline):
        return None
    if "cite" in byline or ("time" in byline and byline.count(TEXT) > 1):
        return _BYLINE_SIGNATURE
    return runs[last_run].text.strip() if runs[last_run].feature == LINK_WORD else None
