"""Tests for main-text extraction from synthetic pages, using prior and learned weights."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geopanel.llm.html import extraction
from geopanel.llm.html.extraction import TokenWeights, best_region, with_main_text
from geopanel.llm.html.learning import fit_weights, label_by_markup
from geopanel.llm.html.tokens import is_tag
from geopanel.llm.tables import Corpus
from tests.llm.support import prose, with_clashing_columns
from tests.support import sort_rows, collect_sorted, table

PAGE_SCHEMA = "page_id long, html string"
MENU = "".join(
    f'<li><a href="/{word}">{word}</a></li>' for word in prose("menu", 8).split()
)
ONE, TWO = prose(1, 40), prose(2, 40)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
TEXT = f"Title\n{ONE}\n{TWO}"
READER_COMMENTS = "".join(f"<p>{prose(('reader', n), 50)}</p>" for n in range(12))
# Layouts whose class names, IDs or structure make boilerplate look like content, or vice versa.
MISLEADING_PAGES = {
    f'<div class="content-sidebar-wrap"><article>{BODY}</article></div><div>© 2020 us</div>': TEXT,
    f'<p>Skip to content</p><article class="post comments-open">{BODY}</article>': TEXT,
    f'<p>Skip to content</p><div class="post comments-open">{BODY}</div>': TEXT,
    f"<body><form><ul>{MENU}</ul><div>{BODY}</div></form></body>": TEXT,
    f"<form><p>{ONE}</p><p>{TWO}</p></form><div>© 2020</div>": f"{ONE}\n{TWO}",
    f'<article>{BODY}<section id="market-share"><p>It rose.</section>': f"{TEXT}\nIt rose.",
    f'<article>{BODY}<section id="related-work"><h2>Work</h2><p>None.': f"{TEXT}\nWork\nNone.",
    f'<article>{BODY}<div class="commentList">{READER_COMMENTS}</div></article>': TEXT,
    f'<div class="page-menu-open"><div>{BODY}</div><div id="userComments">{READER_COMMENTS}': TEXT,
    f'<main>{BODY}<div class="share"><p>Share this page</div><form><p>Join our list</form>': TEXT,
    f"<div>{BODY}</div><aside><article><h1>Teaser</h1><p>{prose(3, 30)}</article></aside>": TEXT,
    f'<article>{BODY}<pre>x <span class="comment"># why</span></pre>': f"{TEXT}\nx # why",
    f'<div><header class="entry-header"><h1>On a b c d</h1></header>{ONE}': f"On a b c d\n{ONE}",
    f"{prose(4, 30)}<article>{BODY}</article>{prose(5, 30)}": TEXT,
    f"<footer><p>{ONE}</p></footer>": "",
    f'<div class="nav-open footer-fixed"><ul>{MENU}</ul><div>{BODY}</div></div><p>Top': TEXT,
    f"<main><h1>Title</h1><article><p>{ONE}</p><p>{TWO}</p></article></main>": TEXT,
    f"<header><h1>Site</h1></header><article><p>{ONE}</p></article>": ONE,
    f"<ul>{MENU}</ul><div><div><h1>Title</h1></div><div><p>{ONE}<p>{TWO}</div></div>": TEXT,
    f"<article>{BODY}<section><h2>Said</h2>{f'<article>{prose(6, 30)}</article>' * 5}": TEXT,
    f'<article>{BODY}<ol class="commentlist">{READER_COMMENTS}</ol></article>': TEXT,
    f'<article>{BODY}<div class="commentary"><p>So it is.</div></article>': f"{TEXT}\nSo it is.",
    f"<article>{BODY}<div><h3>More</h3><ul>{MENU}</ul></div></article>": TEXT,
}


def render_entries(template: str) -> str:
    return "".join(template.format(n=n, said=prose(("entry", n), 35)) for n in range(4))


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_best_region_finds_maximum_subarray(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[best_region(scores)]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("just  words\n", "just words"),
        ("<p>a &lt;b&gt; &amp;amp; &#x1F600; 1 < 2</p>", "a <b> &amp; 😀 1 < 2"),
        (f"&#{'0' * 5_000}65; &#{'9' * 5_000};", "A \ufffd"),
        ("<P>un<B>bro</B>ken <i>line</i><BR>next<p>last", "unbroken line\nnext\nlast"),
        ('<p title="a > b">one</p><!-- <p>no</p> --><script>"</p>no"</script>', "one"),
        ("<title>no</title><style>p{}</style><p>kept</p><script>never closed", "kept"),
        ("<div>first tie</div><div>second tie</div>", "first tie"),
        (f"<nav>{ONE}</nav><footer>{TWO}</footer>", ""),
        (
            f"<div><ul>{MENU}</ul></div><div><p>{ONE}<p>Yes.</div><div>© us</div>",
            f"{ONE}\nYes.",
        ),
        (
            f"<header><h1>Site</h1></header><div id=cookie-bar>{TWO}</div><div>{TWO}</div>"
            f"<article class='tag-social'><header><h1>Title</h1></header><p>{ONE}</p>"
            f"<div class='ad'><p>{TWO}</p></div><p hidden>no<ul><li>a<li><a href=x>b</a> c</ul>"
            f"<form>{TWO}</form></article><section class=comments><article>{TWO}</article>",
            f"Title\n{ONE}\na\nb c",
        ),
        (f"<body class=sidebar><form><main><p>{ONE}</p></main></form>", ONE),
        (
            f"<div id=sidebar-left><nav>{TWO}</nav><article><h1>Title</h1>{ONE}",
            f"Title\n{ONE}",
        ),
        (f"<div><p>{ONE}</p></div><div><article>Read on</article></div>", ONE),
    ],
)
def test_prior_weights(html, text):
    assert TokenWeights().extract(html) == text


@pytest.mark.parametrize("outer", ["div", "main", "td"])
def test_removes_notice_sidebar_and_comments_without_markup_hints(outer):
    comments = "".join(f"<div><b>Name</b><p>{prose(n, 45)}</p></div>" for n in range(3))
    page = (
        f"<div><h1>Site</h1><ul>{MENU}</ul></div><div><p>{prose('notice', 30)}</p></div>"
        f"<{outer}><div><h1>Title</h1><p>{ONE}</p><h2>Part</h2><p>{TWO}</p><p>End.</p></div>"
        f"<div>{comments}</div></{outer}><div><p>{prose('sidebar', 50)}</p></div>"
    )
    assert TokenWeights().extract(page) == f"Title\n{ONE}\nPart\n{TWO}\nEnd."


def test_keeps_long_body_separated_from_headline_and_lead():
    lead, body = prose(1, 80), prose(2, 200)
    page = f"<div><h1>Title</h1><p>{lead}</p></div><div><p>{body}</p></div>"
    assert TokenWeights().extract(page) == f"Title\n{lead}\n{body}"


@pytest.mark.parametrize(
    "unit", ["<", "<a ", '<a b="', "<!--", "<div>", "</b>", "<script"]
)
def test_malformed_markup_takes_linear_time(unit):
    assert TokenWeights().extract(f"<p>{ONE}</p>{unit * 50_000}").startswith(ONE)


def test_learns_article_boundaries_from_labelled_pages(spark):
    def make_page(n: int) -> tuple[str, str]:
        lines = [prose((n, line), 1 + line * 9 % 20) for line in range(5)]
        body = "".join(f"<div>{line}</div>" for line in lines)
        return (
            f"<table><tr><td>{prose(-n, 4)}<td><span>{body}</span><td>{prose(n, 4)}",
            lines,
        )

    labelled = [(html, "\n".join(lines)) for html, lines in map(make_page, range(300))]
    invalid_rows = [(None, "text"), ("<p>page</p>", None), ("<p>page</p>", "absent")]
    weights = fit_weights(
        table(spark, "html string, text string", labelled + invalid_rows)
    )
    assert all(
        (weight < 0) == is_tag(feature) for feature, weight in weights.learned.items()
    )
    for html, lines in map(make_page, range(300, 320)):
        assert TokenWeights().extract(html) != "\n".join(lines)
        assert weights.extract(html) == "\n".join(lines)


@pytest.fixture(scope="module")
def corpus_weights(spark, corpus):
    return fit_weights(label_by_markup(Corpus(spark, corpus).pages()))


@pytest.mark.parametrize("html", MISLEADING_PAGES, ids=range(len(MISLEADING_PAGES)))
def test_handles_misleading_markup_in_unseen_layouts(corpus_weights, html):
    assert (
        TokenWeights().extract(html)
        == corpus_weights.extract(html)
        == MISLEADING_PAGES[html]
    )


@pytest.mark.parametrize(
    ("entry", "kept"),
    [
        ("<div><b>Reader {n}</b> <time>2 May</time><p>{said}</p></div>", ""),
        ("<div><span>Gast {n}</span><p>{said}</p><a href=#r>Antworten</a></div>", ""),
        ("<li><cite>Reader {n}</cite> says:<p>{said}</p></li>", ""),
        ("<div><h2>Tip {n}</h2><p>{said}</p></div>", "\nTip {n}\n{said}"),
        ("<div><b>Why {n}?</b><p>{said}</p></div>", "\nWhy {n}?\n{said}"),
        ("<div><p>{said}</p><cite>Poet {n}</cite></div>", "\n{said}\nPoet {n}"),
        ("<li><time>199{n}</time><p>{said}</p></li>", "\n199{n}\n{said}"),
    ],
)
def test_distinguishes_unmarked_comments_from_lists_by_structure(
    corpus_weights, entry, kept
):
    expected = TEXT + render_entries(kept)
    for outer in ("article", "main", "div"):
        html = f"<nav>{MENU}</nav><{outer}>{BODY}<div>{render_entries(entry)}</div></{outer}>"
        assert TokenWeights().extract(html) == corpus_weights.extract(html) == expected


def test_forum_posts_without_article_are_main_content():
    html = f"<main><h1>Topic</h1>{render_entries('<div><cite>Member {n}</cite><p>{said}</div>')}</main>"
    assert TokenWeights().extract(html) == "Topic" + render_entries(
        "\nMember {n}\n{said}"
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<table><tr><td><p>{side}</td><td><h1>Title</h1>{body}</td><td><p>{side}</td></table>",
        "<div><h2>Title</h2>{body}</div><div><p>{side}</p></div>",
        "<div><h1>Site</h1></div><div><div><h2>Title</h2>{body}</div><div><h3>Me</h3><p>{side}",
        "<div><p>{side}</p></div><div role=article><h3>Title</h3>{body}</div>",
        "<article><h1>Title</h1><div aria-label=Advertisement><p>{side}</div>{body}</article>",
        "<article><h1>Title</h1><div data-ad-slot=3>{side}</div>{body}</article>",
        "<article><h1>Title</h1>{body}<div itemprop=comment><p>{side}</div></article>",
        "<article><h1>Title</h1>{body}<p aria-hidden=true>{side}<p style=visibility:hidden>no",
    ],
)
def test_uses_columns_subheadings_and_attributes_as_features(corpus_weights, layout):
    html = layout.format(body=f"<p>{ONE}</p><p>{TWO}</p>", side=prose("side", 15))
    assert TokenWeights().extract(html) == corpus_weights.extract(html) == TEXT


def test_best_region_is_required_to_exclude_boilerplate(corpus_weights, monkeypatch):
    html = f"<div>{prose(3, 9)}</div><article>{BODY}</article><ul>{MENU}</ul>"
    assert corpus_weights.extract(html) == TEXT
    monkeypatch.setattr(extraction, "best_region", lambda scores: slice(None))
    assert corpus_weights.extract(html).startswith(prose(3, 9))


def test_learns_new_class_names_and_overrides_priors(spark):
    def make_page(n: int, layout: str) -> tuple[str, str]:
        first, recipe, last = (prose((n, part), 30) for part in range(3))
        inner = f'<div class="werbung">{prose(-n, 20)}</div><div class="menu"><p>{recipe}</div>'
        body = f"<h1>Title</h1><p>{first}</p>{inner}<p>{last}</p>"
        return layout.format(body), f"Title\n{first}\n{recipe}\n{last}"

    layouts = ["<article>{}</article>", "<div><div>{}</div><div>© us</div></div>"]
    labelled_df = table(
        spark, "html string, text string", map(make_page, range(60), layouts * 30)
    )
    html, text = make_page(99, f"<ul>{MENU}</ul><main><section>{{}}</section></main>")
    assert TokenWeights().extract(html) != text
    assert fit_weights(labelled_df).extract(html) == text
    capped_weights = fit_weights(labelled_df, max_patterns=1)
    assert len(capped_weights.learned) == 1 and capped_weights.extract(html) != text


def test_label_by_markup_labels_only_plain_prose_articles(spark):
    htmls = [
        f"<article>{BODY}</article>",
        f"<article>{BODY}<div>Buy</div></article>",
        BODY,
    ]
    assert collect_sorted(
        label_by_markup(table(spark, PAGE_SCHEMA, enumerate(htmls)))
    ) == [(htmls[0], TEXT)]


def test_preserves_rows_and_columns_for_edge_case_pages(spark):
    paragraphs = [prose(line, 30) for line in range(5_000)]
    pages = [
        (None, "<article>a</article>", "a"),
        (1, None, ""),
        (2, "", ""),
        *[(3, f"<nav>{TWO}</nav><main>{ONE}</main>", ONE)] * 2,
        (4, "<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    df = with_clashing_columns(
        table(spark, f"{PAGE_SCHEMA}, text int", [(*p[:2], 0) for p in pages])
    )
    extracted_df = with_main_text(df, fit_weights(label_by_markup(df)))
    assert extracted_df.columns == df.columns
    assert collect_sorted(extracted_df.select("page_id", "html", "text")) == sort_rows(
        pages
    )


def test_empty_input_returns_prior_weights_and_no_rows(spark):
    empty_df = table(spark, PAGE_SCHEMA, [])
    assert fit_weights(label_by_markup(empty_df)) == TokenWeights()
    assert with_main_text(empty_df, TokenWeights()).collect() == []
