"""End-to-end tests of every corpus query against brute-force references or held-out labels."""

import hashlib
import html
import re
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pandas as pd
import pytest

from geopanel.catalog import discover_queries
from geopanel.llm.__main__ import main
from geopanel.llm.queries import archived_pages
from geopanel.llm.tables import Corpus
from geopanel.session import run_concurrently
from tests.llm import brute_force
from tests.support import (
    assert_same_table,
    connect_duckdb,
    collect_sorted,
    run_reference_sql,
)


@pytest.fixture(scope="module")
def results(spark, corpus):
    def run_query(query):
        return collect_sorted(query(spark, corpus))

    return run_concurrently(
        spark,
        {name: partial(run_query, q) for name, q in discover_queries(["llm"]).items()},
    )


def column(corpus: str, table_name: str, column_name: str) -> dict:
    pdf = pd.read_parquet(f"{corpus}/{table_name}.parquet")
    return dict(sorted(zip(pdf.iloc[:, 0].tolist(), pdf[column_name])))


@pytest.fixture(scope="module")
def texts(corpus):
    return column(corpus, "documents", "text")


def test_page_main_text(results, corpus):
    def extract_article_text(page: str) -> str:
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        return "\n".join(filter(None, blocks))

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in column(corpus, "pages", "html").items()
    }
    actual = [
        (page_id, text, n_chars)
        for page_id, _, text, n_chars in results["page_main_text"]
    ]
    assert actual == [(page_id, text, len(text)) for page_id, text in expected.items()]


def test_benchmark_overlaps(results, corpus, texts):
    items = column(corpus, "benchmark", "text")
    actual = {row[:2] for row in results["benchmark_overlaps"]}
    normalised_items = {
        item_id: " ".join(item.split()) for item_id, item in items.items()
    }
    normalised_texts = {
        doc_id: " ".join(text.split()) for doc_id, text in texts.items()
    }
    exact_matches = {
        (d, i)
        for d in texts
        for i in items
        if normalised_items[i] in normalised_texts[d]
    }
    assert exact_matches and exact_matches <= actual
    assert all(
        brute_force.overlaps(texts[doc_id], items[item_id])
        for doc_id, item_id in actual
    )


def test_personal_data_spans(results, texts):
    assert [row[0] for row in results["personal_data_spans"]] == list(texts)
    for doc_id, *counts, digest, spans in results["personal_data_spans"]:
        base_spans = brute_force.base_spans(texts[doc_id])
        tokens = re.finditer(r'(?i)token = "([0-9a-f]{40})"', texts[doc_id])
        serialised_spans = [":".join(map(str, span)) for span in base_spans]
        secret_spans = [f"secret:{token.start(1)}:{token.end(1)}" for token in tokens]
        entity_counts = Counter(kind for kind, _, _ in base_spans)
        assert counts == [
            entity_counts[kind] for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        assert set(serialised_spans + secret_spans) <= set(spans.split(","))
        assert not spans or re.search("[0-9@]", texts[doc_id])


def test_archived_pages(results, corpus):
    expected, first_id_by_html = [], {}
    for page_id, page in column(corpus, "pages", "html").items():
        payload = page.encode()
        first_id = first_id_by_html.setdefault(page, page_id)
        is_revisit = first_id < page_id and len(payload) >= 100
        record = ("revisit", first_id) if is_revisit else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record)
        )
    assert results["archived_pages"] == expected


def test_archived_pages_with_revisits_match_reference_sql(spark, tmp_path):
    htmls = [None, "", "x" * 99, "é" * 50, "<p>long</p>" * 20_000] * 3
    pages = pd.DataFrame(
        {"page_id": range(len(htmls), 0, -1), "url": "about:", "html": htmls}
    )
    pages.to_parquet(tmp_path / "pages.parquet")
    expected = run_reference_sql(connect_duckdb(tmp_path), "archived_pages")
    assert expected["record_type"].to_pylist().count("revisit") == 4
    assert_same_table(archived_pages(spark, str(tmp_path)).toArrow(), expected)


def test_document_shards(results, texts):
    rows = results["document_shards"]
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "rows")
        for doc_id, data in encoded.items()
    ]
    assert [row[:4] for row in rows] == expected
    expected_positions = sorted((i % 24, i // 24, None) for i in range(len(rows)))
    assert sorted(row[4:] for row in rows) == expected_positions


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [("toxicity_scores", "toxic", 0.3), ("quality_scores", "quality", 0.7)],
)
def test_classifiers_on_held_out_labels(
    results, corpus, texts, query, label, threshold
):
    labels = column(corpus, "labels", label)
    confusion_matrix = Counter()
    assert [row[0] for row in results[query]] == list(texts)
    for doc_id, held_out, score, predicted in results[query]:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
        if held_out and doc_id in labels:
            confusion_matrix[labels[doc_id], predicted] += 1
    assert confusion_matrix[0, 0] > 6 * confusion_matrix[0, 1]
    assert confusion_matrix[1, 1] > 6 * confusion_matrix[1, 0]


def test_held_out_labels_are_excluded_from_training(spark, corpus):
    training_ids = {
        row.doc_id for row in Corpus(spark, corpus).training_labels("toxic").collect()
    }
    labels = column(corpus, "labels", "toxic")
    assert training_ids == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 != 2
    }


def test_simhash_groups(results, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    component_ids = brute_force.hamming_components(fingerprints, 4)
    assert results["simhash_groups"] == [
        (key, f"{fingerprints[key]:016x}", component_ids[key]) for key in texts
    ]


def test_packed_pieces(results, texts):
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(chunk),
            zlib.crc32(np.array(chunk, "<u4").tobytes()),
        )
        for doc_id, token_ids in zip(texts, brute_force.token_ids(list(texts.values())))
        for start in range(0, len(token_ids), 2048)
        for chunk in [token_ids[start : start + 2048]]
    ]
    rows = results["packed_pieces"]
    assert [row[:5] for row in rows] == expected
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted((*row[5:], row[3]) for row in rows):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths.values()) == brute_force.packed_sequence_lengths(
        [row[3] for row in rows], 2048
    )


def test_embedding_neighbours(results, corpus):
    vectors = {
        k: v.astype(float) for k, v in column(corpus, "embeddings", "embedding").items()
    }
    exact = brute_force.nearest(vectors, [key for key in vectors if key % 20 == 0], 20)
    actual = results["embedding_neighbours"]
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert len({row[::2] for row in actual} & {row[::2] for row in exact}) >= 0.9 * len(
        exact
    )


def test_minhash_groups(results, corpus):
    expected = run_reference_sql(connect_duckdb(corpus), "minhash_groups")
    assert not all(expected["kept"].to_pylist())
    assert results["minhash_groups"] == sorted(zip(*expected.to_pydict().values()))


def test_cli_runs_query_with_options(spark, corpus, tmp_path):
    main(
        [
            "document_shards",
            "--input",
            corpus,
            "--output",
            str(tmp_path),
            "--n-shards=2",
        ],
        spark,
    )
    assert set(pd.read_parquet(tmp_path / "document_shards.parquet").shard) == {0, 1}
