"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random

import pytest

from geopanel.llm import simhash
from geopanel.llm.simhash import (
    hamming_ball_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from geopanel.operators import skew
from tests.brute_force import components
from tests.llm import brute_force
from tests.llm.support import DOCUMENT_SCHEMA, documents, prose, with_clashing_columns
from tests.support import sort_rows, collect_sorted, table


def make_similar_fingerprints(seed: int, n: int, bits: range) -> list[int]:
    """Generate fingerprints by flipping one to six of ``bits`` in a random earlier fingerprint."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64)]
    for _ in range(n):
        flipped_bits = rng.sample(bits, rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return fingerprints


def as_table(spark, fingerprints: dict[int, int]):
    signed_rows = [
        (key, value - (value >> 63 << 64)) for key, value in fingerprints.items()
    ]
    return table(spark, "id long, fingerprint long", signed_rows)


@pytest.mark.parametrize(
    ("max_distance", "bucket_variants"),
    [(4, 1 << 21), (4, 4_000), (3, 30_000), (1, 999), (0, 99)],
)
def test_connected_components_match_brute_force(
    spark, monkeypatch, max_distance, bucket_variants
):
    monkeypatch.setattr(simhash, "BUCKET_VARIANTS", bucket_variants)
    fingerprints = dict(
        enumerate(
            {
                *make_similar_fingerprints(1, 250, range(64)),
                *make_similar_fingerprints(2, 100, range(50, 64)),
                0,
                2**64 - 1,
            }
        )
    )
    edges = collect_sorted(
        hamming_ball_edges(as_table(spark, fingerprints), max_distance)
    )
    actual = {
        vertex: component_id
        for vertex, component_id, _ in components(fingerprints, edges)
    }
    assert actual == brute_force.hamming_components(fingerprints, max_distance)


def test_dense_cluster_produces_few_edges_per_fingerprint(spark):
    edges_df = hamming_ball_edges(
        as_table(spark, {value: value for value in range(2_000)})
    )
    assert 1_999 <= edges_df.count() < 5 * 2_000


def test_skewed_bucket_is_split_across_tasks(spark, monkeypatch):
    original_colliding_pairs = simhash._colliding_pairs

    def find_pairs_with_size_limit(variants, *args):
        if len(variants) > 2.2 * 2_000:
            raise MemoryError(f"{len(variants)} variants in one task")
        return original_colliding_pairs(variants, *args)

    monkeypatch.setattr(simhash, "BUCKET_VARIANTS", 2_000)
    monkeypatch.setattr(simhash, "_colliding_pairs", find_pairs_with_size_limit)
    fingerprints = {
        n: sum((n >> bit & 1) << 7 * bit for bit in range(7)) for n in range(99)
    }
    edges = collect_sorted(hamming_ball_edges(as_table(spark, fingerprints)))
    assert {component_id for _, component_id, _ in components(fingerprints, edges)} == {
        0
    }


def test_document_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    long_text = prose(0, 70_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one two  THREE",
        "one\x0btwo three",
        "É é",
        "a b c d e",
    ]
    texts += [
        long_text,
        f"{long_text} end",
        prose(1, 800),
        f"{prose(1, 800)} more",
        prose(2, 800),
        "a " * 9,
    ]
    fingerprints = dict(enumerate(map(brute_force.simhash, texts)))
    component_ids = brute_force.hamming_components(fingerprints, 4)
    assert [component_ids[doc_id] for doc_id in (2, 5, 9, 11, 12)] == [0, 4, 8, 10, 12]

    groups_df = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, texts))
    )
    actual = [
        (doc_id, value % 2**64, component_id)
        for doc_id, value, component_id in collect_sorted(groups_df)
    ]
    assert actual == [
        (doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id in fingerprints
    ]


def test_deduplication_keeps_one_row_per_group(spark, losses):
    expected = [
        (None, prose(1)),
        (None, prose(3)),
        (1, None),
        (3, prose(1)),
        (5, prose(2)),
    ]
    duplicates = [(2, ""), (3, prose(1)), (4, prose(1)), (4, prose(1))]
    docs_df = with_clashing_columns(
        table(spark, DOCUMENT_SCHEMA, duplicates + expected)
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted(deduped_df.select("doc_id", "text")) == collect_sorted(
        table(spark, DOCUMENT_SCHEMA, expected)
    )


def test_texts_with_same_id_are_deduplicated_independently(spark):
    expected = [(1, prose(1)), (2, prose(2)), (5, None), (5, prose(3)), (5, prose(4))]
    duplicates = [
        (2, prose(1)),
        (3, prose(2)),
        (5, prose(3)),
        (6, prose(3)),
        (7, prose(4)),
    ]
    assert collect_sorted(
        drop_near_duplicates(table(spark, DOCUMENT_SCHEMA, duplicates + expected))
    ) == sort_rows(expected)


def test_shared_id_does_not_merge_groups_or_retain_duplicates(spark):
    text_a = prose(1, 20_000)
    text_b = prose(2, 20_000)
    rows = [
        (1, text_a),
        (5, f"{text_a} end"),
        (5, text_b),
        (5, f"{text_b} more"),
        (9, f"{text_b} end"),
    ]
    fingerprints = {
        index: brute_force.simhash(text) for index, (_, text) in enumerate(rows)
    }
    component_ids = brute_force.hamming_components(fingerprints, 4)
    assert [component_ids[index] for index in fingerprints] == [0, 0, 2, 2, 2]
    docs_df = table(spark, DOCUMENT_SCHEMA, rows)
    groups_df = find_near_duplicate_groups(docs_df).select("doc_id", "component_id")
    assert collect_sorted(groups_df) == [(1, 1), (5, 1), (5, 5), (5, 5), (9, 5)]
    deduped_rows = collect_sorted(
        drop_near_duplicates(docs_df).selectExpr("doc_id", "left(text, 50)")
    )
    assert deduped_rows == [(1, text_a[:50]), (5, text_b[:50])]


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
