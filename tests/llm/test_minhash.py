"""Tests for MinHash grouping against brute-force pairwise set comparison, on synthetic texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from geopanel.llm.minhash import verification
from geopanel.llm.minhash.banding import Banding
from geopanel.llm.minhash.groups import find_similar_groups
from geopanel.llm.minhash.shingles import Similarity
from geopanel.operators import skew
from tests.llm import brute_force
from tests.llm.support import DOCUMENT_SCHEMA, documents, prose, with_clashing_columns
from tests.support import collect_sorted, table

HIGH_SIMILARITY = Similarity(shingle_words=3, percent=85)


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


@pytest.fixture
def visits(monkeypatch):
    """Record the number of texts assigned to blocks in each comparison round."""
    counts, original_links = [], verification._links

    def links_spy(assignments_df, *args):
        counts.append(assignments_df.count())
        return original_links(assignments_df, *args)

    monkeypatch.setattr(verification, "_links", links_spy)
    return counts


def test_shingle_set_sizes_and_overlaps_match_brute_force():
    texts = [
        "",
        " \t",
        "a",
        " A\vb ",
        "a b",
        "a b c a b c",
        "É é x y\x1cz",
        "b a",
        "a b c\r\n",
    ]
    actual_sets = HIGH_SIMILARITY.shingle_sets(pa.array(["skipped", *texts])[1:])
    expected_sets = [brute_force.shingle_set(text, 3) for text in texts]
    overlaps = [[len(np.intersect1d(a, b)) for a in actual_sets] for b in actual_sets]
    assert overlaps == [[len(a & b) for a in expected_sets] for b in expected_sets]
    assert list(map(len, actual_sets)) == list(map(len, expected_sets))


def test_banding_reuses_hashes_across_tables_and_matches_theoretical_collision_rate():
    banding = Banding.for_threshold(0.85)
    assert (banding.n_halves * banding.half_values, banding.n_tables) == (125, 300)
    for shift, similarity in [(3, 34 / 40), (12, 25 / 49)]:
        left, right = (
            banding.halves(
                HIGH_SIMILARITY.shingle_sets(
                    pa.array(
                        make_numbered_words(n, n + 39)
                        for n in range(offset, 400_000, 100)
                    )
                )
            )
            for offset in (0, shift)
        )
        assert (left == right).mean() == pytest.approx(similarity**5, rel=0.05)
        miss_rate = ((left == right).sum(axis=1) < 2).mean()
        assert miss_rate == pytest.approx(
            banding.miss_chance(similarity), abs=1e-4, rel=0.05
        )


@pytest.mark.parametrize("is_large", [False, True])
def test_groups_match_brute_force(spark, monkeypatch, visits, is_large):
    if is_large:
        monkeypatch.setattr(verification, "BLOCK_TEXTS", 8)
        monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    variants = [
        apply_random_edits(prose("cloud", 150), 1 + n % 5, n) for n in range(70)
    ]
    chain = [make_numbered_words(3 * n, 3 * n + 39) for n in range(40)]
    boilerplate_texts = [
        f"{prose('notice', 80)} {prose(n, 4 + n % 30)}" for n in range(60)
    ]
    texts = [
        *variants,
        *chain,
        *boilerplate_texts,
        *variants[:5],
        *map(prose, range(100, 120)),
    ]
    random.Random(1).shuffle(texts)
    expected = brute_force.near_duplicate_groups(dict(enumerate(texts)), 3, 85)
    assert (
        collect_sorted(find_similar_groups(documents(spark, texts), HIGH_SIMILARITY))
        == expected
    )
    assert len(visits) == 2


def test_scales_linearly_with_large_groups_and_shared_boilerplate(
    spark, monkeypatch, visits, losses
):
    monkeypatch.setattr(verification, "BLOCK_TEXTS", 128)
    near_duplicates = [
        apply_random_edits(prose("copied", 120), 1, n) for n in range(1_500)
    ]
    boilerplate_texts = [
        f"{prose('notice', 90)} {make_numbered_words(30 * n, 30 * n + 30)}"
        for n in range(1_500)
    ]
    groups = find_similar_groups(
        documents(spark, [*near_duplicates, *boilerplate_texts, *["same"] * 1_500]),
        HIGH_SIMILARITY,
    )
    expected = [0] * 1_500 + list(range(1_500, 3_000)) + [3_000] * 1_500
    assert [row[2] for row in collect_sorted(groups)] == expected
    assert sum(visits) < 3_500


@pytest.mark.parametrize("with_bare_template", [False, True])
def test_shared_template_does_not_cause_all_pairs_comparison(
    spark, monkeypatch, visits, with_bare_template
):
    monkeypatch.setattr(verification, "BLOCK_TEXTS", 32)
    template, n = make_numbered_words(-100, 0), 2_000
    pages = [
        f"{template} {make_numbered_words(20 * i, 20 * i + 10 + i % 6)}"
        for i in range(n)
    ]
    groups = find_similar_groups(
        documents(spark, pages + [template] * with_bare_template), HIGH_SIMILARITY
    )
    assert groups.filter("kept").count() == (1 if with_bare_template else n)
    assert sum(visits) < 20 * n


def test_unmatched_text_in_oversized_bucket_matches_near_duplicate_in_another_bucket(
    spark, monkeypatch
):
    monkeypatch.setattr(verification, "BLOCK_TEXTS", 4)
    texts = [
        f"{make_numbered_words(-40, 0)} {make_numbered_words(50 * n, 50 * n + 40)}"
        for n in range(10)
    ]
    text_rows = [
        (n, len(text.split()) - 2, text)
        for n, text in enumerate([*texts, f"{texts[9]} end"])
    ]
    members_df = table(
        spark, "pivot long, id long", [*((0, n) for n in range(10)), (9, 9), (9, 10)]
    )
    texts_df = table(spark, "id long, n_shingles long, text string", text_rows)
    components_df = verification.verified_components(
        members_df, texts_df, HIGH_SIMILARITY
    )
    assert collect_sorted(components_df.filter("id <> component")) == [(10, 9)]


def test_handles_edge_case_rows(spark):
    long_text = make_numbered_words(0, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "A b"),
        (5, "a  B"),
        (5, "a  B"),
        (5, "other"),
    ]
    rows += [
        (None, "a b"),
        (None, "alone"),
        (8, long_text),
        (7, f"{long_text} more"),
        (9, long_text[:99_999]),
    ]
    df = with_clashing_columns(table(spark, DOCUMENT_SCHEMA, rows))
    assert collect_sorted(find_similar_groups(df)) == [
        (None, 1, None, False),
        (None, 1, 4, False),
        *[(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)],
        (4, 1, 4, True),
        *[(5, 1, 4, False)] * 2,
        (5, 1, 5, True),
        (7, 199_997, 7, True),
        (8, 199_996, 7, False),
        (9, len(long_text[:99_999].split()) - 4, 9, True),
    ]


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(spark):
    assert find_similar_groups(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="percentage"):
        Similarity(percent=0)
