"""Tests for spaced-seed decontamination against a brute-force check of all alignments."""

import random
from itertools import combinations, product

import pytest

from geopanel.llm import decontamination
from geopanel.llm.decontamination import (
    DEFAULT_SCHEME,
    drop_contaminated,
    find_overlaps,
)
from geopanel.operators import skew
from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    prose,
    with_clashing_columns,
    words,
)
from tests.support import get_physical_plan, collect_sorted, table

ITEM_SCHEMA = "item_id long, text string"
ITEMS = [prose(("item", n), n) for n in (3, 7, 10, 13, 15, 16, 40, 6, 2)]


def collect_distinct_pairs(overlaps) -> list[tuple]:
    pairs = overlaps.links.select("doc_id", "item_class").join(
        overlaps.members, "item_class"
    )
    return collect_sorted(pairs.select("doc_id", "item_id").distinct())


def find_pairs_brute_force(texts: list[str], items: list[str]) -> list[tuple]:
    pairs = product(enumerate(texts), enumerate(items))
    return [
        (d, i) for (d, text), (i, item) in pairs if brute_force.overlaps(text, item)
    ]


def collect_overlaps(spark, texts: list[str], items_df) -> list[tuple]:
    """Return sorted ``(doc_id, item_id, first_word, matched_words, n_items)`` tuples."""
    return collect_sorted(
        find_overlaps(documents(spark, texts), items_df)
        .as_one_table()
        .drop("item_class")
    )


@pytest.fixture
def comparisons(monkeypatch):
    """Record the number of alignments each search compares, excluding those with the roots."""
    counts = []
    original_align = decontamination._at_fuller_templates

    def align_spy(*dfs):
        counts.append((aligned := original_align(*dfs)).count())
        return aligned

    monkeypatch.setattr(decontamination, "_at_fuller_templates", align_spy)
    return counts


@pytest.fixture(scope="module")
def benchmark(spark):
    return table(spark, ITEM_SCHEMA, [*enumerate(ITEMS), (90, None), (91, "")])


@pytest.mark.parametrize("n_words", range(7, 17))
def test_masks_tolerate_substitutions_at_any_position(n_words):
    seeds = [
        {start + offset for offset, flag in enumerate(mask) if flag == "1"}
        for mask in DEFAULT_SCHEME.masks
        for start in range(n_words - len(mask) + 1)
    ]
    for substituted in combinations(range(n_words), (n_words - 7) // 3):
        assert any(seed.isdisjoint(substituted) for seed in seeds)


@pytest.mark.parametrize("is_large", [False, True])
def test_overlaps_match_brute_force(spark, benchmark, monkeypatch, is_large):
    checkpoint = decontamination.checkpoint

    def check_plan_and_checkpoint(df):
        assert not any(
            operator in get_physical_plan(df)
            for operator in ("Python", "Arrow", "NestedLoop")
        )
        return checkpoint(df)

    monkeypatch.setattr(decontamination, "checkpoint", check_plan_and_checkpoint)
    if is_large:
        monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(decontamination, "FILTER_SLOTS", 2)
    rng, texts = random.Random(2), []
    for n in range(250):
        passage = rng.choice(ITEMS).split()[rng.choice([0, 0, 1, 25]) :]
        reworded = [word if rng.random() > 0.2 else "other" for word in passage]
        texts.append(" ".join([*words(n, n % 4), *reworded, *words(-n, n % 3)]))
    expected = find_pairs_brute_force(texts, ITEMS)
    assert 30 < len(expected) < 200
    assert (
        collect_distinct_pairs(find_overlaps(documents(spark, texts), benchmark))
        == expected
    )


def test_finds_all_overlaps_among_near_duplicate_items(spark, losses):
    rng = random.Random(3)
    variants = [words("ancestor", 22)]
    for _ in range(160):
        parent = rng.choice(variants)
        variants.append(
            [w if rng.random() > 0.1 else rng.choice("xyz") for w in parent]
        )
    texts = [" ".join(variant[rng.choice([0, 0, 5, 9]) :]) for variant in variants]
    expected = find_pairs_brute_force(texts[::2], texts[1::2])
    assert 300 < len(expected) < 3_000
    overlaps = find_overlaps(
        documents(spark, texts[::2]), table(spark, ITEM_SCHEMA, enumerate(texts[1::2]))
    )
    assert collect_distinct_pairs(overlaps) == expected


def test_matches_short_items_and_cjk_text(spark):
    items = [
        "What is the capital of Australia?",
        "澳大利亚的首都是哪一座城市？",
        "Yes",
        "猫です",
    ]
    texts = [
        *items,
        "他问：澳大利亚的首都是哪一个城市呢",
        "what is the capital of Austria",
        "Eyes",
    ]
    assert collect_overlaps(
        spark, texts, table(spark, ITEM_SCHEMA, enumerate(items))
    ) == [
        (0, 0, 0, 6, 1),
        (1, 1, 0, 13, 1),
        (2, 2, 0, 1, 1),
        (3, 3, 0, 3, 1),
        (4, 1, 2, 12, 1),
    ]


def test_finds_reformatted_passage_at_end_of_long_text(spark, benchmark):
    text = f"{'filler ' * 200_000}\n{ITEMS[6].title().replace(' ', ' | ')}"
    assert collect_overlaps(spark, [text], benchmark) == [(0, 6, 200_000, 16, 1)]


def test_duplicate_items_form_one_class_expanded_only_for_first_document(spark):
    duplicates_df = table(
        spark, ITEM_SCHEMA, [(item_id, ITEMS[5]) for item_id in (8, 5, 5, None)]
    )
    expected = [(*pair, 0, 16, 3) for pair in ((0, None), (0, 5), (0, 8), (1, 5))]
    assert collect_overlaps(spark, [ITEMS[5]] * 2, duplicates_df) == expected


def test_shared_passage_matches_every_item_containing_it(spark):
    shared = words("shared", 80)
    items = [(n, " ".join([*words(n, 20), *shared, *words(-n, 20)])) for n in (1, 2, 3)]
    overlaps = collect_overlaps(
        spark, [" ".join(shared[30:50])], table(spark, ITEM_SCHEMA, items)
    )
    assert overlaps == [(0, item_id, 0, 16, 3) for item_id in (1, 2, 3)]


def test_common_phrase_does_not_cause_all_pairs_comparison(spark, comparisons):
    def make_text_with_phrase(seed: object) -> str:
        return f"{prose((seed, 0), 12)} {prose('stock', 9)} {prose((seed, 1), 12)}"

    n = 300
    items = [make_text_with_phrase(("item", i)) for i in range(n)]
    df = documents(spark, [*items[:5], *map(make_text_with_phrase, range(5, n))])
    overlaps = find_overlaps(df, table(spark, ITEM_SCHEMA, enumerate(items)))
    assert comparisons[0] < n * n / 5
    assert collect_distinct_pairs(overlaps) == [(i, i) for i in range(5)]


def test_prompt_shared_by_all_items_and_documents_forms_one_class(spark, comparisons):
    n, prompt = 300, prose("prompt", 16)
    items_df = table(
        spark,
        ITEM_SCHEMA,
        [(i, f"{prompt} {prose(('item', i), 20)}") for i in range(n)],
    )
    overlaps = collect_overlaps(
        spark, [f"{prompt} {prose(i, 20)}" for i in range(n)], items_df
    )
    assert comparisons[0] < 20 * n
    assert len(overlaps) < 5 * n
    prompt_class_pairs = [row[:2] for row in overlaps if row[4] == n]
    assert prompt_class_pairs == sorted(
        {(0, i) for i in range(n)} | {(i, 0) for i in range(n)}
    )


def test_drops_only_rows_with_significant_overlap(spark, benchmark):
    clean = [(None, None), (None, prose(1)), (1, ""), (2, prose(2)), (2, prose(2))]
    clean += [(3, f"{prose(3)} {ITEMS[0]}")]
    contaminated = [(None, ITEMS[6]), (2, ITEMS[5]), (4, ITEMS[1]), (4, ITEMS[1])]
    contaminated += [(5, ITEMS[0]), (6, f"{prose(6)} {ITEMS[7]}")]
    df = with_clashing_columns(table(spark, DOCUMENT_SCHEMA, clean + contaminated))
    clean_df = drop_contaminated(df, with_clashing_columns(benchmark))
    assert clean_df.columns == df.columns
    assert collect_sorted(clean_df.select("doc_id", "text")) == clean


def test_empty_inputs_return_no_overlaps(spark, benchmark):
    assert (
        collect_overlaps(spark, [], benchmark)
        == collect_overlaps(spark, ITEMS, table(spark, ITEM_SCHEMA, []))
        == []
    )
