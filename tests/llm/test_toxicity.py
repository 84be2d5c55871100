"""Tests for the toxicity classifier on synthetic sentences, with nonsense words as toxic terms."""

import numpy as np
import pyarrow as pa
import pytest

from geopanel.llm.toxicity.classifier import (
    THRESHOLD,
    drop_toxic,
    fit_toxicity,
    with_toxicity,
)
from geopanel.llm.toxicity.counterfactuals import swap_identities
from geopanel.llm.toxicity.features import count_features
from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import sort_rows, collect_sorted, table

TOXIC_WORDS = ["zorgle", "quibnax", "plonkish", "vexmuck", "grubzor", "snarfy"]


def scores(model, *texts: str) -> list[float]:
    return model.score(pa.array(texts)).to_pylist()


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which one identity group appears only in toxic examples."""
    toxic_texts = [
        f"{prose(n, 20)}. Those refugees are {TOXIC_WORDS[n % 6]}!" for n in range(60)
    ]
    groups = ["citizens", "people"]
    clean_texts = [
        f"{prose(-n, 20)}. Those {groups[n % 2]} are here." for n in range(140)
    ]
    labels = [(n, int(n < 60)) for n in range(202)] + [
        (0, 1),
        (None, 1),
        (5, None),
        (999, 1),
    ]
    docs_df = documents(spark, [*toxic_texts, *clean_texts, None, ""])
    return with_clashing_columns(docs_df), table(spark, LABEL_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def test_features_are_words_and_stems():
    counts, names = count_features(
        pa.array(["skipped", "ÜBEL, übel-an", "", "!! an"])[1:]
    )
    actual = zip(
        counts.rows.tolist(), names.take(counts.columns).to_pylist(), counts.values
    )
    assert sorted(actual) == [
        (0, "an", 1),
        (0, "übe*", 2),
        (0, "übel", 2),
        (0, "übel*", 2),
        (2, "an", 1),
    ]


def test_swaps_only_whole_word_identity_terms(spark):
    docs_df = documents(spark, ["Nothing here. He said he met the men!", None])
    assert collect_sorted(
        swap_identities(docs_df, [("he", "she"), ("men", "women")])
    ) == [
        (" he said he met the men", " he said he met the women"),
        (" he said he met the men", " she said she met the men"),
    ]


def test_counterfactual_penalty_reduces_identity_bias_and_still_detects_toxicity(
    biased, model
):
    neutral_text = "Those refugees are welcome."
    swapped_text = "Those citizens are welcome."
    assert (
        scores(fit_toxicity(*biased, counterfactual_weight=0), neutral_text)[0]
        > THRESHOLD
    )
    neutral_score, swapped_score = scores(model, neutral_text, swapped_text)
    assert neutral_score < THRESHOLD
    assert neutral_score == pytest.approx(swapped_score, abs=0.02)
    assert (
        min(scores(model, *(f"Those citizens are {word}." for word in TOXIC_WORDS)))
        > THRESHOLD
    )


def test_scores_match_dense_reference_model(spark, losses):
    rng = np.random.default_rng(5)
    groups = ["refugees", "citizens"]
    labels = (rng.random(150) < 0.3).astype(int)
    texts = [
        f"{prose(n, 6)} {groups[int(rng.random() < 0.8 - 0.7 * label)]}"
        f" {TOXIC_WORDS[n % 3] if rng.random() < 0.05 + 0.7 * label else 'here'}"
        f"{' pad' * 400 * (n % 9 == 0)}"
        for n, label in enumerate(labels)
    ]
    training_data = documents(spark, texts), table(
        spark, LABEL_SCHEMA, enumerate(labels.tolist())
    )
    model = fit_toxicity(*training_data, identity_terms=[groups], max_features=30)
    assert len(model.features) == 30

    swapped_texts = [
        text.replace(*(groups if groups[0] in text else groups[::-1])) for text in texts
    ]
    features = model.features.to_pylist()
    design, swapped_design = (
        brute_force.toxicity_design(batch, features) for batch in (texts, swapped_texts)
    )
    weights = brute_force.toxicity_weights(design, labels, design - swapped_design)
    assert scores(model, *texts) == pytest.approx(
        1 / (1 + np.exp(-design @ weights)), abs=1e-3
    )


def test_sentences_per_term_limits_counterfactuals(biased, model):
    assert (
        swap_identities(
            biased[0], [("refugees", "citizens")], sentences_per_term=2
        ).count()
        == 3
    )
    assert not np.allclose(
        fit_toxicity(*biased, sentences_per_term=1).weights, model.weights
    )


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    long_text = "Those people are here. " * 20_000
    clean_rows = [
        (None, None),
        (1, ""),
        (2, long_text),
        (3, prose("new")),
        (3, prose("new")),
    ]
    toxic_rows = [(None, "ZORGLE!!"), (4, f"{long_text} {' '.join(TOXIC_WORDS)}")]
    docs_df = with_clashing_columns(
        table(spark, DOCUMENT_SCHEMA, clean_rows + toxic_rows)
    )
    assert all(0 <= row.score <= 1 for row in with_toxicity(docs_df, model).collect())
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted(filtered_df.select("doc_id", "text")) == sort_rows(clean_rows)


@pytest.mark.parametrize("texts", [[], ["only toxic"]])
def test_scores_are_zero_when_a_class_is_missing(spark, texts):
    model = fit_toxicity(documents(spark, texts), table(spark, LABEL_SCHEMA, [(0, 1)]))
    assert scores(model, "only toxic", "") == [0, 0]
    assert with_toxicity(documents(spark, []), model).collect() == []


def test_learns_class_prior_when_texts_have_no_words(spark):
    labels_df = table(spark, LABEL_SCHEMA, [(0, 1), (1, 0), (2, 0), (3, 0)])
    model = fit_toxicity(documents(spark, [None, "!", "?", "."]), labels_df)
    assert scores(model, "anything") == pytest.approx([0.25], abs=0.02)
