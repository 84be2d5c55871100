"""Tests for PII detection with rules and weak supervision. All test PII is synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geopanel.llm.pii.candidates import find_candidates
from geopanel.llm.pii.detection import (
    THRESHOLD,
    fit_span_model,
    mask_pii,
    with_pii_spans,
)
from geopanel.llm.pii.kinds import ENTITY_TYPES
from geopanel.llm.pii.label_model import aggregate_votes
from tests.llm import brute_force
from tests.llm.support import DOCUMENT_SCHEMA, documents, prose, with_clashing_columns
from tests.support import sort_rows, collect_sorted, table

FRAGMENTS = [
    *"@.-+ (_é",
    "a",
    "a@b.c",
    "1.2.3",
    "256",
    "007",
    "+49 30",
    "4111111111111111",
    "1234",
]
# All names, numbers and keys below are synthetic.
MASKING_CASES = {
    "Write to ann.lee@example.org 😀 from 192.0.2.7.": "Write to [EMAIL] 😀 from [IP].",
    "Pay by 4111 1111 1111 1111, or call +1 (202) 555-0143": "Pay by [CARD], or call [PHONE]",
    "From root@192.0.2.7 today": "From [EMAIL] today",
    "Dear John Smith, hello": "Dear [NAME], hello",
    "Dear Priya Raman, hello": "Dear [NAME], hello",
    "Mr. Kenji Watanabe said so": "Mr. [NAME] said so",
    "It was signed by Dr. Müller": "It was signed by Dr. [NAME]",
    "She lives at 12 Example Street now": "She lives at [ADDRESS] now",
    "My SSN is 123-45-6789.": "My SSN is [NATIONAL_ID].",
    "Please call (202) 555-0143 soon": "Please call [PHONE_NUMBER] soon",
    "+1 (202) 555-0143 192.0.2.7": "[PHONE_NUMBER] [IP]",
    f"With AKIA{'X' * 16} inside": "With [SECRET] inside",
    "Email ann [at] example [dot] org please": "Email [SPELLED_EMAIL] please",
    "Row 7 4111111111111111 ends": "Row 7 [CARD_NUMBER] ends",
    f'token = "{"0123456789abcdef" * 2}"': 'token = "[SECRET]"',
}
PII_FREE_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    f"See commit {'fedcba9876543210' * 2} of 2020-03-09",
    "Order 4111111111111112 and part 123-45-6789 from 999.1.1.1",
    "The Thomas Miller Foundation met in Green Valley",
    prose(1).title(),
]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{prose(n, n)}\n{text}"
        for text in (*MASKING_CASES, *PII_FREE_TEXTS)
        for n in range(6)
    ]
    return fit_span_model(with_clashing_columns(documents(spark, [None, "", *texts])))


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_regexes(text):
    (candidates,) = find_candidates(pa.array([text]), ENTITY_TYPES)
    spans = [
        (span.kind.name, span.start, span.end)
        for span in candidates
        if span.kind.is_base
    ]
    assert spans == brute_force.base_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "a@", "+1 ", "a-", "a dot "])
def test_repetitive_input_is_scanned_in_linear_time(unit):
    (candidates,) = find_candidates(
        pa.array([f"{unit * 100_000}.1.1.1, a@b.c"]), ENTITY_TYPES
    )
    assert "email" in {span.kind.name for span in candidates}


def test_recovers_reliabilities_without_ground_truth():
    rng = np.random.default_rng(3)
    true_reliabilities = np.array([0.95, 0.9, 0.85, 0.8, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(
        rng.random((50_000, 6)) < true_reliabilities, true_labels, -true_labels
    )
    votes *= rng.random(votes.shape) < 0.7
    consensus = aggregate_votes(*np.unique(votes, axis=0, return_counts=True))
    assert consensus.reliabilities == pytest.approx(true_reliabilities, abs=0.02)


@pytest.mark.parametrize("scale", [1, 1_000, 10**9])
def test_always_positive_labeler_does_not_dominate(scale):
    patterns = np.array([[1, 1], [1, 0], [1, -1]])
    counts = np.array([5, 30, 60]) * scale
    confirmed, unconfirmed, rejected = aggregate_votes(patterns, counts).soft_labels
    assert confirmed > THRESHOLD > unconfirmed > rejected


@pytest.mark.parametrize("counts", [(120, 110), (10**6, 300), (40, 10**8)])
def test_labelers_with_disjoint_coverage_both_yield_positive_labels(counts):
    consensus = aggregate_votes(np.array([[1, 1, 0], [1, 0, 1]]), np.array(counts))
    assert consensus.soft_labels.min() > THRESHOLD


def test_soft_labels_match_reference_expectation_maximisation():
    rng = np.random.default_rng(4)
    rates = np.array(
        [[[0.5, 0.4, 0.1], [0.3, 0.5, 0.2]] * 2, [[0.1, 0.2, 0.7], [0, 0.4, 0.6]] * 2]
    )
    draws = rng.random((3_000, 4, 1)) > rates[rng.binomial(1, 0.3, 3_000)].cumsum(
        axis=2
    )
    votes = draws.sum(axis=2) - 1
    patterns, first_indices, counts = np.unique(
        votes, axis=0, return_index=True, return_counts=True
    )
    # Scale up the counts so that the prior is negligible.
    soft_labels = aggregate_votes(patterns, counts * 10**6).soft_labels
    assert soft_labels == pytest.approx(
        brute_force.soft_labels(votes)[first_indices], abs=1e-3
    )


def test_outvoted_labeler_has_lower_reliability(model):
    assert model.reliabilities["address"]["gazetteer"] > 0.9
    assert (
        model.reliabilities["card_number"]["regex"]
        < model.reliabilities["card_number"]["check"]
    )


def test_masks_pii_and_preserves_other_data(spark, model):
    long_text = prose(2, 100_000)
    cases = {**MASKING_CASES, f"{long_text} a@b.c": f"{long_text} [EMAIL]"}
    rows = [
        (None, text, -1)
        for text in (None, "", *PII_FREE_TEXTS, *PII_FREE_TEXTS, *cases)
    ]
    source_df = with_clashing_columns(
        table(spark, f"{DOCUMENT_SCHEMA}, n_chars long", rows)
    )
    masked_df = mask_pii(source_df, model, length_column="n_chars")
    assert masked_df.dtypes == source_df.dtypes
    expected = [
        (
            (cases[text], len(cases[text]), "extra")
            if text in cases
            else (text, -1, "extra")
        )
        for _, text, _ in rows
    ]
    assert collect_sorted(masked_df.select("text", "n_chars", "masked")) == sort_rows(
        expected
    )


def test_spans_use_code_point_offsets_and_base_spans_bypass_threshold(spark, model):
    texts = [None, "😀 Dear John Smith, see version 127.0.0.1"]
    spans_df = with_pii_spans(with_clashing_columns(documents(spark, texts)), model)
    null_text_spans, (ip, name) = (row.spans for row in sorted(spans_df.collect()))
    assert (null_text_spans, ip[:4], name[:4]) == (
        [],
        ("ip", 31, 40, True),
        ("name", 7, 17, False),
    )
    assert ip.score < model.threshold <= name.score


def test_empty_training_data_falls_back_to_base_rules(spark):
    model = fit_span_model(documents(spark, []))
    (spans,) = model.spans(pa.array(["Dear John Smith, a@b.c"]))
    assert [span.kind for span in spans] == ["email"]
    assert mask_pii(documents(spark, []), model).collect() == []
