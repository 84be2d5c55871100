"""Tests for the compression-based quality classifier on synthetic high- and low-quality text."""

import pyarrow as pa
import pytest
import zstandard

from geopanel.llm.quality import fit_quality, with_quality
from geopanel.llm.sampling import balanced_sample, bounded_sample, sample_labelled_texts
from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    documents,
    prose,
    with_clashing_columns,
    words,
)
from tests.support import collect_sorted, table


def junk(seed: int, n: int = 60) -> str:
    return ["### ", " | "][seed % 2].join(words(seed, n)).upper()


@pytest.fixture(scope="module")
def model(spark):
    texts = [*map(prose, range(200)), *map(junk, range(100)), None, ""]
    labels = [(n, int(n < 200)) for n in range(302)] + [
        (0, 1),
        (None, 1),
        (5, None),
        (999, 0),
    ]
    docs_df = with_clashing_columns(documents(spark, texts))
    return fit_quality(
        docs_df, table(spark, LABEL_SCHEMA, labels), dictionary_bytes=4_096
    )


def test_classifies_unseen_texts(model):
    assert min(model.score(pa.array(map(prose, range(500, 550)))).to_pylist()) > 0.9
    assert max(model.score(pa.array(map(junk, range(500, 550)))).to_pylist()) < 0.1


def test_scores_match_zstandard_reference(spark, model):
    texts = [f"{prose(n, n)} {junk(n, 30 - n)}" for n in range(30)] + [
        "x",
        "é" * 300,
        junk(1, 2),
    ]
    scored_df = with_quality(documents(spark, texts), model)
    expected = [brute_force.quality(text, model) for text in texts]
    assert [score for _, _, score in collect_sorted(scored_df)] == pytest.approx(
        expected, rel=1e-9
    )


def test_short_or_repetitive_text_does_not_score_high(model):
    texts = [" \n", "x", f"{prose(900, 12)}\n" * 200]
    blank_score, letter_score, repeated_score = model.score(pa.array(texts)).to_pylist()
    assert blank_score == 0
    assert letter_score == pytest.approx(2 / 3, abs=0.01)
    assert repeated_score < 0.6


def test_respects_max_chunks_and_trains_on_small_sample(spark, losses):
    docs_df = documents(spark, [*map(prose, range(20)), *map(junk, range(20))])
    model = fit_quality(
        docs_df,
        table(spark, LABEL_SCHEMA, enumerate([1] * 20 + [0] * 20)),
        max_chunks=3,
    )
    for pair in model.pairs:
        assert zstandard.ZstdCompressionDict(pair.good).dict_id() != 0
        assert len(pair.good) <= 1_024
    prose_score, junk_score = model.score(pa.array([prose(77), junk(77)])).to_pylist()
    assert junk_score < 0.3 < 0.7 < prose_score


def test_scores_are_calibrated_with_uninformative_labels(spark):
    labels_df = table(spark, LABEL_SCHEMA, [(n, int(n % 4 > 0)) for n in range(600)])
    model = fit_quality(
        documents(spark, map(prose, range(600))), labels_df, dictionary_bytes=4_096
    )
    scores = model.score(pa.array(map(prose, range(600, 800)))).to_numpy()
    assert scores.mean() == pytest.approx(0.75, abs=0.03)
    assert scores.std() < 0.1


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    junk_with_prose_prefix = f"{prose(1, 2_000)} {junk(1, 50_000)}"
    rows = [
        (None, None),
        (1, ""),
        (2, junk_with_prose_prefix),
        *[(3, prose(2, 50_000))] * 2,
    ]
    docs_df = with_clashing_columns(table(spark, DOCUMENT_SCHEMA, rows))
    scored_df = with_quality(docs_df, model)
    assert scored_df.columns == docs_df.columns
    null, empty, mostly_junk, good, duplicate = (
        row[1] for row in collect_sorted(scored_df["doc_id", "score"])
    )
    assert null == empty == 0
    assert mostly_junk < 0.1 < 0.9 < good == duplicate


@pytest.mark.parametrize(("labels", "share"), [([], 1), ([0], 0), ([1, 1, 1, 0], 0.75)])
def test_falls_back_to_class_prior_with_too_few_examples(spark, labels, share):
    docs_df = documents(spark, map(prose, range(len(labels))))
    model = fit_quality(docs_df, table(spark, LABEL_SCHEMA, enumerate(labels)))
    assert model.score(pa.array(["any text", ""])).to_pylist() == pytest.approx(
        [share, 0]
    )
    assert with_quality(docs_df, model).count() == len(labels)


def test_samples_respect_size_limit_and_are_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        bounded_sample(spark.range(0, 9_000, 1, n), "id", 40) for n in (1, 5)
    )
    assert len(collect_sorted(single_partition_df)) == 40
    assert collect_sorted(single_partition_df) == collect_sorted(multi_partition_df)
    labels_df = table(spark, LABEL_SCHEMA, [(n, 1) for n in range(30)])
    assert (
        sample_labelled_texts(
            documents(spark, map(str, range(30))), labels_df, 10
        ).count()
        == 10
    )
    assert (
        sample_labelled_texts(documents(spark, ["copy"] * 30), labels_df, 10).count()
        == 1
    )


def test_balanced_sample_retains_all_rows_of_rare_strata(spark):
    df = spark.range(20_000).selectExpr(
        "id", "if(id < 5, 0, 1 + int(id % 10 = 0)) AS kind"
    )
    sample_df = balanced_sample(df, ["kind"], "id", 405)
    n_rare, n_majority, n_minority = (
        size for _, size in collect_sorted(sample_df.groupBy("kind").count())
    )
    assert (n_rare, n_majority + n_minority) == (5, 400)
    assert n_majority == pytest.approx(n_minority, rel=0.3)
