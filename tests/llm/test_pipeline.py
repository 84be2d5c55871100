"""Tests for the five pipeline stages on a synthetic corpus. A nonsense word marks toxic text."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.support import prose
from tests.support import make_arrow_table, collect_sorted

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, n_chars long, score string, row string, id long"
BENCHMARK_ITEM = prose("item", 30)
CLEAN_DOCS = {n: prose(n) for n in range(40)} | {40: None, 41: prose("long", 30_000)}
TOXIC_DOCS = {n: f"{prose(n)} zorgle" for n in range(100, 120)}
DUPLICATE_DOCS = {200: CLEAN_DOCS[3], 201: f"{CLEAN_DOCS[41]} and more", 202: ""}
CONTAMINATED_DOCS = {300: f"{prose(300)} {BENCHMARK_ITEM}"}
# The email address is synthetic.
PII_DOCS = {400: f"{prose(400)} ann@example.org"}


def write_corpus(
    corpus_dir: Path, texts: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    tables = {
        "documents": (
            DOCUMENT_SCHEMA,
            [(*row, None, None, "kept", "kept", 7) for row in texts],
        ),
        "labels": ("doc_id long, toxic int", labels),
        "benchmark": ("item_id long, text string", items),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(
            make_arrow_table(StructType.fromDDL(schema), rows),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Run the full pipeline and return the corpus directory, output directory and result."""
    texts = [
        *(
            CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS
        ).items(),
        (5, CLEAN_DOCS[5]),
    ]
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in (*range(40), *range(100, 115))
    ]
    corpus = write_corpus(
        tmp_path_factory.mktemp("corpus"), texts, labels, [(0, BENCHMARK_ITEM)]
    )
    output_dir = tmp_path_factory.mktemp("stages")
    return corpus, output_dir, corpus_pipeline.run(spark, corpus, str(output_dir))


def test_each_stage_drops_expected_rows_and_preserves_columns(finished):
    _, output_dir, _ = finished
    expected_by_stage = {
        "toxicity": CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS,
        "near_duplicates": CLEAN_DOCS | CONTAMINATED_DOCS | PII_DOCS,
        "decontamination": CLEAN_DOCS | PII_DOCS,
        "personal_data": CLEAN_DOCS | PII_DOCS,
    }
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        *expected_by_stage,
        "packing",
    ]
    for name, expected in expected_by_stage.items():
        stage_pdf = pd.read_parquet(*(output_dir / name).iterdir())
        assert sorted(stage_pdf.doc_id) == sorted(
            [*expected, *[5] * (name == "toxicity")]
        )
        assert list(stage_pdf.columns) == StructType.fromDDL(DOCUMENT_SCHEMA).names
        assert set(stage_pdf.score) == set(stage_pdf.row) == {"kept"}


def test_packed_sequences_contain_retained_documents_with_pii_masked(finished):
    texts = CLEAN_DOCS | {400: f"{prose(400)} [EMAIL]"}
    token_ids_by_doc = {doc_id: [] for doc_id in texts}
    for row in sorted(finished[2].collect()):
        token_ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert list(token_ids_by_doc.values()) == brute_force.token_ids(
        list(texts.values())
    )


def test_resumes_after_last_completed_stage(spark, finished, tmp_path, monkeypatch):
    calls = []

    def make_stage(name):
        def run_stage(spark, docs, sf_dir):
            calls.append(name)
            if calls == ["first", "second"]:
                raise RuntimeError("stopped on purpose")
            return docs.where("doc_id < 2").select("doc_id")

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    with pytest.raises(RuntimeError, match="on purpose"):
        corpus_pipeline.run(spark, finished[0], str(tmp_path))
    assert collect_sorted(corpus_pipeline.run(spark, finished[0], str(tmp_path))) == [
        (0,),
        (1,),
    ]
    assert calls == ["first", "second", "second"]


@pytest.mark.parametrize(
    ("changed", "first_redone"), [("documents", 0), ("labels", 0), ("benchmark", 2)]
)
def test_changed_input_invalidates_cached_stages(
    spark, tmp_path, monkeypatch, changed, first_redone
):
    calls = []
    names = [name for name, _ in corpus_pipeline.STAGES]
    stages = [
        (name, lambda _, docs, __, name=name: calls.append(name) or docs)
        for name in names
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    corpus = write_corpus(tmp_path, [(1, "a")], [(1, 0)], [(1, "b")])
    output_dir = tmp_path / "stages"
    corpus_pipeline.run(spark, corpus, str(output_dir))
    manifest = "".join(
        part.read_text() for part in output_dir.glob("toxicity/*/_inputs/*.json")
    )
    assert "documents.parquet" in manifest and "labels.parquet" in manifest

    path = tmp_path / f"{changed}.parquet"
    pq.write_table(pq.read_table(path).take([0, 0]), path)
    assert corpus_pipeline.run(spark, corpus, str(output_dir)).count() == 1 + (
        changed == "documents"
    )
    assert calls == names + names[first_redone:]


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).collect() == []
    )
