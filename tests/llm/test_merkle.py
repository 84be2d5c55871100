"""Tests for Merkle manifests and proofs against trees built level by level, on synthetic rows."""

import pytest
from pyspark.sql import functions as F

from geopanel.llm import merkle
from geopanel.llm.merkle import (
    Manifest,
    build_manifest,
    root_from_proof,
    leaf_digest,
    with_proofs,
)
from geopanel.operators import skew
from tests.llm import brute_force
from tests.llm.support import prose, with_clashing_columns
from tests.support import collect_sorted, table

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
LANGS = ["en"] * 37 + ["é"] * 8 + ["Z"] * 2 + ["", "😀", "￮"]
ROWS = [(7 * n % 50 - 3, "web", lang, n, prose(n, 5)) for n, lang in enumerate(LANGS)]
EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (60, "", None, 0, ""),
    (60, "-", None, -1, prose("long", 200_000)),
    *[(61, "copy", "en", 1, "x")] * 9,
]


def collect_proofs(manifest: Manifest, requests_df=None) -> list[tuple]:
    proofs_df = with_proofs(manifest, requests_df or manifest.leaves)
    proofs_df = proofs_df.withColumn(
        "root", root_from_proof(F.col("leaf"), F.col("proof"))
    )
    rows = sorted(proofs_df.collect(), key=lambda row: (row.tree, row.rank))
    assert {row.root for row in rows} <= {manifest.root}
    return [
        (row.row.doc_id, row.leaf, row.subroot, list(map(tuple, row.proof)))
        for row in rows
    ]


@pytest.mark.parametrize(("arity", "page_width"), [(2, 128), (2, 4), (3, 2)])
def test_roots_and_proofs_match_brute_force(spark, monkeypatch, arity, page_width):
    monkeypatch.setattr(merkle, "PAGE_WIDTH", page_width)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", page_width)
    df = with_clashing_columns(table(spark, DOCUMENT_SCHEMA, ROWS + EDGE_CASE_ROWS))
    manifest = build_manifest(df, arity=arity)
    assert (manifest.root, collect_proofs(manifest)) == brute_force.merkle_manifest(
        ROWS + EDGE_CASE_ROWS, arity
    )
    records = collect_sorted(manifest.records())
    assert all(digest == brute_force.sha256(*children) for digest, children in records)


def test_reloaded_manifest_returns_proofs_for_requested_leaves(spark, tmp_path, losses):
    build_manifest(table(spark, DOCUMENT_SCHEMA, ROWS)).write(str(tmp_path))
    manifest = Manifest.read(spark, str(tmp_path))
    leaf_df = manifest.leaves.filter("row.doc_id = 11")
    invalid_rank_dfs = [
        leaf_df.withColumn("rank", F.lit(rank).cast("long"))
        for rank in (None, -1, 37, 999)
    ]
    requests_df = leaf_df.union(leaf_df)
    for invalid_df in invalid_rank_dfs:
        requests_df = requests_df.union(invalid_df)
    expected = [row for row in brute_force.merkle_manifest(ROWS)[1] if row[0] == 11]
    assert (
        collect_proofs(manifest, requests_df.withColumn("digest", F.lit(0)))
        == expected * 2
    )


def test_modified_rows_fail_proof_verification(spark):
    manifest = build_manifest(
        table(spark, DOCUMENT_SCHEMA, ROWS), keep=merkle.FIELDS[1:]
    )
    proofs_df = with_proofs(manifest, manifest.leaves).select("row.*", "proof")
    changes = {
        "text": F.expr("if(doc_id = 1, text || ' ', text)"),
        "source": F.expr("if(doc_id = 2, NULL, source)"),
    }
    root_mismatch = root_from_proof(leaf_digest(), F.col("proof")) != manifest.root
    assert collect_sorted(
        proofs_df.withColumns(changes).filter(root_mismatch).select("doc_id")
    ) == [(1,), (2,)]


def test_root_is_leaf_for_single_row_and_none_for_empty_input(spark):
    single_row_manifest = build_manifest(table(spark, DOCUMENT_SCHEMA, ROWS[:1]))
    leaf = brute_force.leaf(*ROWS[0])
    assert (single_row_manifest.root, collect_proofs(single_row_manifest)) == (
        leaf,
        [(-3, leaf, leaf, [])],
    )
    empty_manifest = build_manifest(table(spark, DOCUMENT_SCHEMA, []))
    assert (empty_manifest.root, collect_proofs(empty_manifest)) == (None, [])
