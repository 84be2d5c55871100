"""Tests for CSV output, keyed tables and the shared storage folder."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from geopanel import storage
from geopanel.operators.schema import SchemaError
from geopanel.sources.csv_store import CsvStore, IncompleteOutputError
from geopanel.sources.keyed_table import KeyedTable
from geopanel.sources.schemas import DATE, DOUBLE, LONG, TEXT, record
from tests.support import (
    day,
    sort_rows,
    get_physical_plan,
    collect_sorted,
    count_scanned_rows,
    table,
)

# Synthetic names that cover CSV writer edge cases.
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "NA",
    "null",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
]
EDGE_CASE_NAMES += [
    "#hash",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "\ttab",
    "Ζώνη 北",
    "x" * 5000,
]
COUNTS_SCHEMA = record(k=TEXT, report_date=DATE, n=LONG)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    schema = record(name=TEXT, n=LONG, share=DOUBLE, on=DATE, last=TEXT)
    rows = [
        (name, 2**63 - 1 - i, 1e-7 / 3 + i, day(i), name)
        for i, name in enumerate(EDGE_CASE_NAMES)
    ]
    rows.append((None,) * 5)
    stored_df = CsvStore(spark, str(tmp_path)).write("odd", table(spark, schema, rows))
    assert collect_sorted(stored_df) == sort_rows(rows)


def test_empty_write_overwrites_existing_output(spark, tmp_path):
    store = CsvStore(spark, str(tmp_path))
    store.write("result", table(spark, COUNTS_SCHEMA, [("a", day(1), 1)]))
    assert store.write("result", table(spark, COUNTS_SCHEMA, [])).collect() == []


@pytest.mark.parametrize("as_csv", [False, True])
def test_failed_rerun_preserves_previous_output(spark, tmp_path, as_csv):
    def write(df):
        if as_csv:
            return CsvStore(spark, str(tmp_path)).write("result", df)
        return storage.write_table(df, str(tmp_path / "result"))

    def read_files(folder: Path) -> dict[str, bytes]:
        return {path.name: path.read_bytes() for path in folder.iterdir()}

    write(spark.range(3))
    original_files = read_files(tmp_path / "result")
    with pytest.raises(Exception, match="broken input"):
        write(spark.range(1).selectExpr("bigint(raise_error('broken input')) AS id"))
    assert collect_sorted(write(spark.range(1))) == [(0,)]
    assert (
        read_files(min((tmp_path / storage.SUPERSEDED_FOLDER).iterdir()))
        == original_files
    )


def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "result" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        CsvStore(spark, str(tmp_path)).write("result", spark.range(1))
    with pytest.raises(FileExistsError, match="notes.txt"):
        storage.write_table(spark.range(1), str(notes_path))
    assert notes_path.read_text() == "keep me"


def test_read_rejects_schema_mismatch_and_incomplete_output(spark, tmp_path):
    store = CsvStore(spark, str(tmp_path))
    store.write("result", table(spark, COUNTS_SCHEMA, [("a", day(1), 1)]))
    with pytest.raises(SchemaError, match="k,report_date,n"):
        store.read("result", record(other=TEXT, report_date=DATE, n=LONG))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.read("result", record(k=LONG, report_date=DATE, n=LONG)).collect()
    (tmp_path / "partial").mkdir()
    (tmp_path / "partial" / "part-0.csv").write_text("k,report_date,n\n")
    with pytest.raises(IncompleteOutputError):
        store.read("partial", COUNTS_SCHEMA)


def test_checkpoint_uses_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = storage.checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3
    assert Path(storage.resolve_output_folder(spark, None)).parent == checkpoint_dir


def test_scratch_table_is_deleted_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with storage.scratch_table(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
        assert list(checkpoint_dir.glob("scratch-*"))
    assert not list(checkpoint_dir.glob("scratch-*"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(cluster_session)


@pytest.fixture
def counts(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, ["k", "report_date"], "n > 0", fan_in=2
    )


def test_versioned_writes_update_and_delete_idempotently(spark, counts):
    assert (counts.read().collect(), counts.next_version()) == ([], 0)
    counts.upsert(
        0,
        table(
            spark, COUNTS_SCHEMA, [("a", day(1), 1), ("b", day(2), 2), (None, None, 3)]
        ),
    )
    for _ in range(2):
        counts.accumulate(
            1, table(spark, COUNTS_SCHEMA, [("b", day(2), -2), (None, None, 1)])
        )
    assert collect_sorted(counts.read()) == [(None, None, 4), ("a", day(1), 1)]
    assert collect_sorted(counts.signed_changes(1).select("k", F.expr("sign * n"))) == [
        (None, -3),
        (None, 4),
        ("b", -2),
    ]


def test_incomplete_version_is_ignored_and_rewritten(spark, counts, tmp_path):
    failed_attempt_dir = tmp_path / "versions=000000000-000000000" / "attempt=abc"
    failed_attempt_dir.mkdir(parents=True)
    (failed_attempt_dir / "part-0.parquet").write_text(
        "cut short, made up for the test"
    )
    assert (counts.read().collect(), counts.next_version()) == ([], 0)
    counts.upsert(0, table(spark, COUNTS_SCHEMA, [("a", day(1), 1)]))
    assert collect_sorted(counts.read()) == [("a", day(1), 1)]


def test_compaction_reduces_files_read_and_preserves_history_and_deletes(spark, counts):
    changes = [("a", 1), ("b", 2), ("a", 3), ("c", 4), ("b", 0), ("d", 6), ("a", 7)]
    for version, (key, n) in enumerate(changes):
        counts.upsert(version, table(spark, COUNTS_SCHEMA, [(key, day(1), n)]))
    assert len({Path(path).parent for path in counts.read().inputFiles()}) == 3
    assert collect_sorted(counts.read().select("k", "n")) == [
        ("a", 7),
        ("c", 4),
        ("d", 6),
    ]
    assert collect_sorted(counts.read(before=3).select("k", "n")) == [
        ("a", 3),
        ("b", 2),
    ]
    assert counts.next_version() == len(changes)


def test_upsert_rejects_version_gap(spark, counts):
    with pytest.raises(ValueError, match="lacks the version before 1"):
        counts.upsert(1, table(spark, COUNTS_SCHEMA, []))


def test_read_checks_few_success_markers_with_long_history(
    spark, tmp_path, monkeypatch
):
    n_versions = 3_000
    for span in (1, 16, 256):
        for start in range(0, n_versions - span + 1, span):
            folder = (
                tmp_path / f"versions={start:09d}-{start + span - 1:09d}" / "attempt=a"
            )
            folder.mkdir(parents=True)
            (folder / "_SUCCESS").touch()
    is_complete_spy = Mock(wraps=storage.is_complete)
    monkeypatch.setattr(storage, "is_complete", is_complete_spy)
    keyed_table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["k"])
    assert keyed_table.next_version() == n_versions
    assert keyed_table.read().collect() == []
    assert is_complete_spy.call_count < 100


def test_key_lookup_prunes_months_and_pushes_down_slot_filter(spark, counts):
    rows = [(key, day(n), 1) for key in "abc" for n in range(1, 100)]
    counts.upsert(0, table(spark, COUNTS_SCHEMA, rows))
    matched_df = counts.read(
        matching=table(spark, "k string, report_date date", [("b", day(40))])
    )
    assert collect_sorted(matched_df) == [("b", day(40), 1)]
    assert count_scanned_rows(matched_df) == 3 * 30
    assert "EqualTo(slot," in get_physical_plan(matched_df)
