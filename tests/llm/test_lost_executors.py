"""Tests that executor loss does not change fitted models or written archives."""

import shutil

import pytest

from geopanel.llm import queries
from geopanel.llm.warc import writer
from geopanel.llm.warc.reader import read_archives
from tests.support import simulate_executor_loss, collect_sorted


@pytest.mark.parametrize(
    "query",
    [queries.page_main_text, queries.personal_data_spans, queries.archived_pages],
)
def test_query_tolerates_executor_loss_around_every_checkpoint(
    spark, corpus, request, query
):
    expected = collect_sorted(query(spark, corpus))
    request.getfixturevalue("losses")
    result = query(spark, corpus)
    simulate_executor_loss(spark)
    assert collect_sorted(result) == expected


def test_archive_write_is_idempotent_across_task_retries(spark, tmp_path, monkeypatch):
    original_write = writer._write_archive

    def write_with_retries(output_dir, level, batches):
        batches = list(batches)

        def yield_then_fail():
            yield from batches
            raise ConnectionError("lost on purpose")

        try:
            list(original_write(output_dir, level, yield_then_fail()))
        except ConnectionError:
            # A real retry has a new attempt number, so the failed attempt's file is orphaned.
            shutil.copy(*tmp_path.glob(".attempt-*"), tmp_path / ".attempt-dead")
        list(original_write(output_dir, level, iter(batches)))
        return original_write(output_dir, level, iter(batches))

    monkeypatch.setattr(writer, "_write_archive", write_with_retries)
    pages = spark.range(0, 50, 1, 1).selectExpr(
        "id AS page_id", "'' AS url", "string(id) AS html"
    )
    assert writer.write_archives(pages, str(tmp_path)) == 50
    assert (tmp_path / ".attempt-dead").exists()
    payloads = read_archives(spark, str(tmp_path)).selectExpr("int(string(payload))")
    assert collect_sorted(payloads) == list(zip(range(50)))
