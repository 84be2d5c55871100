"""Tests for batch tokenization against the plain tokenizer, and packing against brute force."""

import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geopanel.llm import tokenization
from geopanel.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_packing,
)
from geopanel.llm.tokenization import BatchTokenizer
from tests.llm import brute_force
from tests.llm.support import DOCUMENT_SCHEMA, documents, prose, with_clashing_columns
from tests.support import collect_sorted, table

EDGE_CASE_TEXTS = [
    "",
    " \n\t",
    "It's 12.5% OFF!!  Don't\r\nwait",
    "é ́x ΟΔΟΣ İ no break 北京　😀 \x00\x1c",
    "before<|endoftext|>after",
]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(file, monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_WORDS", 150)
    vocab_path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    tokenizer = BatchTokenizer(Path(vocab_path).read_text("utf-8"))
    for seed in range(5):
        texts = [prose(seed), *EDGE_CASE_TEXTS]
        encoded = tokenizer.encode(pa.array(["skipped", *texts])[1:]).to_pylist()
        assert [[*ids, 0] for ids in encoded] == brute_force.token_ids(
            texts, vocab_path
        )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_packing_plan_matches_piece_by_piece_packing(lengths):
    longest_first = sorted(lengths, reverse=True)
    spans = defaultdict(list)
    placed_ranks = []
    for first_rank, count, per_sequence, first_sequence, first_offset in plan_packing(
        Counter(lengths), 30
    ):
        for i in range(count):
            length = longest_first[first_rank + i - 1]
            spans[first_sequence + i // per_sequence].append(
                (first_offset + i % per_sequence * length, length)
            )
            placed_ranks.append(first_rank + i)
    assert sorted(placed_ranks) == list(range(1, len(lengths) + 1))
    assert sorted(spans) == list(range(len(spans)))
    for sequence_spans in map(sorted, spans.values()):
        assert [offset for offset, _ in sequence_spans] == [
            0,
            *map(sum, sequence_spans[:-1]),
        ]
    sequence_lengths = sorted(
        sum(max(sequence_spans)) for sequence_spans in spans.values()
    )
    assert sequence_lengths == brute_force.packed_sequence_lengths(lengths, 30)


def test_packing_plan_size_is_bounded_for_large_corpus():
    counts = np.random.default_rng(1).integers(10**6, 10**9, 2048).tolist()
    plan = plan_packing(dict(enumerate(counts, 1)), 2048)
    assert len(plan) < 50_000
    assert sum(placement.count for placement in plan) == sum(counts)


def test_documents_round_trip_through_packed_sequences(spark, losses):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(prose(n, n) for n in (5, 9, 14, 20, 5_000)),
    ]
    pieces = tokenize_and_split(
        with_clashing_columns(documents(spark, texts)), capacity=64
    )
    packed = pack_pieces(with_clashing_columns(pieces), capacity=64)
    assembled = assemble_sequences(packed).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }

    restored = [[] for _ in texts]
    rows = sorted(packed.collect())
    for row in rows:
        assert (row.start, row.pos) == (len(restored[row.doc_id]), "extra")
        assert row.start == 64 * row.piece
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert restored == brute_force.token_ids(texts)
    expected_lengths = brute_force.packed_sequence_lengths(
        [row.length for row in rows], 64
    )
    assert sorted(map(len, sequences.values())) == expected_lengths


def test_packs_duplicate_rows_and_null_ids_at_distinct_offsets(spark):
    df = table(spark, DOCUMENT_SCHEMA, [(1, "a"), (1, "a"), (None, "a")])
    packed = pack_pieces(tokenize_and_split(df)).select(
        "doc_id", "sequence_id", "offset"
    )
    assert collect_sorted(packed) == [(None, 0, 0), (1, 0, 2), (1, 0, 4)]


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(tokenize_and_split(documents(spark, []))).collect() == []


def test_rejects_piece_exceeding_sequence_capacity(spark):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_pieces(
            table(spark, "doc_id long, piece int, length long", [(1, 0, 9)]), capacity=8
        )
