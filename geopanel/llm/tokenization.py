"""Batch tokenization using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from geopanel.llm.batches import as_objects, slice_by_bytes

DEFAULT_VOCABULARY = "word_bpe_49k.json"
# A Python worker clears its word cache above this size, which is about 100 MB including token ids.
REMEMBERED_WORDS = 2_000_000

_ID_LISTS = pa.list_(pa.uint32())
_ENCODE_BATCH_BYTES = 64 << 10
_WHITE_SPACE_PROBE = " One  word's\tend,\n\n- 12 (näher)\r\x0b\x0c. "


def default_vocabulary_path() -> str:
    """Return the path of the default vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def make_shared_encoder(
    spark: SparkSession, vocabulary: str
) -> Callable[[pa.Array], pa.ListArray]:
    """Return an ``encode`` function for executors. Only the driver needs the vocabulary file."""
    # Workers reuse broadcast values across tasks, which also preserves the tokenizer's word cache.
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(vocabulary).read_text("utf-8")}
    )

    def encode(texts: pa.Array) -> pa.ListArray:
        if "tokenizer" not in broadcast.value:
            broadcast.value["tokenizer"] = BatchTokenizer(broadcast.value["definition"])
        return broadcast.value["tokenizer"].encode(texts)

    return encode


class BatchTokenizer:
    """A tokenizer that caches token ids per word when doing so does not change the output.

    Caching is safe if the tokenizer drops whitespace, so that no token spans two words. Otherwise
    each text is encoded in full.
    """

    def __init__(self, definition: str) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe_ids = self._encode_each(
            pa.array([_WHITE_SPACE_PROBE, *_WHITE_SPACE_PROBE.split()])
        )
        self._drops_white_space = probe_ids[:1].flatten() == probe_ids[1:].flatten()
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        if not self._drops_white_space:
            return self._encode_each(texts)
        words = pc.ascii_split_whitespace(texts)
        token_ids = self._look_up(words.flatten().cast(pa.string()))
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(words.offsets), token_ids.values
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        id_batches = []
        for batch_slice in slice_by_bytes(texts, _ENCODE_BATCH_BYTES):
            batch = as_objects(texts[batch_slice]).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LISTS)
            )
        return pa.concat_arrays(id_batches)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        encoded = words.dictionary_encode()
        # Probe the batch's dictionary with the cached words to keep the hash table small.
        codes = pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        new_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._ids = pa.concat_arrays([self._ids, self._encode_each(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices).take(encoded.indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], _ID_LISTS)
