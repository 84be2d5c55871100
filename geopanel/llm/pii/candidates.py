"""Extract candidate PII spans with their labeler votes and features."""

import re
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geopanel.llm.batches import as_objects
from geopanel.llm.pii.kinds import EntityType
from geopanel.llm.pii.labelers import Mention

_SHAPES = ((re.compile(r"[^\W\d]+"), "a"), (re.compile(r"\d+"), "9"))


class Candidate(NamedTuple):
    """A span given by code point offsets, with one vote per labeler of its entity type."""

    kind: EntityType
    start: int
    end: int
    votes: list[int]
    features: list[int]


def find_candidates(
    texts: pa.Array, entity_types: Sequence[EntityType]
) -> Iterator[list[Candidate]]:
    """Yield each text's candidates, ordered by entity type and then by start offset.

    A candidate of a learned type is skipped if base spans of earlier types fully cover it.
    """
    hints = {entity_type.hint for entity_type in entity_types}
    hint_matches = {
        hint: as_objects(pc.match_substring_regex(texts, hint)) for hint in hints
    }
    for row, has_match in enumerate(np.any(list(hint_matches.values()), axis=0)):
        matched_types = (
            [
                entity_type
                for entity_type in entity_types
                if hint_matches[entity_type.hint][row]
            ]
            if has_match
            else []
        )
        yield (
            list(_iter_text_candidates(texts[row].as_py(), matched_types))
            if matched_types
            else []
        )


def _iter_text_candidates(
    text: str, entity_types: Sequence[EntityType]
) -> Iterator[Candidate]:
    covered = np.zeros(len(text), bool)
    for entity_type in entity_types:
        for start, end in entity_type.find(text):
            if entity_type.is_base:
                covered[start:end] = True
            elif covered[start:end].all():
                continue
            mention = Mention.at(text, start, end)
            votes = [labeler(mention) for labeler in entity_type.labelers.values()]
            yield Candidate(
                entity_type, start, end, votes, _features(entity_type, mention, votes)
            )


def _features(
    entity_type: EntityType, mention: Mention, votes: Sequence[int]
) -> list[int]:
    """Return 31-bit feature hashes of the votes, shape, length and nearby words.

    The non-vote features let the model generalise beyond the labelers.
    """
    shape = mention.text
    for pattern, symbol in _SHAPES:
        shape = pattern.sub(symbol, shape)
    feature_names = [
        "any",
        f"shape {shape}",
        f"length {len(mention.text).bit_length()}",
        *(
            f"vote {labeler} {vote}"
            for labeler, vote in zip(entity_type.labelers, votes)
            if vote
        ),
        *(f"word {word}" for word in mention.words[:1] + mention.words[1:][-1:]),
        *(f"before {word}" for word in mention.before[-2:]),
        *(f"after {word}" for word in mention.after[:1]),
    ]
    return [
        zlib.crc32(f"{entity_type.name} {name}".encode()) >> 1 for name in feature_names
    ]
