"""Weak labelers that vote on a candidate span: 1 (PII), -1 (not PII) or 0 (abstain)."""

import re
from collections.abc import Callable, Iterable
from typing import NamedTuple, Self

_WORD = re.compile(r"[^\W_]+")
_CONTEXT_CHARACTERS = 60
_WORDS_BEFORE, _WORDS_AFTER = 4, 2


class Mention(NamedTuple):
    """A candidate span's ``text``, with its words and surrounding context words in lowercase."""

    text: str
    words: list[str]
    before: list[str]
    after: list[str]

    @classmethod
    def at(cls, text: str, start: int, end: int) -> Self:
        """Build the mention for the span ``text[start:end]`` of a document."""
        before = text[max(0, start - _CONTEXT_CHARACTERS) : start]
        after = text[end : end + _CONTEXT_CHARACTERS]
        return cls(
            text[start:end],
            _WORD.findall(text[start:end].lower()),
            _WORD.findall(before.lower())[-_WORDS_BEFORE:],
            _WORD.findall(after.lower())[:_WORDS_AFTER],
        )


Labeler = Callable[[Mention], int]


def by_regex(positive_pattern: str, harmless: str = "(?!)") -> Labeler:
    """Build a labeler that matches the full span against a positive and a negative regex."""
    match_positive = re.compile(positive_pattern).fullmatch
    match_negative = re.compile(harmless).fullmatch
    return lambda mention: (
        -1 if match_negative(mention.text) else int(bool(match_positive(mention.text)))
    )


def by_checksum(is_valid: Callable[[str], bool]) -> Labeler:
    """Build a labeler that validates the span's checksum and never abstains."""
    return lambda mention: 1 if is_valid(mention.text) else -1


def by_gazetteer(
    positive_words: str = "", harmless: str = "", part: slice = slice(None)
) -> Labeler:
    """Build a labeler that looks up the span's ``words[part]`` in positive and negative lists."""
    return _by_words(positive_words, harmless, lambda mention: mention.words[part])


def by_prefix(gazetteer: str) -> Labeler:
    """Build a labeler that votes positive if the span starts with a gazetteer entry."""
    prefixes = tuple(gazetteer.split())
    return lambda mention: int(mention.text.startswith(prefixes))


def by_context(positive_words: str, harmless: str = "") -> Labeler:
    """Build a labeler that looks up the span's context words in positive and negative lists."""
    return _by_words(
        positive_words, harmless, lambda mention: mention.before + mention.after
    )


def by_preceding_word(positive_words: str) -> Labeler:
    """Build a labeler that votes positive if the preceding word is in ``positive_words``."""
    return _by_words(positive_words, "", lambda mention: mention.before[-1:])


def _by_words(
    positive_words: str,
    negative_words: str,
    get_words: Callable[[Mention], Iterable[str]],
) -> Labeler:
    positive_set = frozenset(positive_words.split())
    negative_set = frozenset(negative_words.split())

    def vote(mention: Mention) -> int:
        words = get_words(mention)
        return (
            int(not positive_set.isdisjoint(words))
            if negative_set.isdisjoint(words)
            else -1
        )

    return vote
