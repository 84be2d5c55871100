"""Single-pass HTML tokenizer that emits tags and text nodes and tolerates malformed markup."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from html import unescape
from typing import NamedTuple

# Feature names for text tokens. Tag tokens use the tag itself, such as "<p>" or "</p>".
WORD, LINK_WORD = "word", "link word"
# Name of the synthetic element created for each non-blank text node.
TEXT = "#text"

# HTML tags grouped by behaviour.
PROSE_TAGS = frozenset(
    "a abbr b blockquote br cite code dd del dl dt em figcaption figure h1 h2 h3 h4 h5 h6 i img "
    "ins li mark ol p pre q s small span strong sub sup table tbody td th thead tr u ul wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
# Prefixes of CSS classes that describe an element's surrounding layout or its topic.
_MODIFIER_CLASS_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z) | [!?][^>]*+>?
      | (?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<slash>/?)(?P<name>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_NUMERIC_CHAR_REF = re.compile("&#0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Maximum words in an aria-label. Longer labels describe an element's content, not its role.
_LABEL_WORDS = 2


class Element(NamedTuple):
    """An HTML element with its ``parent`` index and the features declared by its start tag."""

    name: str
    parent: int
    declared: tuple[str, ...]


class Token(NamedTuple):
    """A tag, or a text node of ``count`` words. ``text`` is None for tags at a block boundary."""

    feature: str
    count: int
    text: str | None
    element: int


class Page:
    """An HTML page parsed into ``tokens``, excluding scripts, styles and comments.

    ``elements`` are indexed in document order, with a synthetic root at index 0.
    """

    def __init__(self, html: str) -> None:
        self.tokens: list[Token] = []
        self.elements = [Element("", 0, ("tag html",))]
        self._stack = [0]
        self._open = Counter()
        position = 0
        for match in _MARKUP.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            slash, name, attributes = match.group("slash", "name", "attributes")
            if slash:
                self._end_tag(name.lower())
            elif name:
                self._start_tag(name.lower(), attributes)
        self._add_text(html[position:])

    def totals(self, token_values: Iterable[tuple[Token, float]]) -> list[float]:
        """Sum the token values over each element's subtree."""
        totals = [0] * len(self.elements)
        for token, value in token_values:
            totals[token.element] += value
        for index in range(len(totals) - 1, 0, -1):
            totals[self.elements[index].parent] += totals[index]
        return totals

    def inherited(self, factors: Sequence[float]) -> list[float]:
        """Multiply each element's factor by the factors of all its ancestors."""
        products = list(factors)
        for index in range(1, len(products)):
            products[index] *= products[self.elements[index].parent]
        return products

    def _add_text(self, text: str) -> None:
        if text:
            text = _decode(text)
            count = len(text.split())
            element = self._add_element(TEXT, "") if count else self._stack[-1]
            self.tokens.append(
                Token(LINK_WORD if self._open["a"] else WORD, count, text, element)
            )

    def _start_tag(self, name: str, attributes: str) -> None:
        if self._open["p"] and name in _BLOCK_TAGS and name != "br":
            self._close("p")
        if name in _SIBLING_CLOSED_TAGS and self.elements[self._stack[-1]].name == name:
            self._close(name)
        # Classes on html and body describe the whole page; inside code they mark up syntax.
        skip_attributes = (
            name in ("html", "body") or self._open["pre"] or self._open["code"]
        )
        element = self._add_element(name, "" if skip_attributes else attributes)
        self.tokens.append(
            Token(f"<{name}>", 1, None if name in _BLOCK_TAGS else "", element)
        )
        if (
            name not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self._stack.append(element)
            self._open[name] += 1

    def _end_tag(self, name: str) -> None:
        element = self._close(name) if self._open[name] else self._stack[-1]
        self.tokens.append(
            Token(f"</{name}>", 1, None if name in _BLOCK_TAGS else "", element)
        )

    def _close(self, name: str) -> int:
        while True:
            closed = self._stack.pop()
            self._open[self.elements[closed].name] -= 1
            if self.elements[closed].name == name:
                return closed

    def _add_element(self, name: str, attributes: str) -> int:
        features = dict.fromkeys(_attribute_features(attributes)) if attributes else ()
        self.elements.append(Element(name, self._stack[-1], (f"tag {name}", *features)))
        return len(self.elements) - 1


def is_tag(feature: str) -> bool:
    """Return whether the feature represents a tag rather than text."""
    return feature[0] == "<"


def tokens_to_text(tokens: Iterable[Token]) -> str:
    """Render tokens as plain text with normalised whitespace and one line per block."""
    blocks = [[]]
    for token in tokens:
        if token.text is None:
            blocks.append([])
        else:
            blocks[-1].append(token.text)
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def _decode(text: str) -> str:
    """Unescape HTML entities, truncating decimal character references to eight digits.

    Eight digits already exceed the Unicode range, and Python rejects integers with several
    thousand digits.
    """
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _attribute_features(attributes: str) -> Iterator[str]:
    """Yield features for an element's visibility, role, ``data-*`` prefixes and label words."""
    values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    if is_hidden or _HIDDEN_STYLE.search(values.get("style", "")):
        yield "hidden"
    if values.get("role") in ("article", "main"):
        yield f"tag {values['role']}"
    yield from (
        f"data {key.split('-')[1]}" for key in values if key.startswith("data-")
    )
    labels = " ".join(
        values.get(key, "") for key in ("class", "id", "itemprop", "role")
    ).split()
    aria_words = values.get("aria-label", "").split()
    for label in labels + aria_words * (len(aria_words) <= _LABEL_WORDS):
        if not label.startswith(_MODIFIER_CLASS_PREFIXES) and (
            words := _NAME_WORD.findall(label)
        ):
            yield f"first {words[0].lower()}"
            yield from (f"name {word.lower()}" for word in words)
