"""PII entity types, each with its candidate finder and labelers."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import regex

from geopanel.llm.pii.labelers import (
    Labeler,
    by_checksum,
    by_context,
    by_gazetteer,
    by_prefix,
    by_regex,
    by_preceding_word,
)
from geopanel.llm.pii.rules import (
    Spans,
    cards,
    emails,
    ip_addresses,
    passes_luhn,
    phones,
)


class EntityType(NamedTuple):
    """A PII entity type.

    ``find`` is a high-recall candidate finder that runs only on texts matching the RE2 prefilter
    ``hint``. If ``is_base`` is set, spans are reported regardless of the labelers' votes.
    """

    name: str
    hint: str
    find: Callable[[str], Spans]
    labelers: Mapping[str, Labeler]
    is_base: bool = False


def regex_finder(pattern: str) -> Callable[[str], Spans]:
    """Build a candidate finder that yields the spans matching ``pattern``."""
    compiled = regex.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


# Gazetteers: common English, French, German and Spanish names, keywords for other entities, and
# publicly documented country calling codes and API key prefixes.
_GIVEN_NAMES = (
    "alice andreas anna antonio barbara camille carlos carmen charles claire daniel david "
    "elizabeth emily emma francisco george hans isabel jacques james jane javier jean jennifer "
    "john josé juan julia jürgen karen klaus laura linda lucía luis maria marie maría mary "
    "michael michel nathalie olivia patricia paul peter petra pierre richard robert sabine sarah "
    "sophie stefan susan thomas ursula william wolfgang"
)
_FAMILY_NAMES = (
    "anderson becker bernard brown clark davis doe dubois dupont durand fernández fischer garcia "
    "garcía gonzález harris hoffmann jackson johnson jones lefebvre leroy lópez martin martínez "
    "meyer miller moore moreau müller pérez rodríguez schmidt schneider schulz smith sánchez "
    "taylor thompson wagner walker weber williams wilson"
)
_NON_PERSON_WORDS = (
    "agency airport avenue bank city college company county foundation hospital inc institute "
    "licence license ltd museum park public river road school software states street university"
)
_STREET_TYPES = "ave avenida avenue blvd boulevard calle court drive lane rd road rue square st street"
_MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail outlook proton yahoo"
_ROLE_ACCOUNTS = "admin info noreply postmaster sales support webmaster"
_CALLING_CODES = "+1 +7 +31 +32 +33 +34 +39 +41 +43 +44 +49 +52 +55 +61 +81 +86 +91"
_API_KEY_PREFIXES = "AIza AKIA gho_ ghp_ ghs_ glpat- sk- sk_ xoxb- xoxp-"

# Context words suggesting that a nearby number is not PII.
_NON_PII_CONTEXT_WORDS = (
    "build invoice isbn item order part release serial sku ticket version"
)

_MAIL_CONTEXT = by_context("contact correo courriel email mail reach write")
_CARD_CONTEXT = by_context(
    "amex card carte credit debit karte mastercard tarjeta visa", _NON_PII_CONTEXT_WORDS
)
_PHONE_CONTEXT = by_context(
    "call cell fax mobile phone tel telefon teléfono téléphone", _NON_PII_CONTEXT_WORDS
)
_CARD_ISSUER = by_regex(r"(?:4|5[1-5]|2[2-7]|3[47]|6011|65).*", r"(\d)(?:[ -]?\1)*")
_DIGIT = "[0-9]"
_AMERICAN_PHONE = r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
_CAPITALISED = r"\p{Lu}\p{Ll}{1,24}"
_TITLES = "Dr|Mr|Mrs|Ms|Prof"
_SENTENCE_STARTERS = "Ask|Call|Contact|Dear|Hello|Hi|Patient|Thanks|The"

BASE_ENTITY_TYPES = (
    EntityType(
        "email",
        "@",
        emails,
        {
            "regex": by_regex(
                r"[^@]{1,64}@.*\.[A-Za-z]{2,24}", r".*\.(?:gif|jpg|png|svg)"
            ),
            "gazetteer": by_gazetteer(_MAIL_PROVIDERS, _ROLE_ACCOUNTS),
            "context": _MAIL_CONTEXT,
        },
        is_base=True,
    ),
    EntityType(
        "ip",
        _DIGIT,
        ip_addresses,
        {
            "regex": by_regex(r".*\d\d.*", r"(?:0|127|255)\..*"),
            "context": by_context(
                "address client host ip login server", _NON_PII_CONTEXT_WORDS
            ),
        },
        is_base=True,
    ),
    EntityType(
        "card",
        _DIGIT,
        cards,
        {"regex": _CARD_ISSUER, "context": _CARD_CONTEXT},
        is_base=True,
    ),
    EntityType(
        "phone",
        _DIGIT,
        phones,
        {"regex": by_regex(r"\+[1-9].*", r"\+\d+\.\d+"), "context": _PHONE_CONTEXT},
        is_base=True,
    ),
)

LEARNED_ENTITY_TYPES = (
    EntityType(
        "spelled_email",
        r"(?i)[ \[(]dot[ \])]|[\[(]at[\])]",
        regex_finder(
            r"(?i)\b[\w.+-]{1,64}(?: at | ?[\[(]at[\])] ?)[\w-]{1,63}"
            r"(?:(?: dot | ?[\[(]dot[\])] ?|\.)[\w-]{1,63}){1,4}"
        ),
        {
            "regex": by_regex(
                r"(?i).*(?:[\[(]at[\])].*|dot\W+(?:com|de|edu|es|fr|net|org))"
            ),
            "gazetteer": by_gazetteer(
                f"{_MAIL_PROVIDERS} com edu net org", _ROLE_ACCOUNTS
            ),
            "context": _MAIL_CONTEXT,
        },
    ),
    EntityType(
        "card_number",
        _DIGIT,
        regex_finder(
            r"\b(?:(?:[0-9]{4}[ -]?){3}[0-9]{4}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})\b"
        ),
        {
            "regex": _CARD_ISSUER,
            "check": by_checksum(passes_luhn),
            "context": _CARD_CONTEXT,
        },
    ),
    EntityType(
        "national_id",
        _DIGIT,
        regex_finder(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        {
            "regex": by_regex(".*", r"(?:000|666|9..)-.*|.*-00-.*|.*-0000"),
            "abbreviation": by_context("itin ssn"),
            "context": by_context("security social taxpayer", _NON_PII_CONTEXT_WORDS),
        },
    ),
    EntityType(
        "phone_number",
        _DIGIT,
        regex_finder(
            rf"(?a)(?<![\w+.-])(?:\+\d{{1,3}} ?)?(?:{_AMERICAN_PHONE}"
            r"|(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])(?:[ .-]?\d){6,10})\b"
        ),
        {
            "regex": by_regex(
                rf"(?:\+1 ?)?{_AMERICAN_PHONE}|\(?0[1-9].*", r"\d{4}-\d\d-.*"
            ),
            "calling codes": by_prefix(_CALLING_CODES),
            "context": _PHONE_CONTEXT,
        },
    ),
    EntityType(
        "secret",
        "[0-9]|AKIA",
        regex_finder(
            r"(?a)(?<![\w-])(?=[\w-]{20})(?=AKIA|[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]+"
        ),
        {
            "regex": by_regex(r"(?:[a-z]+[_-])*[0-9A-Za-z]{20,}"),
            "key prefixes": by_prefix(_API_KEY_PREFIXES),
            "gazetteer": by_gazetteer(
                harmless="changeme dummy example placeholder your"
            ),
            "context": by_context(
                "apikey auth bearer key passwd password secret token",
                "checksum commit digest hash md5 revision sha sha1 sha256",
            ),
        },
    ),
    EntityType(
        "address",
        _DIGIT,
        regex_finder(rf"(?<![\w.])[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}\b"),
        {
            "regex": by_regex(
                r"[1-9]\d{0,3} \w+(?: \w+)? (?:Ave|Avenue|Lane|Rd|Road|Street)"
            ),
            "gazetteer": by_gazetteer(_STREET_TYPES),
            "context": by_context(
                "address apartment apt live lives moved resides ship suite"
            ),
        },
    ),
    EntityType(
        "name",
        rf"\p{{Lu}}\p{{Ll}}+ \p{{Lu}}|({_TITLES})\. ",
        regex_finder(
            rf"\b(?=\p{{Lu}})(?!(?:{_TITLES}|{_SENTENCE_STARTERS})\b)"
            rf"(?:{_CAPITALISED}(?: \p{{Lu}}\.)?(?: {_CAPITALISED}){{1,2}}"
            rf"|(?<=\b(?:{_TITLES})\.? ){_CAPITALISED})\b"
        ),
        {
            "regex": by_regex(r"\w+ \w\. \w+", r"(\w+)(?: \1)+"),
            "given names": by_gazetteer(_GIVEN_NAMES, part=slice(-1)),
            "family names": by_gazetteer(_FAMILY_NAMES, _NON_PERSON_WORDS),
            "form of address": by_preceding_word(
                "dear dr hello hi mr mrs ms prof thanks"
            ),
            "context": by_context(
                "dear dr mr mrs ms name patient prof said says signed wrote"
            ),
        },
    ),
)

ENTITY_TYPES = BASE_ENTITY_TYPES + LEARNED_ENTITY_TYPES
