"""Rule-based detection of email addresses, IP addresses, card numbers and phone numbers.

Each rule finds the leftmost non-overlapping matches and drops those that fail validation, without
retrying a shorter match. All rules run in time linear in the text length.
"""

import re
import string
from collections.abc import Iterator

Spans = Iterator[tuple[int, int]]

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def emails(text: str) -> Spans:
    """Find email addresses, anchoring on ``@`` to avoid a quadratic scan of long words."""
    search_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start()


def ip_addresses(text: str) -> Spans:
    """Find IPv4 addresses: four dot-separated octets, each at most 255."""
    for match in _IP.finditer(text):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield match.span()


def cards(text: str) -> Spans:
    """Find Luhn-valid numbers of 16 to 19 digits, allowing single space or hyphen separators."""
    for match in _CARD.finditer(text):
        if 16 <= len(extract_digits(match[0])) <= 19 and passes_luhn(match[0]):
            yield match.span()


def phones(text: str) -> Spans:
    """Find international phone numbers of 8 to 15 digits."""
    return (
        match.span()
        for match in _PHONE.finditer(text)
        if 8 <= len(extract_digits(match[0])) <= 15
    )


def extract_digits(number: str) -> str:
    """Remove all non-digit characters from ``number``."""
    return re.sub("[^0-9]", "", number)


def passes_luhn(number: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    digits = [int(digit) for digit in reversed(extract_digits(number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0
