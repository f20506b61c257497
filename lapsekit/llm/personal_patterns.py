"""Regex detection and validation of email addresses, IP addresses, card numbers and international phone numbers.

Matches are leftmost and do not overlap within a kind. A match that fails validation is dropped, and its substrings
are not retried. All searches run in linear time, even on long runs of letters or digits.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")
MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = re.sub("[ -]", "", match)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning back from each domain over the local part, stopping at the previous match."""
    min_start = 0
    for domain in DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` spans with end-exclusive code point offsets, ordered by ``KINDS``, then start."""
    spans = [("email", *span) for span in _find_emails(text)]
    for kind, pattern, is_valid in (
        ("ip", IP_PATTERN, _is_ip),
        ("card", CARD_PATTERN, _is_card),
        ("phone", PHONE_PATTERN, _is_phone),
    ):
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans
