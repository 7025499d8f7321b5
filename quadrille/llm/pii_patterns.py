"""Regex-based detection of structured PII: email and IP addresses, card and phone numbers."""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII span from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return all pattern matches, sorted by start offset and then by PATTERN_KINDS order.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is
    dropped, and its substrings are not retried. Runs in time linear in the text length.
    """
    spans = [
        *_find_emails(text),
        *_find_valid_matches("ip", _IP, _is_ip, text),
        *_find_valid_matches("card", _CARD, _is_card, text),
        *_find_valid_matches(
            "phone", _PHONE, lambda found: 9 <= len(_extract_digits(found)) <= 15, text
        ),
    ]
    return sorted(spans, key=lambda span: span.start)


def exclude_overlapping(existing: list[Span], candidates: list[Span]) -> list[Span]:
    """Return the ``candidates`` that do not overlap any span in ``existing``."""
    covered = (
        {i for span in existing for i in range(span.start, span.end)}
        if candidates
        else set()
    )
    return [
        span for span in candidates if covered.isdisjoint(range(span.start, span.end))
    ]


def luhn_sum(digits: str) -> int:
    """Compute the Luhn checksum, which is 0 for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by anchoring on the at sign; trying every start is quadratic on long words."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        min_start = max(min_start, text.rfind("@", min_start, domain.start()) + 1)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, min_start := domain.end())


def _find_valid_matches(
    kind: str, pattern: re.Pattern, is_valid: Callable[[str], bool], text: str
) -> Iterator[Span]:
    return (
        Span(kind, *match.span())
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )


def _extract_digits(found: str) -> str:
    return "".join(filter(str.isdigit, found))


def _is_ip(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)
    return 12 <= len(digits) <= 19 and luhn_sum(digits) == 0
