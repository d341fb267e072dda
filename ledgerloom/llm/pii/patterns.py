"""Regex patterns for base spans, which are always treated as PII, and candidate spans, which the classifier scores.

Every search runs in linear time, even on a megabyte of consecutive digits or letters.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_DIGIT = re.compile(r"[0-9]")

_CAPITALISED = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}+"
_OBFUSCATED_AT = r"(?: ?[\[({<](?:at|AT)[\])}>] ?| AT | at )"
_OBFUSCATED_DOT = r"(?: ?[\[({<](?:dot|DOT)[\])}>] ?| DOT | dot )"
_OBFUSCATION_MARKER = re.compile(r"[\[({<](?:at|AT)[\])}>]|[\[({< ](?:dot|DOT)[\])}> ]")
_MASKED_EMAIL = re.compile(
    rf"(?<![\w.+-])[\w.+-]{{1,64}}+{_OBFUSCATED_AT}[\w-]{{1,63}}+(?:(?:\.|{_OBFUSCATED_DOT})[\w-]{{1,63}}+){{1,4}}"
)
_CAPITALISED_PAIR = re.compile(
    rf"\b({_CAPITALISED})(?=( {_CAPITALISED}(?:-{_CAPITALISED})?)\b)"
)
# Patterns that contain digits, by kind. Deliberately permissive: the labelers and classifier filter false positives.
_CANDIDATE_PATTERNS = {
    "national_id": re.compile(r"(?<![\w-])[0-9]{3}[- ]?[0-9]{2}[- ]?[0-9]{4}(?![\w-])"),
    "local_phone": re.compile(
        r"(?<![\w.+-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)?[0-9]{3,4}[ .-]?[0-9]{4}(?![\w-])"
    ),
    "account": re.compile(
        r"\b(?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?|[0-9](?:[ -]?[0-9]){11,18})\b"
    ),
    "birth_date": re.compile(
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b"
    ),
    "ipv6": re.compile(
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"
    ),
    "secret": re.compile(
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{16,}+={0,2}"
    ),
    "address": re.compile(
        rf"\b[0-9]{{1,5}}(?: {_CAPITALISED}){{2,3}}\b|\b{_CAPITALISED} [0-9]{{1,3}}[a-z]?\b(?![.,][0-9])"
    ),
}
CANDIDATE_KINDS = (*_CANDIDATE_PATTERNS, "masked_email", "name")
_KIND_RANK = {kind: rank for rank, kind in enumerate((*BASE_KINDS, *CANDIDATE_KINDS))}


class Span(NamedTuple):
    """A text range given by code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start offset, then by kind in the order of ``BASE_KINDS`` and ``CANDIDATE_KINDS``."""
    return sorted(spans, key=lambda span: (span.start, _KIND_RANK[span.kind]))


def find_base_spans(text: str) -> list[Span]:
    """Find emails, IPv4 addresses, card numbers and international phone numbers, sorted by start offset.

    Matches are leftmost and do not overlap within a kind. A match that fails validation is dropped without a retry:
    IPv4 octets must be at most 255, cards need 12 to 19 digits passing the Luhn check, and phones need 9 to 15 digits.
    """
    spans = list(_find_emails(text))
    if _DIGIT.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sort_spans(spans)


def find_candidate_spans(text: str, base_spans: list[Span]) -> list[Span]:
    """Find spans that match a candidate PII pattern and lie mostly outside ``base_spans``. Results may overlap."""
    spans = [
        Span("name", match.start(), match.end(2))
        for match in _CAPITALISED_PAIR.finditer(text)
    ]
    if _OBFUSCATION_MARKER.search(text):
        email_matches = _MASKED_EMAIL.finditer(text)
        spans += [
            Span("masked_email", *match.span())
            for match in email_matches
            if _OBFUSCATION_MARKER.search(match[0])
        ]
    if _DIGIT.search(text):
        spans += [
            Span(kind, *match.span())
            for kind, pattern in _CANDIDATE_PATTERNS.items()
            for match in pattern.finditer(text)
        ]
    coverage_mask = bytearray(len(text) if base_spans else 0)
    for span in base_spans:
        coverage_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    return [
        span
        for span in spans
        if 2 * coverage_mask.count(1, span.start, span.end) < span.end - span.start
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by matching the domain and extending left, since matching from the left takes quadratic time."""
    search_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        search_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _NOT_DIGITS.sub("", match)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )
    return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_NOT_DIGITS.sub("", match)) <= 15
