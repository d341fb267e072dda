"""Noisy labeling functions that vote on candidate spans. Each may abstain, and none is relied on in isolation."""

import ipaddress
import re
from typing import NamedTuple

from ledgerloom.llm.pii.gazetteer import CUE_WORDS, NON_PII_CUE_WORDS, Gazetteer
from ledgerloom.llm.pii.patterns import Span

PERSONAL, ABSTAIN, HARMLESS = 1, 0, -1

_CONTEXT_CHARS = 48
_CONTEXT_WORDS = 3
_WORD = re.compile(r"[^\W_]+")
_PRECEDING_LABEL = re.compile(r"([^\W_]+)[\"']?\s*(?:[:=.#]|is)?\s*[\"']?$")
_STRICT_FORMATS = {
    "national_id": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    "local_phone": re.compile(
        r"\([0-9]{3}\) ?[0-9]{3}[ -][0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}"
    ),
    "secret": re.compile(
        r"AKIA[A-Z0-9]{16}|(?:AIza|gh[opsu]_|glpat-|[sr]k[-_]|xox[abp]-).{16,}"
    ),
    "masked_email": re.compile(r".*[\[({<](?:at|AT)[\])}>].*"),
}


class Candidate(NamedTuple):
    """A candidate span's text and surrounding context. All words are lowercased."""

    kind: str
    value: str
    words: list[str]
    lead_in: str
    words_before: list[str]
    words_after: list[str]

    @classmethod
    def at(cls, text: str, span: Span) -> "Candidate":
        value = text[span.start : span.end]
        left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
        words_after = _WORD.findall(text[span.end : span.end + _CONTEXT_CHARS].lower())
        words_before = _WORD.findall(left_context)[-_CONTEXT_WORDS:]
        return cls(
            span.kind,
            value,
            _WORD.findall(value.lower()),
            left_context,
            words_before,
            words_after[:_CONTEXT_WORDS],
        )


def strict_format(candidate: Candidate, _: Gazetteer) -> int:
    """Regex rule: vote PII if the value exactly matches the standard format for its kind."""
    pattern = _STRICT_FORMATS.get(candidate.kind)
    return PERSONAL if pattern and pattern.fullmatch(candidate.value) else ABSTAIN


def well_formed(candidate: Candidate, _: Gazetteer) -> int:
    """Regex rule: vote on whether an IBAN has valid check digits or an IPv6 address parses."""
    if candidate.kind == "account" and re.match("[A-Z]", candidate.value):
        iban = candidate.value.replace(" ", "")
        numeric_iban = int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4]))
        return PERSONAL if numeric_iban % 97 == 1 else HARMLESS
    if candidate.kind == "ipv6":
        try:
            ipaddress.IPv6Address(candidate.value)
        except ValueError:
            return HARMLESS
        return PERSONAL
    return ABSTAIN


def placeholder(candidate: Candidate, _: Gazetteer) -> int:
    """Regex rule: vote non-PII for a long run of one character, or a secret containing "example"."""
    normalized_value = "".join(candidate.words)
    is_placeholder = (
        re.search(r"(.)\1{6}", normalized_value)
        or candidate.kind == "secret"
        and "example" in normalized_value
    )
    return HARMLESS if is_placeholder else ABSTAIN


def given_name(candidate: Candidate, gazetteer: Gazetteer) -> int:
    """Gazetteer rule: vote PII if a name starts with a known given name."""
    return (
        PERSONAL
        if candidate.kind == "name" and candidate.words[0] in gazetteer.given_names
        else ABSTAIN
    )


def family_name(candidate: Candidate, gazetteer: Gazetteer) -> int:
    """Gazetteer rule: vote PII if a name ends with a known family name."""
    return (
        PERSONAL
        if candidate.kind == "name" and candidate.words[-1] in gazetteer.family_names
        else ABSTAIN
    )


def known_part(candidate: Candidate, gazetteer: Gazetteer) -> int:
    """Gazetteer rule: vote on whether an address has a street type, or a masked email a known provider or domain."""
    if candidate.kind == "address":
        return (
            PERSONAL
            if any(
                word.endswith(tuple(gazetteer.street_words)) for word in candidate.words
            )
            else HARMLESS
        )
    if candidate.kind == "masked_email":
        return (
            HARMLESS
            if gazetteer.mail_words.isdisjoint(candidate.words[2:])
            else PERSONAL
        )
    return ABSTAIN


def impersonal_word(candidate: Candidate, gazetteer: Gazetteer) -> int:
    """Gazetteer rule: vote non-PII if a name or address contains an institution, heading or greeting word."""
    is_name_or_address = candidate.kind in ("name", "address")
    return (
        HARMLESS
        if is_name_or_address
        and not gazetteer.impersonal_words.isdisjoint(candidate.words)
        else ABSTAIN
    )


def cue_nearby(candidate: Candidate, _: Gazetteer) -> int:
    """Context rule: vote PII if the preceding few words include a cue word for this kind."""
    return (
        ABSTAIN
        if CUE_WORDS[candidate.kind].isdisjoint(candidate.words_before)
        else PERSONAL
    )


def introduced(candidate: Candidate, _: Gazetteer) -> int:
    """Context rule: vote by the directly preceding label or title, as in ``token = "…"``, ``Mrs. …`` or ``order #…``."""
    label_match = _PRECEDING_LABEL.search(candidate.lead_in)
    if label_match and label_match[1] in CUE_WORDS[candidate.kind]:
        return PERSONAL
    return HARMLESS if label_match and label_match[1] in NON_PII_CUE_WORDS else ABSTAIN


def harmless_cue_nearby(candidate: Candidate, _: Gazetteer) -> int:
    """Context rule: vote non-PII if the preceding few words indicate a version, order number or similar."""
    return ABSTAIN if NON_PII_CUE_WORDS.isdisjoint(candidate.words_before) else HARMLESS


LABELERS = (
    strict_format,
    well_formed,
    placeholder,
    given_name,
    family_name,
    known_part,
    impersonal_word,
    cue_nearby,
    introduced,
    harmless_cue_nearby,
)
