"""Detect PII and secrets in text."""

import re
from collections.abc import Iterator
from ipaddress import IPv6Address
from itertools import pairwise
from typing import NamedTuple

import regex

from barsmith.llm.privacy.names import GENDER_OF_NAME, PARTICLES, TITLES


class Mention(NamedTuple):
    """An entity mention from code point ``start`` to ``end``. ``kind`` and ``identity`` identify the entity."""

    start: int
    end: int
    kind: str
    identity: str


_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_HEX = "[0-9A-Fa-f]{1,4}"
# Eight groups, or three to seven with "::". Allowing fewer would also match scope operators in source code.
_IPV6 = rf"{_HEX}(?::{_HEX}){{7}}|(?={_HEX}(?:::?{_HEX}){{2,6}}(?!:*\w))(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}}"
_KEY_BODY = r"[A-Za-z0-9+/]{16,}=*(?:\r?\n[A-Za-z0-9+/=]+(?![^\r\n]))*"
_SECRET_NAME = r"(?i:password|passwd|secret|token|api[_-]?key)[\"']? ?[=:] ?[\"']?"
_NUMBER_START = r"(?<![\w+])(?<!\d\.)"
_CARD = r"\d{13,19}|\d{4}([ -])\d{4}\2\d{4}\2\d{4}|\d{4}[ -]\d{6}[ -]\d{5}"
# Trailing digit groups are matched only if they are not the start of a longer number.
_INTERNATIONAL_PHONE = (
    r"\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12}?(?![.-]?\d| \d{2,4}(?!\.?\d))"
)
_NATIONAL_PHONE = r"(?:\(\d{3}\) ?|\d{3}-)?\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4}"

# Each entry is an entity kind, a fast RE2 prefilter, and the full pattern, whose first group captures the entity.
# When matches overlap, the earlier entry takes precedence.
_FORMATS = (
    (
        "secret",
        "PRIVATE KEY-",
        rf"BEGIN [A-Z ]{{0,16}}PRIVATE KEY-----\s+({_KEY_BODY})",
    ),
    ("secret", r"://[^\s/@]*:[^\s/@]+@", r"://[^\s/:@]{0,64}:([^\s/@]+)@"),
    (
        "email",
        "@",
        r"(?<![\w.+-])(\w[\w.+-]{0,63}@(?:[^\W_][\w-]{0,62}\.){1,8}[^\W\d_]{2,24})(?!\w)",
    ),
    ("secret", "AKIA|ASIA", r"\b(?:AKIA|ASIA)([A-Z0-9]{16})\b"),
    (
        "secret",
        r"gh[pousr]_|sk-|xox[abp]-",
        r"\b(?:gh[pousr]_|sk-|xox[abp]-)([A-Za-z0-9][A-Za-z0-9_-]{19,})",
    ),
    ("secret", "eyJ", r"(?<![\w-])eyJ([\w-]{8,}\.[\w-]{8,}\.[\w-]{8,})"),
    ("secret", "Bearer ", r"\bBearer ([A-Za-z0-9_.~+/-]{19,}[A-Za-z0-9])"),
    ("secret", _SECRET_NAME, _SECRET_NAME + r"(?=[^\s\"']{0,64}\d)([^\s\"',;]{6,})"),
    (
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z0-9]{4}",
        r"\b([A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?)\b",
    ),
    (
        "ip",
        r"::[[:xdigit:]]|(?::[[:xdigit:]]+){7}",
        rf"(?<![\w:])({_IPV6})(?!:*\w|\.\d)",
    ),
    ("phone", r"\+\d", rf"{_NUMBER_START}({_INTERNATIONAL_PHONE})"),
    ("card", r"\d{4}[ -]?\d{4}", rf"{_NUMBER_START}({_CARD})\b"),
    ("national_id", r"\d-\d\d-\d", r"(?<![\w-])(\d{3}-\d\d-\d{4})(?![\w-])"),
    ("ip", r"\d\.\d+\.\d", rf"{_NUMBER_START}({_OCTET}(?:\.{_OCTET}){{3}})(?!\.?\d)"),
    ("phone", r"\d{3}[.-]\d{4}", rf"{_NUMBER_START}(?<!-)({_NATIONAL_PHONE})(?![\w-])"),
)
FORMATS = tuple(
    (kind, prefilter, re.compile(pattern)) for kind, prefilter, pattern in _FORMATS
)

_TITLE = "|".join(TITLES)
_GIVEN = "|".join(name.title() for name in GENDER_OF_NAME)
_PARTICLES = rf"(?:(?:{'|'.join(PARTICLES)}) ){{0,2}}"
NAME_HINT = rf"(?:(?:{_TITLE})\.?|{_GIVEN}) {_PARTICLES}\p{{Lu}}|[._][a-zA-Z]+\d*@"
_CAPITALIZED = r"\p{Lu}(?:\p{Ll}+|'\p{Lu}\p{Ll}+)(?:-?\p{Lu}\p{Ll}+)?"
_TITLED = rf"(?:(?:{_TITLE})\.? )"
_PART = (
    rf"(?:\p{{Lu}}\. ?){{0,3}}{_PARTICLES}(?!(?:{_TITLE})\b)(?P<part>{_CAPITALIZED})\b"
)
_PERSON = regex.compile(
    rf"\b(?:{_TITLED}{{0,3}}(?P<part>{_GIVEN}) |{_TITLED}{{1,3}}){_PART}(?: {_PART}){{0,2}}"
)
_MAILBOX = regex.compile(r"(?<![\w.])([a-zA-Z]{2,32})[._]([a-zA-Z]{2,32})\d*@\w")
_WORD = regex.compile(rf"\b(?:{_CAPITALIZED}|\p{{Lu}}{{2,}})\b")


def normalize_identity(kind: str, surface: str) -> str:
    """Return the canonical form: lowercase alphanumerics, or a whole lowercase email or IP. Secrets are unchanged."""
    if kind == "secret":
        return surface
    if kind == "ip" and ":" in surface:
        return IPv6Address(surface).compressed
    return "".join(
        char.lower()[0] for char in surface if char.isalnum() or kind in ("email", "ip")
    )


def find_formatted_mentions(
    text: str, kind: str, pattern: re.Pattern
) -> Iterator[Mention]:
    for match in pattern.finditer(text):
        yield Mention(*match.span(1), kind, normalize_identity(kind, match[1]))


def find_name_mentions(text: str) -> Iterator[Mention]:
    """Yield every occurrence of each part of a name that starts with a title or a known given name.

    Two adjacent words also count as a name if they match the local part of an email address in the text. Initials and
    particles are not treated as name parts.
    """
    name_parts = {
        part for match in _PERSON.finditer(text) for part in match.captures("part")
    }
    if email_names := {
        (given.title(), last.title()) for given, last in _MAILBOX.findall(text)
    }:
        bigrams = (
            (a[0], b[0])
            for a, b in pairwise(_WORD.finditer(text))
            if text[a.end() : b.start()] == " "
        )
        name_parts.update(*email_names.intersection(bigrams))
    name_parts |= {part.upper() for part in name_parts}
    for match in _WORD.finditer(text):
        if match[0] in name_parts:
            yield Mention(*match.span(), "name", normalize_identity("name", match[0]))


def remove_overlaps(mentions: list[Mention], text_length: int) -> Iterator[Mention]:
    """Yield non-overlapping mentions, giving precedence to those listed first."""
    covered = bytearray(text_length)
    for mention in mentions:
        if not any(covered[mention.start : mention.end]):
            covered[mention.start : mention.end] = b"\1" * (mention.end - mention.start)
            yield mention
