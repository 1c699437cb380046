"""Strict PII matching, candidate span generation and feature extraction.

Offsets are in code points, and end offsets are exclusive. Each pattern is tried only at the start of
a run of its leading characters, so matching takes linear time even on a very long word or number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone", "secret")

# Access key prefixes of well-known services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_",
    "xoxb-",
    "xoxp-",
)

# Context keywords that precede each PII kind, or non-PII numbers and codes ("other").
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to"),
    "ip": ("ip", "host", "server", "client", "address"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "tel",
        "phone",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "apikey",
        "api_key",
        "bearer",
    ),
    "other": (
        "order",
        "invoice",
        "isbn",
        "serial",
        "tracking",
        "version",
        "section",
        "commit",
    ),
}

# Prefilter in RE2 syntax: matches every text that any of the patterns below can match.
ANY_CANDIDATE = "|".join(
    [r"[0-9@=:]", r"(?i:[\[(]at[\])]|[\[( ]dot[\]) ])", *KEY_PREFIXES]
)

_STRICT_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
    ),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT_SIGN = re.compile(r"@|(?i:[\[(]at[\])]|[\[( ]dot[\]) ])")
_EMAIL_ADDRESS = re.compile(
    r"(?<![\w.%+-])(?=([\w.%+-]++(?: ?(?:@|[\[(]at[\])]) ?| at (?=[\w-]++ ?[\[( ]dot[\]) ]))"
    r"[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]++){1,8}))",
    re.IGNORECASE,
)
_NUMBER = re.compile(r"[+(]{0,2}[0-9](?:[()./-]{0,2}[0-9])*+\)?")
_IPV4_ADDRESS = re.compile(r"(?<![0-9])(?=([0-9]{1,3}(?:\.[0-9]{1,3}){3})(?![0-9]))")
_IPV6_ADDRESS = re.compile(
    r"(?<![\w:])[0-9a-fA-F]{0,4}(?::[0-9a-fA-F]{0,4}){2,7}(?![\w:])"
)
_ASSIGNED_VALUE = re.compile(r"""[=:] ?["']?([^\s"',;]{5,}[^\s"',;.])""")
_LONG_CODE = re.compile(r"(?<![\w/+-])[A-Za-z0-9_/+-]{16,}+(?!\w)")
_DIGITS = re.compile(r"[0-9]+")
_CUE = re.compile(
    "|".join(
        rf"(?<![a-z])(?P<{kind}>{'|'.join(words)})(?![a-z])"
        for kind, words in CUES.items()
    )
)

# Maximum consecutive numbers in one candidate, and the lookback window for context keywords.
_MAX_NUMBERS = 7
_MAX_CUE_DISTANCE = 24

_CHARACTER_CLASSES = {
    char: code for code, char in enumerate("\"'=:.,-/()+@#$%", start=4)
}


class Span(NamedTuple):
    """A PII span at ``text[start:end]``, where ``kind`` is one of ``KINDS``."""

    kind: str
    start: int
    end: int


def find_strict_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping strict matches of each kind that pass validation.

    These are plain email addresses, IPv4 addresses with octets up to 255, 16 to 19 digits that pass
    the Luhn check, and phone numbers of 8 to 15 digits after a plus sign.
    """
    for kind, pattern in _STRICT_PATTERNS.items():
        for match in pattern.finditer(text) if kind != "email" or "@" in text else ():
            if _is_valid(kind, _DIGITS.findall(match[0])):
                yield Span(kind, *match.span())


def find_candidate_spans(text: str) -> list[Span]:
    """Return all spans that match the permissive PII patterns. Candidates may overlap."""
    candidates = set(_numeric_spans(text))
    if _AT_SIGN.search(text):
        candidates.update(
            Span("email", *match.span(1)) for match in _EMAIL_ADDRESS.finditer(text)
        )
    if ":" in text:
        candidates.update(
            Span("ip", *match.span()) for match in _IPV6_ADDRESS.finditer(text)
        )
    candidates.update(
        Span("secret", *match.span(1)) for match in _ASSIGNED_VALUE.finditer(text)
    )
    for match in _LONG_CODE.finditer(text):
        if _DIGITS.search(match[0]) or match[0].startswith(KEY_PREFIXES):
            candidates.add(Span("secret", *match.span()))
    return sorted(candidates)


def features(text: str, span: Span) -> list[float]:
    """Return a candidate's feature vector: format features followed by context features."""
    value = text[span.start : span.end]
    groups = _DIGITS.findall(value)
    digits = "".join(groups)
    sizes = [len(group) for group in groups] or [0]
    before = text[max(span.start - _MAX_CUE_DISTANCE, 0) : span.start]
    after = text[span.end : span.end + _MAX_CUE_DISTANCE]
    cue_kind = next(
        reversed([match.lastgroup for match in _CUE.finditer(before.lower())]), None
    )
    return [
        *(span.kind == kind for kind in KINDS),
        *(
            len(value),
            len(digits),
            len(groups),
            sizes[0],
            sizes[-1],
            min(sizes),
            max(sizes),
        ),
        *(value.count(char) for char in " -./:(@"),
        value.count("(") == value.count(")"),
        len({char for char in " -./" if char in value}),
        sum(map(str.isalpha, value)) / len(value),
        sum(map(str.isupper, value)) / len(value),
        sum(char in "0123456789abcdef" for char in value) / len(value),
        value.rfind("+"),
        digits.startswith("0"),
        value[-2:].isalpha(),
        value.startswith(KEY_PREFIXES),
        13 <= len(digits) <= 19 and passes_luhn(digits),
        _is_valid("ip", groups),
        any(len(group) == 4 and "1900" <= group <= "2099" for group in groups),
        *map(_character_class, (before[-2:-1], before[-1:], after[:1], after[1:2])),
        *map(
            _count_digits, (before[:-1].rpartition(" ")[2], after[1:].partition(" ")[0])
        ),
        cue_kind == span.kind,
        cue_kind == "other",
    ]


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used for payment card numbers."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_valid(kind: str, groups: list[str]) -> bool:
    digits = "".join(groups)
    if kind == "ip":
        return all(
            (len(octet), octet) <= (3, "255")
            for octet in (g.lstrip("0") for g in groups)
        )
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def _numeric_spans(text: str) -> Iterator[Span]:
    """Yield IPv4 candidates and runs of numbers whose digit count fits a phone or card number."""
    window: list[tuple[int, int]] = []
    prev_end = 0
    for match in _NUMBER.finditer(text):
        start, end = match.span()
        yield from (
            Span("ip", *ip_match.span(1))
            for ip_match in _IPV4_ADDRESS.finditer(text, start, end)
        )
        if text[prev_end:start] != " ":
            window.clear()
        window = [(start, _count_digits(match[0])), *window[: _MAX_NUMBERS - 1]]
        prev_end, n_digits = end, 0
        for span_start, count in window:
            n_digits += count
            # Exclude outer parentheses with no match inside the number; they are sentence punctuation.
            span_end = end - (text[end - 1] == ")")
            span_start += (
                text[span_start] == "(" and text.find(")", span_start, span_end) < 0
            )
            if 7 <= n_digits <= 15:
                yield Span("phone", span_start, span_end)
            if 13 <= n_digits <= 19:
                yield Span("card", span_start, span_end)


def _count_digits(text: str) -> int:
    return sum(map(len, _DIGITS.findall(text)))


def _character_class(character: str) -> int:
    if character.isalnum():
        return 1 + character.isdigit()
    return _CHARACTER_CLASSES.get(character, 3 if character.strip() else 0)


FEATURE_COUNT = len(features("0", Span("card", 0, 1)))
