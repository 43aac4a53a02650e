"""Match well-formed email addresses, IP addresses, card numbers and international phone numbers.

Each kind is matched left to right without overlaps. A match that fails validation is dropped and
its substrings are not retried. All searches run in linear time, even on adversarial input.
"""

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


class Finding(NamedTuple):
    """A span of text containing PII, with offsets in code points."""

    kind: str
    start: int
    end: int


def sort_findings(findings: Iterable[Finding]) -> list[Finding]:
    """Sort findings by start offset, then by their order in ``KINDS``."""
    return sorted(
        findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
    )


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT.findall(match))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= len(_DIGIT.findall(match)) <= 15


_NUMBER_VALIDATORS = {
    "ip": (_IP, _is_ip),
    "card": (_CARD, _is_card),
    "phone": (_PHONE, _is_phone),
}


def is_false_positive(kind: str, text: str) -> bool:
    """Return whether ``text`` is all letters, or fits the ``kind`` pattern but fails validation."""
    pattern, is_valid = _NUMBER_VALIDATORS.get(kind, (None, None))
    return text.isalpha() or bool(
        pattern and pattern.fullmatch(text) and not is_valid(text)
    )


def _find_emails(text: str) -> Iterator[Finding]:
    """Find email addresses by matching each domain, then scanning back over the local part."""
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield Finding("email", start, domain.end())


def _find_numbers(text: str) -> Iterator[Finding]:
    if any(digit in text for digit in string.digits):
        for kind, (pattern, is_valid) in _NUMBER_VALIDATORS.items():
            valid_matches = (
                match for match in pattern.finditer(text) if is_valid(match[0])
            )
            yield from (Finding(kind, *match.span()) for match in valid_matches)


def match_patterns(text: str) -> list[Finding]:
    """Return all valid matches in sorted order. Matches of different kinds may overlap."""
    return sort_findings([*_find_emails(text), *_find_numbers(text)])
