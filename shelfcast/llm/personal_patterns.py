"""Regex-based detection of fixed-format PII: email addresses, IP addresses, card and phone numbers."""

import re

Span = tuple[str, int, int]

# The email and IP patterns also match a bare run of their leading characters, which validation then discards. This
# finds the same addresses as a mandatory suffix would, without rescanning from every character of a long run.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


def _is_ip(match: re.Match) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
    return bool(match[1]) and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT.findall(match[0]))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: re.Match) -> bool:
    return 8 <= len(_DIGIT.findall(match[0])) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Return (kind, start, end) for each leftmost match that passes validation. Different kinds may overlap."""
    rules = [("email", _EMAIL, lambda match: match[1])] if "@" in text else []
    if _DIGIT.search(text):
        rules += [
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ]
    return [
        (kind, *match.span())
        for kind, regex, check in rules
        for match in regex.finditer(text)
        if check(match)
    ]
