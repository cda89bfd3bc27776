"""Local PII parsers. Each starts at an anchor, finds the boundaries of the nearby value and validates it."""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable
from typing import NamedTuple


class ParseResult(NamedTuple):
    """The span a parser consumed. The parser does not rescan it, even if it is invalid."""

    start: int
    end: int
    valid: bool = True


# Arguments: the text, the anchor's start and end, and the lowest offset the parser may scan back to.
Parser = Callable[[str, int, int, int], ParseResult | None]


class PiiRule(NamedTuple):
    """A detection rule: ``parse`` looks for a span of this ``kind`` at each occurrence of the lowercase ``anchors``."""

    kind: str
    anchors: tuple[str, ...]
    parse: Parser


_LOCAL_PART_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_CUE_SEPARATOR = r"(?i:\x20?(?:number|no|nr|id)\b)?(?:\x20is)?[\x20:#.=]{1,4}"
_IPV6 = re.compile(r"(?<![\w:])[0-9A-Fa-f]{4}(?::{1,2}[0-9A-Fa-f]{1,4}){1,7}(?!\w)")
_HOUSE_NUMBER_AND_STREET = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?:\x20(?:[A-Z][\w'.-]{0,20}|[0-9]{1,3}(?:st|nd|rd|th))){1,3}\Z"
)
_GERMAN_STREET_NAME = re.compile(r"\b[A-ZÄÖÜ][\w-]{1,40}\x20?\Z")
_HOUSE_NUMBER = re.compile(r"\x20[0-9]{1,4}[a-z]?\b")
_MAX_STREET_NAME_LENGTH = 80


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    if not 16 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << (index % 2), 10))
            for index, digit in enumerate(digits)
        )
        % 10
        == 0
    )


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        len(compact) >= 15
        and int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
        == 1
    )


def _is_social_security_number(value: str) -> bool:
    area, group, serial = re.split("[ -]", value)
    return "000" < area < "900" and area != "666" and group != "00" and serial != "0000"


def _make_anchored_parser(pattern: str, is_valid: Callable[[str], bool]) -> Parser:
    """Build a parser for values whose first character is the anchor."""
    regex = re.compile(pattern)

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        match = regex.match(text, start)
        return match and ParseResult(start, match.end(), is_valid(match[0]))

    return parse


def _make_cue_parser(
    pattern: str, is_valid: Callable[[str], bool] = bool, gap: str = _CUE_SEPARATOR
) -> Parser:
    """Build a parser for values that follow a cue word or URL scheme anchor."""
    regex = re.compile(f"{gap}({pattern})")

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        match = None if start and text[start - 1].isalnum() else regex.match(text, end)
        return match and ParseResult(*match.span(1), is_valid(match[1]))

    return parse


def _make_email_parser(domain_pattern: str) -> Parser:
    """Build a parser for email addresses, where the anchor separates the local part from the domain."""
    domain_regex = re.compile(domain_pattern)

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        span_start = start
        while span_start > floor and text[span_start - 1] in _LOCAL_PART_CHARACTERS:
            span_start -= 1
        domain_match = domain_regex.match(text, end) if span_start < start else None
        return domain_match and ParseResult(span_start, domain_match.end())

    return parse


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    span_start = start
    while (
        span_start > max(floor, start - 4) and text[span_start - 1] in string.hexdigits
    ):
        span_start -= 1
    match = _IPV6.match(text, span_start)
    if not match:
        return None
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return ParseResult(span_start, match.end(), False)
    return ParseResult(span_start, match.end(), bool(_extract_digits(match[0])))


def _parse_english_street(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    if text[end : end + 1].isalnum():
        return None
    match = _HOUSE_NUMBER_AND_STREET.search(
        text, max(floor, start - _MAX_STREET_NAME_LENGTH), start
    )
    return match and ParseResult(match.start(), end)


def _parse_german_street(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    number_match = _HOUSE_NUMBER.match(text, end)
    name_match = number_match and _GERMAN_STREET_NAME.search(
        text, max(floor, start - _MAX_STREET_NAME_LENGTH), start
    )
    return name_match and ParseResult(name_match.start(), number_match.end())


BASE_RULES = (
    PiiRule("email", ("@",), _make_email_parser(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")),
    PiiRule(
        "ip",
        tuple(string.digits),
        _make_anchored_parser(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", _is_ipv4),
    ),
    PiiRule(
        "card",
        tuple(string.digits),
        _make_anchored_parser(r"[0-9]+(?:[\x20-][0-9]+)*", _is_card_number),
    ),
    PiiRule(
        "phone", ("+",), _make_anchored_parser(r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone)
    ),
)

CUED_RULES = (
    PiiRule(
        "spelled_email",
        ("[at]", "(at)", " [at] ", " (at) "),
        _make_email_parser(
            r"[A-Za-z0-9-]+(?:(?:\.|\x20?[\[(](?i:dot)[\])]\x20?)[A-Za-z0-9-]+)+"
        ),
    ),
    PiiRule("ipv6", (":",), _parse_ipv6),
    PiiRule(
        "url_login",
        ("http://", "https://", "ftp://", "sftp://", "ssh://"),
        _make_cue_parser(r"[^\s/?#@]{1,256}(?=@)", gap=""),
    ),
    PiiRule(
        "local_phone",
        ("tel", "telephone", "phone", "mobile", "fax"),
        _make_cue_parser(r"\(?[0-9][\x20().0-9-]{5,22}[0-9](?![0-9])", _is_phone),
    ),
    PiiRule(
        "iban",
        ("iban",),
        _make_cue_parser(
            r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
            _is_iban,
        ),
    ),
    PiiRule(
        "ssn",
        ("ssn", "social security"),
        _make_cue_parser(
            r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}\b", _is_social_security_number
        ),
    ),
    PiiRule(
        "account",
        ("account", "acct", "konto", "compte", "cuenta"),
        _make_cue_parser(r"[0-9](?:-?[0-9]){5,19}\b"),
    ),
    PiiRule("passport", ("passport",), _make_cue_parser(r"[A-Z]{0,2}[0-9]{6,9}\b")),
    PiiRule(
        "street",
        (" street", " avenue", " road", " lane", " drive", " boulevard"),
        _parse_english_street,
    ),
    PiiRule("street", ("straße", "strasse", "gasse", "allee"), _parse_german_street),
)
