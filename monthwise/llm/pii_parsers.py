"""Parsers that expand an anchor match into a candidate PII span and validate it.

Each parser takes ASCII-lowercased ``text``, the anchor's start (``at``) and exclusive end (``after``), and the end of
its previous candidate (``floor``). It returns None or a candidate, whose characters are consumed even if it is invalid.
"""

from collections.abc import Callable
from ipaddress import AddressValueError, IPv6Address
from string import ascii_lowercase, digits
from typing import NamedTuple

DIGITS = frozenset(digits)
ALPHANUMERIC = DIGITS | frozenset(ascii_lowercase)
EMAIL_LOCAL_CHARS = ALPHANUMERIC | frozenset("._%+-")
HOST_LABEL_CHARS = ALPHANUMERIC | frozenset("-")
PHONE_CHARS = DIGITS | frozenset(" ().-")
IPV6_CHARS = DIGITS | frozenset("abcdef:")
USER_INFO_CHARS = ALPHANUMERIC | frozenset("-._~%!$&'()*+,;=:")
URL_CHARS = USER_INFO_CHARS | frozenset("/?#@")
KEYWORD_SEPARATORS = frozenset(" \t:=#.")
OBFUSCATED_DOTS = (" [dot] ", " (dot) ", "[dot]", "(dot)", ".")
# Common URL path prefixes for user profile pages.
PROFILE_PATHS = (
    "/~",
    "/@",
    "/in/",
    "/u/",
    "/user/",
    "/users/",
    "/people/",
    "/profile/",
)
# Words indicating that a number before "street" or "road" is not a house number.
STREET_NAME_STOPWORDS = frozenset(
    "a an and at by down for in is of on per that the this to up was".split()
)


class Candidate(NamedTuple):
    start: int
    end: int
    valid: bool


Parser = Callable[[str, int, int, int], Candidate | None]


def email(text: str, at: int, after: int, floor: int) -> Candidate | None:
    """Parse an email address with a non-empty local part and at least two domain labels."""
    start = _skip_back(text, at, EMAIL_LOCAL_CHARS, floor)
    label_ends = _find_group_ends(text, after, HOST_LABEL_CHARS, ".")
    return (
        Candidate(start, label_ends[-1], True)
        if start < at and len(label_ends) > 1
        else None
    )


def masked_email(text: str, at: int, after: int, floor: int) -> Candidate | None:
    """Parse an email address obfuscated against crawlers, such as ``user [at] example [dot] com``."""
    start = _skip_back(text, at, EMAIL_LOCAL_CHARS, floor)
    label_ends = _find_group_ends(text, after, HOST_LABEL_CHARS, *OBFUSCATED_DOTS)
    return (
        Candidate(start, label_ends[-1], True)
        if start < at and len(label_ends) > 1
        else None
    )


def ipv4(text: str, at: int, after: int, floor: int) -> Candidate:
    """Parse an IPv4 address: four dot-separated octets, each at most 255."""
    ends = _find_group_ends(text, at, DIGITS, ".", limit=4)
    if len(ends) < 4:
        return Candidate(at, ends[0], False)
    octets = [octet.lstrip("0") or "0" for octet in text[at : ends[-1]].split(".")]
    return Candidate(
        at, ends[-1], all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    )


def ipv6(text: str, at: int, after: int, floor: int) -> Candidate:
    """Parse a well-formed IPv6 address with at least three groups, delimited by word boundaries."""
    start = _skip_back(text, at, IPV6_CHARS, floor)
    end = _skip(text, after, IPV6_CHARS)
    address = text[start:end]
    is_plausible = sum(map(bool, address.split(":"))) >= 3 and _has_word_boundaries(
        text, start, end
    )
    return Candidate(start, end, is_plausible and _is_ipv6(address))


def card(text: str, at: int, after: int, floor: int) -> Candidate:
    """Parse a Luhn-valid card number of 12 to 19 digits, optionally grouped by single spaces or hyphens."""
    end = _find_group_ends(text, at, DIGITS, " ", "-")[-1]
    number = _extract_digits(text[at:end])
    return Candidate(at, end, 12 <= len(number) <= 19 and _passes_luhn(number))


def phone(text: str, at: int, after: int, floor: int) -> Candidate:
    """Parse an international phone number: a plus sign and 9 to 15 digits with optional separators."""
    end = _find_phone_end(text, after)
    return Candidate(at, end, 9 <= len(_extract_digits(text[at:end])) <= 15)


def local_phone(text: str, at: int, after: int, floor: int) -> Candidate:
    """Parse a phone number of 7 to 15 digits with no country code, following a scheme or label such as ``tel:``."""
    start = _skip(text, after, KEYWORD_SEPARATORS)
    end = _find_phone_end(text, start)
    return Candidate(
        start,
        end,
        7 <= len(_extract_digits(text[start:end])) <= 15
        and _has_word_boundaries(text, at, end),
    )


def url_login(text: str, at: int, after: int, floor: int) -> Candidate | None:
    """Parse the ``user:password`` credentials between a URL's scheme and host."""
    end = _skip(text, after, USER_INFO_CHARS)
    return (
        Candidate(after, end, True)
        if text.startswith("@", end) and ":" in text[after:end]
        else None
    )


def profile_url(text: str, at: int, after: int, floor: int) -> Candidate | None:
    """Parse a user profile URL, excluding trailing sentence punctuation."""
    label_ends = _find_group_ends(text, after, HOST_LABEL_CHARS, ".")
    prefix = next(
        (
            path
            for path in PROFILE_PATHS
            if len(label_ends) > 1 and text.startswith(path, label_ends[-1])
        ),
        None,
    )
    if prefix is None:
        return None
    username_start = label_ends[-1] + len(prefix)
    end = _skip_back(
        text,
        _skip(text, username_start, URL_CHARS),
        URL_CHARS - ALPHANUMERIC - {"/"},
        username_start,
    )
    return Candidate(at, end, end > username_start)


def street_address(text: str, at: int, after: int, floor: int) -> Candidate | None:
    """Parse a house number of up to five digits, a street name of one to three words, and a street suffix."""
    *preceding_words, last_word = text[max(at - 80, floor) : at].split(" ")
    name_words = [last_word]
    while (
        preceding_words
        and len(name_words) <= 3
        and name_words[0].isalnum()
        and name_words[0] not in STREET_NAME_STOPWORDS
    ):
        end = at - len(" ".join(name_words)) - 1
        start = _skip_back(text, end, DIGITS | {".", ","}, floor)
        if text[start:end].isdigit():
            return Candidate(
                start,
                after,
                end - start <= 5 and _has_word_boundaries(text, start, after),
            )
        name_words.insert(0, preceding_words.pop())
    return None


def iban(text: str, at: int, after: int, floor: int) -> Candidate | None:
    """Parse an IBAN: the longest match of 15 to 34 characters after the keyword that passes the mod-97 check."""
    start = _skip(text, after, KEYWORD_SEPARATORS)
    if not (
        text[start : start + 2].isalpha() and text[start + 2 : start + 4].isdigit()
    ):
        return None
    lookahead = text[start : start + 43]
    for end in reversed(_find_group_ends(lookahead, 0, ALPHANUMERIC, " ")):
        code = lookahead[:end].replace(" ", "")
        if (
            15 <= len(code) <= 34
            and int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97
            == 1
        ):
            return Candidate(
                start, start + end, _has_word_boundaries(text, at, start + end)
            )
    return None


def social_security(text: str, at: int, after: int, floor: int) -> Candidate:
    """Parse a nine-digit SSN after the keyword and validate its area, group and serial numbers."""
    start, end, number = _parse_number_after_keyword(text, after, limit=3)
    is_issuable = (
        "000" < number[:3] < "900"
        and number[:3] != "666"
        and number[3:5] != "00"
        and number[5:] != "0000"
    )
    return Candidate(
        start,
        end,
        len(number) == 9 and is_issuable and _has_word_boundaries(text, at, end),
    )


def account(text: str, at: int, after: int, floor: int) -> Candidate:
    """Parse a bank account or routing number of 6 to 17 digits after the keyword."""
    start, end, number = _parse_number_after_keyword(text, after)
    return Candidate(
        start, end, 6 <= len(number) <= 17 and _has_word_boundaries(text, at, end)
    )


def _skip(text: str, at: int, allowed_chars: frozenset[str]) -> int:
    while at < len(text) and text[at] in allowed_chars:
        at += 1
    return at


def _skip_back(text: str, at: int, allowed_chars: frozenset[str], floor: int) -> int:
    while at > floor and text[at - 1] in allowed_chars:
        at -= 1
    return at


def _find_group_ends(
    text: str,
    at: int,
    allowed_chars: frozenset[str],
    *separators: str,
    limit: int | None = None,
) -> list[int]:
    """Return the end offsets of consecutive groups of ``allowed_chars`` delimited by single separators."""
    ends = []
    while len(ends) != limit and (end := _skip(text, at, allowed_chars)) > at:
        ends.append(end)
        at = end + next(
            (
                len(separator)
                for separator in separators
                if text.startswith(separator, end)
            ),
            0,
        )
    return ends


def _find_phone_end(text: str, at: int) -> int:
    return _skip_back(text, _skip(text, at, PHONE_CHARS), PHONE_CHARS - DIGITS, at)


def _parse_number_after_keyword(
    text: str, after: int, limit: int | None = None
) -> tuple[int, int, str]:
    start = _skip(text, after, KEYWORD_SEPARATORS)
    end = max(
        _find_group_ends(text, start, DIGITS, " ", "-", limit=limit), default=start
    )
    return start, end, _extract_digits(text[start:end])


def _extract_digits(text: str) -> str:
    return "".join(filter(DIGITS.__contains__, text))


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return not (
        text[max(start - 1, 0) : start].isalnum() or text[end : end + 1].isalnum()
    )


def _passes_luhn(number: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(number))
    )
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


def _is_ipv6(address: str) -> bool:
    try:
        IPv6Address(address)
    except AddressValueError:
        return False
    return True
