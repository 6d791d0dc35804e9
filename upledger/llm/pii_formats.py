"""Detection patterns, validation and format-preserving permutation for each type of PII.

Each function takes a raw candidate and returns its pseudonym in the same layout, or None if the
candidate is invalid. Pseudonyms are themselves valid and depend only on the normalised value,
not on its separators, case or layout.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from string import ascii_lowercase, digits
from typing import NamedTuple

from upledger.llm import pii_dates
from upledger.llm.feistel import Permutation

# Valid area, group and serial numbers of a US social security number.
SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Valid IPv4 octet values, keyed by digit count.
OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

_ALPHANUMERIC_REGEX = re.compile("[A-Za-z0-9]")


def card(text: str, permutation: Permutation) -> str | None:
    """Pseudonymise a card number, keeping its network digit and recomputing the Luhn digit."""
    number = _extract_alphanumerics(text)
    if _luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute(number[1:-1], permutation, f"card/{number[0]}")
    return _apply_layout(text, payload + _luhn_check_digit(payload))


def iban(text: str, permutation: Permutation) -> str | None:
    """Pseudonymise an IBAN, keeping its country code and recomputing the check digits."""
    code = _extract_alphanumerics(text)
    country = code[:2]
    check_digits = code[2:4]
    account = code[4:]
    if len(account) < 11 or _iban_check_digits(country, account) != check_digits:
        return None
    account = _permute(account, permutation, f"iban/{country}")
    return _apply_layout(text, country + _iban_check_digits(country, account) + account)


def ssn(text: str, permutation: Permutation) -> str | None:
    parts = [int(part) for part in text.split("-")]
    if not _matches_alphabets(parts, SSN_PARTS):
        return None
    return "{:03d}-{:02d}-{:04d}".format(
        *permutation.of_symbols(parts, SSN_PARTS, "ssn")
    )


def ipv4(text: str, permutation: Permutation) -> str | None:
    """Pseudonymise an IPv4 address, preserving the digit count of each octet."""
    parts = text.split(".")
    octets = [int(part) for part in parts]
    alphabets = [OCTETS[len(part)] for part in parts]
    if not _matches_alphabets(octets, alphabets):
        return None
    return ".".join(map(str, permutation.of_symbols(octets, alphabets, "ipv4")))


def phone(text: str, permutation: Permutation) -> str | None:
    """Pseudonymise a phone number, keeping a North American prefix 1, or else the first two digits.

    Area codes and exchanges with a leading digit in the assigned range, 2 to 9, stay in that range.
    """
    number = _extract_alphanumerics(text)
    if not 8 <= len(number) <= 15:
        return None
    if text.startswith("+") and number[0] != "1":
        return _apply_layout(
            text, number[:2] + _permute(number[2:], permutation, f"phone/{number[:2]}")
        )
    alphabets = [digits] * 10
    for pos in (-10, -7):
        alphabets[pos] = digits[:2] if number[pos] in digits[:2] else digits[2:]
    national_number = permutation.of_symbols(number[-10:], alphabets, "phone/1")
    return _apply_layout(text, [*number[:-10], *national_number])


def email(text: str, permutation: Permutation) -> str | None:
    """Pseudonymise an address, keeping its top-level domain and mapping each host consistently."""
    local_part, _, domain = text.partition("@")
    host, _, tld = domain.rpartition(".")
    local_part = _apply_layout(
        local_part, _permute(_extract_alphanumerics(local_part), permutation, "mailbox")
    )
    host = _apply_layout(
        host, _permute(_extract_alphanumerics(host), permutation, "host")
    )
    return f"{local_part}@{host}.{tld}"


class PiiFormat(NamedTuple):
    pattern: str
    permute: Callable[[str, Permutation], str | None]


def _with_token_boundaries(*patterns: str) -> str:
    """Combine patterns into one that does not match inside a longer word or dotted number.

    Underscores count as word boundaries, as they do in file names.
    """
    return rf"(?<![A-Za-z\d])(?<!\d\.)(?:{'|'.join(patterns)})(?:(?=T\d\d:)|(?![A-Za-z\d]|\.\d))"


_EMAIL_LOCAL_PART_CHAR = r"[\wÀ-ÿ.%+-]"

# Order matters: when several formats match at the same position, the first one listed is tried.
FORMATS = {
    "email": PiiFormat(
        rf"(?<!{_EMAIL_LOCAL_PART_CHAR}){_EMAIL_LOCAL_PART_CHAR}{{1,64}}@(?:[A-Za-z0-9-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}",
        email,
    ),
    "iban": PiiFormat(
        _with_token_boundaries(
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
        ),
        iban,
    ),
    "card": PiiFormat(
        _with_token_boundaries(
            r"[1-9]\d{12,18}",
            r"[1-9]\d{3}(?:[ -]\d{4}){3}",
            r"3\d{3}[ -]\d{6}[ -]\d{4,5}",
        ),
        card,
    ),
    "ssn": PiiFormat(_with_token_boundaries(r"\d{3}-\d\d-\d{4}"), ssn),
    "ipv4": PiiFormat(_with_token_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), ipv4),
    "phone": PiiFormat(
        _with_token_boundaries(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
            r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}",
            r"\+[2-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ -]?\d){6,12}",
        ),
        phone,
    ),
    "date": PiiFormat(
        _with_token_boundaries(*pii_dates.PATTERNS), pii_dates.calendar_date
    ),
}


def _extract_alphanumerics(text: str) -> str:
    return "".join(_ALPHANUMERIC_REGEX.findall(text)).lower()


def _apply_layout(layout: str, symbols: Iterable[str]) -> str:
    """Replace the alphanumerics in ``layout`` with ``symbols``, preserving case and separators."""
    symbol_iter = iter(symbols)
    return _ALPHANUMERIC_REGEX.sub(
        lambda match: (
            next(symbol_iter).upper() if match[0].isupper() else next(symbol_iter)
        ),
        layout,
    )


def _permute(symbols: str, permutation: Permutation, tweak: str) -> str:
    alphabets = [digits if symbol.isdigit() else ascii_lowercase for symbol in symbols]
    return "".join(permutation.of_symbols(symbols, alphabets, tweak))


def _matches_alphabets(
    values: Sequence[int], alphabets: Sequence[Sequence[int]]
) -> bool:
    return all(value in alphabet for value, alphabet in zip(values, alphabets))


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - pos % 2) for pos, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
    return f"{98 - number % 97:02d}"
