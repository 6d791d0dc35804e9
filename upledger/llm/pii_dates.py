"""Parse and pseudonymise dates written in English, German, French and Spanish."""

import re
from collections.abc import Sequence
from datetime import date, timedelta

from upledger.llm.feistel import Permutation

FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)

# Month names by language.
ENGLISH_MONTHS = (
    "January February March April May June July August September October November December"
).split()
GERMAN_MONTHS = (
    "Januar Februar März April Mai Juni Juli August September Oktober November Dezember"
).split()
FRENCH_MONTHS = (
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre"
).split()
SPANISH_MONTHS = (
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
).split()

_ENGLISH_MONTH_VARIANTS = [
    [case(name[:length]) for name in ENGLISH_MONTHS]
    for case in (str, str.upper)
    for length in (None, 3)
]
_ORDINAL_PATTERN = "(?P<ordinal>st|nd|rd|th)?"


class DateFormat:
    """A date format: a regex template and, for non-numeric months, the accepted month names.

    With ``either_order``, dates are parsed month-first unless the first field exceeds 12.
    """

    def __init__(
        self, template: str, *spellings: Sequence[str], either_order: bool = False
    ):
        self.spellings = spellings
        self.either_order = either_order
        month_pattern = (
            "|".join(name for months in spellings for name in months) or r"\d\d?"
        )
        fields = {"day": r"\d\d?", "month": month_pattern, "year": r"\d{4}"}
        groups = {name: f"(?P<{name}>{pattern})" for name, pattern in fields.items()}
        self.regex = re.compile(template.format(**groups), re.ASCII)


DATE_FORMATS = (
    DateFormat("{year}-{month}-{day}"),
    DateFormat("{year}/{month}/{day}"),
    DateFormat("{month}/{day}/{year}", either_order=True),
    DateFormat("{month}-{day}-{year}", either_order=True),
    DateFormat(r"{day}\.{month}\.{year}"),
    DateFormat(
        "{month} {day}" + _ORDINAL_PATTERN + ",? {year}", *_ENGLISH_MONTH_VARIANTS
    ),
    DateFormat(
        "{day}" + _ORDINAL_PATTERN + "(?: of)? {month},? {year}",
        *_ENGLISH_MONTH_VARIANTS,
    ),
    DateFormat("{day}-{month}-{year}", *_ENGLISH_MONTH_VARIANTS),
    DateFormat(r"{day}\. {month} {year}", GERMAN_MONTHS),
    DateFormat("{day}(?P<ordinal>er)? {month} {year}", FRENCH_MONTHS),
    DateFormat("{day} de {month} de {year}", SPANISH_MONTHS),
)
# Use non-capturing groups so these can be combined into one regex without duplicate group names.
PATTERNS = [re.sub(r"\?P<\w+>", "?:", fmt.regex.pattern) for fmt in DATE_FORMATS]


def calendar_date(text: str, permutation: Permutation) -> str | None:
    """Pseudonymise a date from 1900 to 2099 in one of the ``DATE_FORMATS``, keeping its language.

    A date parsed as day-first only because its day exceeds 12 maps to another such date, so the
    pseudonym is parsed in the same field order.
    """
    date_format = next(fmt for fmt in DATE_FORMATS if fmt.regex.fullmatch(text))
    match = date_format.regex.fullmatch(text)
    swapped = date_format.either_order and int(match["month"]) > 12
    day_field, month_field = ("month", "day") if swapped else ("day", "month")
    month_names = next(
        (names for names in date_format.spellings if match["month"] in names), None
    )
    month = (
        month_names.index(match["month"]) + 1
        if month_names
        else int(match[month_field])
    )
    try:
        value = date(int(match["year"]), month, int(match[day_field]))
    except ValueError:
        return None
    if not FIRST_DATE <= value <= LAST_DATE:
        return None
    value = _permute_day(value, permutation)
    while swapped and value.day <= 12:
        value = _permute_day(value, permutation)

    width = _infer_padding_width(match.group("day", "month"))
    fields = {
        "year": str(value.year),
        month_field: (
            month_names[value.month - 1] if month_names else f"{value.month:0{width}d}"
        ),
        day_field: f"{value.day:0{width}d}",
    }
    if ordinal := match.groupdict().get("ordinal"):
        fields["ordinal"] = _ordinal_suffix(value.day, like=ordinal)
    for name in sorted(fields, key=match.start, reverse=True):
        text = text[: match.start(name)] + fields[name] + text[match.end(name) :]
    return text


def _permute_day(value: date, permutation: Permutation) -> date:
    num_days = (LAST_DATE - FIRST_DATE).days + 1
    return FIRST_DATE + timedelta(
        permutation.of_number((value - FIRST_DATE).days, num_days, "date")
    )


def _infer_padding_width(fields: Sequence[str]) -> int:
    """Return a zero-padding width of 2, or 1 if the fields suggest an unpadded format."""
    looks_unpadded = any(len(field) == 1 or field.isalpha() for field in fields)
    return (
        1
        if looks_unpadded and not any(field.startswith("0") for field in fields)
        else 2
    )


def _ordinal_suffix(day: int, like: str) -> str:
    """Return the ordinal suffix in the language of ``like``. French has one only for day 1."""
    if like == "er":
        return "er" if day == 1 else ""
    return "th" if 11 <= day <= 13 else {1: "st", 2: "nd", 3: "rd"}.get(day % 10, "th")
