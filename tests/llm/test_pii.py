"""PII pseudonymisation tests. All numbers, addresses and secrets are synthetic or published examples."""

import re
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm import corpora
from upledger.llm import pii, pii_dates, queries
from upledger.llm.feistel import Permutation

SECRET = b"made up"
PERMUTATION = Permutation(SECRET)

MALTESE_IBAN = "MT84 MALT 0110 0001 2345 MTLC AST0 01S"
PII_SAMPLES = {
    "card": ["4111111111111111", "5500-0000-0000-0004", "3782 822463 10005"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", MALTESE_IBAN],
    "ssn": ["078-05-1120"],
    "ipv4": ["192.0.2.17", "10.0.0.255"],
    "phone": ["+1 (202) 555-0143", "202.555.0143", "+12025550143", "+44 20 7946 0958"],
    "email": ["Ann.Lee+42@mail.example.org", "x@y.de"],
    "date": ["1984-02-29", "2099/12/31", "01.01.1900", "07/04/1976", "25/12/1980"],
}


def pseudonym(text: str, permutation: Permutation = PERMUTATION) -> str:
    return pii.substitute_text(text, permutation)[0]


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


def passes_luhn(number: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in number[-2::-2])
    return sum(map(int, doubled + number[::-2])) % 10 == 0


@pytest.mark.parametrize("size", [2, 3, 10, 257, 1000])
def test_permutation_is_bijective_with_no_fixed_points(size):
    permuted = [PERMUTATION.of_number(value, size, "test") for value in range(size)]
    assert sorted(permuted) == list(range(size))
    assert all(output != value for value, output in enumerate(permuted))
    restored = [
        PERMUTATION.inverse().of_number(output, size, "test") for output in permuted
    ]
    assert restored == list(range(size))


@pytest.mark.parametrize(
    "kind, value", [(kind, v) for kind in PII_SAMPLES for v in PII_SAMPLES[kind]]
)
def test_pseudonym_is_distinct_valid_and_format_preserving(kind, value):
    text, spans = pii.substitute_text(f"é: {value}. {value}###", PERMUTATION)
    replacement = text[3 : 3 + len(value)]
    assert text == f"é: {replacement}. {replacement}###"
    assert spans[0] == {"kind": kind, "start": 3, "length": len(value)}
    assert replacement != value and shape(replacement) == shape(value)
    assert pseudonym(replacement, PERMUTATION.inverse()) == value
    assert pseudonym(value, Permutation(b"another")) != replacement


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112 DE88370400440532013000 666-12-3456 123-00-4567",
        "256.1.1.1 1.2.3.4.5 01.2.3.4 v1.2.3.4",
        "2023-02-29 13/13/2000 1492-10-12 April 31, 2020",
        "Version 2.0, 3.4111111111111111, 1234567890, id4111111111111111, @home, a@b",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert pii.substitute_text(text, PERMUTATION) == (text, [])


def test_pseudonyms_are_consistent_across_formats():
    def get_canonical_pseudonym(text: str) -> str:
        return re.sub(r"\W", "", pseudonym(text)).lower()

    assert get_canonical_pseudonym("4111 1111 1111 1111") == get_canonical_pseudonym(
        "4111111111111111"
    )
    assert get_canonical_pseudonym(
        "+1 (202) 555-0143"
    ) == "1" + get_canonical_pseudonym("202-555-0143")
    assert get_canonical_pseudonym("ANN@Example.org") == get_canonical_pseudonym(
        "ann@example.org"
    )


@given(st.dates(date(1900, 1, 1), date(2099, 12, 31)))
def test_date_pseudonym_is_consistent_across_formats(day):
    mapped = date.fromisoformat(pseudonym(f"{day}T10:30").removesuffix("T10:30"))
    assert pseudonym(f"{day:%d.%m.%Y}") == f"{mapped:%d.%m.%Y}"
    assert (
        pseudonym(f"{day:%B} {day.day}, {day.year}")
        == f"{mapped:%B} {mapped.day}, {mapped.year}"
    )


@given(st.dates(date(1900, 1, 1), date(2099, 12, 31)))
def test_date_pseudonym_preserves_locale_and_format(day):
    def format_variants(d: date) -> list[str]:
        suffixes = {1: "st", 21: "st", 31: "st", 2: "nd", 22: "nd", 3: "rd", 23: "rd"}
        ordinal = f"{d.day}{suffixes.get(d.day, 'th')}"
        return [
            f"{d:%B} {ordinal}, {d.year}",
            f"{ordinal} of {d:%B} {d.year}",
            f"{d.day}-{d:%B}-{d.year}".upper(),
            f"{d.day}. {pii_dates.GERMAN_MONTHS[d.month - 1]} {d.year}",
            f"{d.day} {pii_dates.FRENCH_MONTHS[d.month - 1]} {d.year}",
            f"{d.day} de {pii_dates.SPANISH_MONTHS[d.month - 1]} de {d.year}",
        ]

    mapped = date.fromisoformat(pseudonym(str(day)))
    assert [*map(pseudonym, format_variants(day))] == format_variants(mapped)
    assert pseudonym(f"{day:%d-%m-%Y}") == pseudonym(f"{day:%d/%m/%Y}").replace(
        "/", "-"
    )


def test_handles_abbreviated_months_and_french_ordinal():
    mapped = date.fromisoformat(pseudonym("1980-08-01"))
    assert pseudonym("01-Aug-1980") == f"{mapped:%d-%b-%Y}"
    assert pseudonym("1er août 1980") == pseudonym("1 août 1980") != "1 août 1980"


@pytest.mark.parametrize(
    "after", ["FROM", "50 EUR", "2024 PAID IN", "4111 1111 1111 1111"]
)
def test_detects_iban_regardless_of_trailing_text(after):
    iban = "BE68 5390 0754 7034"
    assert pseudonym(iban) != iban
    assert pseudonym(f"{iban} {after}") == f"{pseudonym(iban)} {pseudonym(after)}"


def test_detects_pii_in_file_names():
    assert (
        pseudonym("scan_078-05-1120_b.pdf") == f"scan_{pseudonym('078-05-1120')}_b.pdf"
    )


def test_adjacent_values_are_pseudonymised_independently():
    values = [
        "2020",
        "4111 1111 1111 1111",
        "+1 (202) 555-0143",
        "4111111111111111",
        "192.0.2.17",
    ]
    assert pseudonym(" ".join(values)) == " ".join(map(pseudonym, values))


@given(st.text("0123456789+-./()@ aT", max_size=40))
def test_text_changes_iff_a_span_is_reported(text):
    pseudonymised, spans = pii.substitute_text(text, PERMUTATION)
    assert (pseudonymised != text) == bool(spans)


def test_edge_case_rows_preserve_columns_and_round_trip(spark):
    pii_rows = [
        (200, corpora.prose(1, 40_000) + " 078-05-1120"),
        (None, "Call 202.555.0143"),
    ]
    docs = corpora.documents(spark, corpora.make_edge_case_rows() + pii_rows)
    pseudonymised_df = pii.pseudonymise(docs, SECRET)
    expected = corpora.make_edge_case_rows() + [
        (doc_id, pseudonym(text)) for doc_id, text in pii_rows
    ]
    assert (
        collect_sorted_rows(pseudonymised_df)
        == collect_sorted_rows(corpora.documents(spark, expected))
        != collect_sorted_rows(docs)
    )
    assert collect_sorted_rows(
        pii.restore(pseudonymised_df, SECRET)
    ) == collect_sorted_rows(docs)


def test_replaces_all_corpus_pii_and_preserves_other_text(spark, corpus_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d+\) \d+-\d+|\b\d{16}\b|\d+\.\d+\.\d+\.\d+"
    )
    with pytest.warns(UserWarning, match=queries.PII_SECRET_SETTING):
        rows = queries.pseudonymised_texts(spark, corpus_dir).collect()
    originals = corpora.read_rows(corpus_dir)
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in originals]
    for row, (_, text) in zip(rows, originals):
        matches = pii_pattern.findall(text or "")
        invalid_cards = [
            value for value in matches if value.isdigit() and not passes_luhn(value)
        ]
        assert [value for value in matches if value in row.text] == invalid_cards
        assert row.n_pseudonyms == len(matches) - len(invalid_cards)
        assert row.text == text or pii_pattern.split(row.text) == pii_pattern.split(
            text
        )
