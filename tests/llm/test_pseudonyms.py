"""Pseudonyms preserve format and validity, and are one-to-one. All PII here is synthetic."""

import re
from datetime import datetime, timedelta
from ipaddress import ip_address

import pytest

from bridgeflow.llm import queries
from bridgeflow.llm.feistel import permute_digits
from bridgeflow.llm.pseudonyms import pseudonymize, restore
from tests.compare import get_executed_plan, values
from tests.llm.samples import (
    assert_preserves_extra_columns,
    documents,
    collect_ordered_by_doc_id,
    make_edge_case_rows,
    generate_text,
    make_documents,
)

SECRET = "made up for the test"

VALID_PII = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "3782-822463-10005",
        "4222222222222",
    ],
    "phone": ["+1 (212) 555-0142", "212.555.0142", "+44 20 7946 0958", "+442079460958"],
    "ssn": ["078-05-1120", "899-99-9999", "667-01-0001"],
    "ipv4": ["192.0.2.17", "255.255.0.10"],
    "iban": [
        "DE89 3704 0044 0532 0130 00",
        "DE89370400440532013000",
        "GB82WEST12345698765432",
    ],
    "date": ["2024-02-29", "29.02.2024", "02/29/2024", "1900/01/01", "31/12/2099"],
    "email": ["Jo.Doe+7@example.com", "réé.34@MAIL7.EXAMPLE.ORG"],
}
INVALID_PII = [
    "4111111111111112",
    "0.4111111111111111",
    "id4111111111111111",
    "666-12-3456",
    "123-00-4567",
    "192.0.2.256",
    "1.2.3.4.5",
    "01.2.3.4",
    "DE88370400440532013000",
    "2023-02-29",
    "1899-12-31",
    "Marbles 3, 2020",
    "version 2.0 of 1984 costs 1,000.50",
]


def shape(text: str) -> str:
    return re.sub(r"\d", "9", re.sub(r"[a-zà-þ]", "a", re.sub("[A-Z]", "A", text)))


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    originals = [value for examples in VALID_PII.values() for value in examples]
    originals += ["February 29, 2024", "29 Feb 2024"]
    pseudonymized = collect_ordered_by_doc_id(
        pseudonymize(make_documents(spark, originals), SECRET), "text"
    )
    return dict(zip(originals, pseudonymized, strict=True))


@pytest.mark.parametrize("kind", VALID_PII)
def test_changes_values_and_preserves_format(pseudonyms, kind):
    for value in VALID_PII[kind]:
        assert pseudonyms[value] != value and shape(pseudonyms[value]) == shape(value)


def test_pseudonyms_pass_format_validation(pseudonyms):
    for card in map(pseudonyms.get, VALID_PII["card"]):
        weighted = (
            int(n) * (1 + i % 2) for i, n in enumerate(reversed(extract_digits(card)))
        )
        assert sum(n // 10 + n % 10 for n in weighted) % 10 == 0
    for iban in (pseudonyms[value].replace(" ", "") for value in VALID_PII["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert all(ip_address(pseudonyms[address]) for address in VALID_PII["ipv4"])
    assert not any(
        re.search("^(000|666|9)|-00-|-0000", pseudonyms[n]) for n in VALID_PII["ssn"]
    )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    cards = VALID_PII["card"]
    phones = VALID_PII["phone"]
    ibans = VALID_PII["iban"]
    for left, right in (cards[:2], phones[:2], phones[2:], ibans[:2]):
        assert extract_digits(pseudonyms[left]).endswith(
            extract_digits(pseudonyms[right])
        )
    formats = ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %b %Y")
    leap_day = datetime(2024, 2, 29)
    assert (
        len({datetime.strptime(pseudonyms[leap_day.strftime(f)], f) for f in formats})
        == 1
    )


def test_replaces_only_valid_pii_with_key_dependent_pseudonyms(spark, pseudonyms):
    pii = [(kind, value) for kind in VALID_PII for value in VALID_PII[kind]]

    def build_text(pii_values) -> str:
        return f"{generate_text(1, 20_000)} {'; '.join(INVALID_PII)}!\n{' '.join(pii_values)}."

    docs = make_documents(spark, [build_text(value for _, value in pii)] * 2)
    for row in pseudonymize(docs, SECRET).collect():
        assert [tuple(f) for f in row.findings] == [
            (kind, pseudonyms[v]) for kind, v in pii
        ]
        assert row.text == build_text(pseudonyms[value] for _, value in pii)
    rekeyed, _ = collect_ordered_by_doc_id(
        pseudonymize(docs, "another"), "findings.pseudonym"
    )
    assert set(rekeyed).isdisjoint(pseudonyms.values())


def test_restore_recovers_original_text(spark):
    originals = [
        value
        for examples in VALID_PII.values()
        for value in examples
        if value != "31/12/2099"
    ]
    docs = documents(
        spark, [(1, "; ".join([*originals, *INVALID_PII])), *make_edge_case_rows()]
    )
    restored = restore(pseudonymize(docs, SECRET), SECRET)
    assert values(restored, "doc_id", "text") == values(docs, "doc_id", "text")
    assert sorted(restored.columns) == sorted(docs.columns)


def test_day_first_and_month_first_pseudonyms_parse_to_same_date(spark):
    def parse_date(date: str) -> datetime:
        return datetime.strptime(date, "%d/%m/%Y" if int(date[:2]) > 12 else "%m/%d/%Y")

    days = [datetime(2024, 1, 13) + timedelta(n) for n in range(19)]
    texts = [
        " ".join(day.strftime(f) for day in days) for f in ("%d/%m/%Y", "%m/%d/%Y")
    ]
    day_first, month_first = collect_ordered_by_doc_id(
        pseudonymize(make_documents(spark, texts), SECRET), "text"
    )
    assert list(map(parse_date, day_first.split())) == list(
        map(parse_date, month_first.split())
    )


def test_feistel_network_permutes_entire_domain(spark):
    domain = spark.range(7 * 10 * 26).selectExpr(
        "cast(array(id % 7, 5, id DIV 7 % 10, id DIV 70) AS array<int>) AS plain",
        "array(7, NULL, 10, 26) AS radices",
    )
    pairs = values(domain, "plain", permute_digits("plain", "radices", "'key'"))
    originals, permuted = zip(*pairs, strict=True)
    assert sorted(permuted) == sorted(originals)
    assert sum(a == b for a, b in zip(originals, permuted, strict=True)) < 10


def test_edge_case_rows_are_unchanged(spark):
    result = pseudonymize(
        documents(spark, make_edge_case_rows()).selectExpr("*", "1 AS findings"), SECRET
    )
    expected = sorted(
        ((doc_id, text, [], 0) for doc_id, text, _ in make_edge_case_rows()), key=repr
    )
    assert values(result, "doc_id", "text", "findings", "n_findings") == expected
    assert_preserves_extra_columns(result)
    assert pseudonymize(make_documents(spark, []), SECRET).isEmpty()


def test_query_plan_has_no_python_udf_or_shuffle(spark, data_dir):
    result = queries.pseudonymized_documents(spark, str(data_dir / "sf0.01"))
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))
    assert {("email",), ("ipv4",), ("phone",)} <= set(
        values(result, "explode(findings.kind)")
    )
