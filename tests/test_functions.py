"""Test scalar SQL expressions against plain Python reference results."""

import random
import re
from datetime import UTC, date, datetime, timedelta

import pytest

from bridgeflow.functions import abi, times
from bridgeflow.functions.literals import literal

BOUNDARY_VALUES = [
    0,
    1,
    2**63 - 1,
    2**63,
    2**64 - 1,
    2**64,
    10**38 - 1,
    10**38,
    2**128 - 1,
    2**256 - 1,
]
# Synthetic corrupted ABI words.
EMPTY_HEX_VALUES = [None, "", " ", "0x", " 0x "]
MALFORMED_HEX_VALUES = ["0x0x1", "0x 1", "1 2", "-1", "+1", "1\n", "1_0", "zz", "é"]


def parse_hex(text: str | None, limit: int) -> int | None:
    match = re.fullmatch(r" *(?:0x)?([0-9a-f]+) *", text or "")
    return value if match and (value := int(match[1], 16)) < limit else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_hex_parsing_returns_exact_value_or_null(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    numbers = BOUNDARY_VALUES + [
        random.Random(bits).getrandbits(bits) for bits in range(1, 140)
    ]
    hex_strings = [
        fmt.format(n) for n in numbers for fmt in ("{:064x}", "{:x}", " 0x{:x} ")
    ]
    hex_strings += EMPTY_HEX_VALUES + MALFORMED_HEX_VALUES
    parsed_df = spark.createDataFrame(
        [(text,) for text in hex_strings], "hex string"
    ).selectExpr(
        "hex", abi.amount("hex"), abi.hex_to_bigint("hex"), abi.low_integer("hex")
    )
    for text, amount, integer, low_integer in parsed_df.collect():
        assert amount == parse_hex(text, 10**38), text
        assert integer == parse_hex(text, 2**63), text
        assert low_integer == parse_hex(text and text[-16:], 2**63), text


SUNDAY_NIGHT = literal(datetime(2026, 9, 20, 23, 59, 59, 500_000, UTC))
MONDAY = literal(datetime(2026, 9, 21, 0, 0, 1, tzinfo=UTC))


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (abi.word_address(abi.word(1, "'0x12'")), "0x"),
        (abi.word_address(abi.word(0, "cast(NULL AS string)")), None),
        (abi.words(literal("0x" + "a" * 64 + "b\n")), ["a" * 64, "b\n"]),
        (abi.words("'0x'"), []),
        (abi.first_amount("array(NULL, 'zz', '1f', '20')"), 31),
        (abi.decimal_amount("'007'"), 7),
        (abi.decimal_amount(literal("9" * 38)), 10**38 - 1),
        (abi.decimal_amount(literal("1" + "0" * 38)), None),
        (abi.decimal_amount("'1e3'"), None),
        (times.utc_day(SUNDAY_NIGHT), date(2026, 9, 20)),
        (
            times.utc_day(literal(datetime(1969, 12, 31, 23, tzinfo=UTC))),
            date(1969, 12, 31),
        ),
        (times.week_start(SUNDAY_NIGHT), date(2026, 9, 14)),
        (times.week_start(MONDAY), date(2026, 9, 21)),
        (times.seconds_between(SUNDAY_NIGHT, MONDAY), 1),
        (times.seconds_between(MONDAY, SUNDAY_NIGHT), -1),
        (
            times.seconds_between(
                MONDAY, times.shift_timestamp(MONDAY, timedelta(days=7))
            ),
            7 * 86400,
        ),
        (literal("it's a \\ back'slash"), "it's a \\ back'slash"),
        (literal("${spark.app.name}"), "${spark.app.name}"),
    ],
    ids=lambda value: "",
)
def test_expression_returns_expected_value(spark, expression, expected):
    assert spark.range(1).selectExpr(expression).first()[0] == expected
