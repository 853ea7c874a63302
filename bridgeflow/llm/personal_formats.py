"""PII formats and the rules to detect, validate, parse and render each one."""

from dataclasses import dataclass
from string import ascii_lowercase, digits

from bridgeflow.functions.literals import literal
from bridgeflow.llm.expressions import let
from bridgeflow.llm.feistel import MAX_PLACES


@dataclass(frozen=True, kw_only=True)
class PiiFormat:
    """One format for a `kind` of PII: a regex `pattern` plus SQL over the matched text `value`.

    A `valid` value is parsed into the mixed-radix digit array `places`, which the other expressions
    reference as `plain`. `radices` gives the radix of each digit, or null to preserve it. `written`
    renders the value from the encrypted digit array `cipher` and recomputes any check digits.
    """

    kind: str
    pattern: str
    valid: str = "true"
    places: str
    radices: str
    written: str


def _extract_digits(text: str) -> str:
    return f"cast(regexp_extract_all({text}, '[0-9]', 0) AS array<int>)"


def _replace_digits(text: str, new_digits: str) -> str:
    """Return SQL that replaces the digits of `text` in order, preserving all other characters."""
    parts_sql = f"zip_with(split({text}, '[0-9]'), {new_digits}, (gap, n) -> concat_ws('', gap, n))"
    return f"array_join({parts_sql}, '')"


def _decimal_radices_after(prefix_length: str) -> str:
    return f"transform(plain, (n, place) -> if(place >= {prefix_length}, 10, NULL))"


def _luhn_check_digit(payload: str) -> str:
    doubled_sql = f"transform(reverse({payload}), (n, place) -> if(place % 2 = 0, 2 * n + n DIV 5, n))"
    return f"int(pmod(-aggregate({doubled_sql}, 0L, (total, n) -> total + n), 10))"


_CARD_BODY = _extract_digits("left(value, length(value) - 1)")

# The first digit identifies the card network and is preserved.
CARD = PiiFormat(
    kind="card",
    pattern=r"\d{16}|[2-6]\d{12,18}|\d{4}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}",
    valid=f"{_luhn_check_digit(_CARD_BODY)} = int(right(value, 1))",
    places=_CARD_BODY,
    radices=_decimal_radices_after("1"),
    written=_replace_digits(
        "value", f"array_append(cipher, {_luhn_check_digit('cipher')})"
    ),
)

# A number parses to the same ten digits with or without its country code.
NORTH_AMERICAN_PHONE = PiiFormat(
    kind="phone",
    pattern=r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}",
    places=f"slice({_extract_digits('value')}, -10, 10)",
    radices=_decimal_radices_after("0"),
    written=_replace_digits(
        "value",
        f"if(size({_extract_digits('value')}) > 10, array_prepend(cipher, 1), cipher)",
    ),
)

# An international number has 8 to 15 digits, of which up to three are the country code.
INTERNATIONAL_PHONE = PiiFormat(
    kind="phone",
    pattern=r"\+[2-9]\d{7,14}|\+[2-9](?:[ .()-]{0,2}\d){7,14}(?![-/:]\d)",
    places=_extract_digits("value"),
    radices=_decimal_radices_after("3"),
    written=_replace_digits("value", "cipher"),
)

# Area numbers range from 001 to 899, excluding 666. Groups start at 01 and serials at 0001.
SOCIAL_SECURITY = PiiFormat(
    kind="ssn",
    pattern=r"\d{3}-\d{2}-\d{4}",
    valid="value NOT RLIKE '^(000|666|9)|-00-|-0000'",
    places=let(
        "array(part[0] - if(part[0] > 666, 2, 1), part[1] - 1, part[2] - 1)",
        part="cast(split(value, '-') AS array<int>)",
    ),
    radices="array(898, 99, 9999)",
    written="""format_string(
        '%03d-%02d-%04d', cipher[0] + if(cipher[0] >= 665, 2, 1), cipher[1] + 1, cipher[2] + 1
    )""",
)

_OCTETS = "split(value, '[.]')"
_MIN_OCTET_VALUE = "element_at(array(0, 10, 100), length(octet))"

# The number of digits in each octet is preserved.
IPV4 = PiiFormat(
    kind="ipv4",
    pattern=r"\d{1,3}(?:\.\d{1,3}){3}",
    valid=f"forall({_OCTETS}, octet -> int(octet) BETWEEN {_MIN_OCTET_VALUE} AND 255)",
    places=f"transform({_OCTETS}, octet -> int(octet) - {_MIN_OCTET_VALUE})",
    radices=f"transform({_OCTETS}, octet -> element_at(array(10, 90, 156), length(octet)))",
    written=f"array_join(zip_with({_OCTETS}, cipher, (octet, n) -> n + {_MIN_OCTET_VALUE}), '.')",
)

# Single Euro Payments Area (SEPA) country codes, keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|VA",
    24: "AD|CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS",
    27: "FR|GR|IT|MC|SM",
    28: "CY|HU|PL",
    31: "MT",
}


def _iban_check_digits(account: str) -> str:
    """Return SQL for the ISO 7064 mod 97-10 check digits of `account` in the country of `value`."""
    chars_sql = (
        f"regexp_extract_all(concat({account}, left(value, 2), '00'), '[0-9A-Z]', 0)"
    )
    remainder_sql = "(rest * if(sign <= '9', 10, 100) + int(conv(sign, 36, 10))) % 97"
    return f"format_string('%02d', 98 - aggregate({chars_sql}, 0, (rest, sign) -> {remainder_sql}))"


IBAN = PiiFormat(
    kind="iban",
    pattern="|".join(
        rf"(?:{countries})\d\d(?: ?[0-9A-Z]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    ),
    valid=f"substr(value, 3, 2) = {_iban_check_digits('substr(value, 5)')}",
    places=_extract_digits("substr(value, 5)"),
    radices=_decimal_radices_after("0"),
    written=let(
        f"concat(left(value, 2), {_iban_check_digits('account')}, account)",
        account=_replace_digits("substr(value, 5)", "cipher"),
    ),
)

# The years 1900 to 2099 have 17 x 4297 days.
_FIRST_DAY = "DATE '1900-01-01'"
_DAY_RADICES = (17, 4297)
_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_DATE_LAYOUTS = {
    r"\d{4}[-/]\d\d[-/]\d\d": ("yyyy-MM-dd", "yyyy/MM/dd"),
    r"\d\d?\.\d\d?\.\d{4}": ("dd.MM.yyyy", "d.M.yyyy"),
    r"\d\d?/\d\d?/\d{4}": ("MM/dd/yyyy", "M/d/yyyy", "dd/MM/yyyy", "d/M/yyyy"),
    rf"{_MONTH} \d\d?, \d{{4}}": ("MMMM d, yyyy", "MMM d, yyyy"),
    rf"\d\d? {_MONTH} \d{{4}}": ("d MMMM yyyy", "d MMM yyyy"),
}
# Ambiguous slash-separated dates (day <= 12) are parsed month first, so must be formatted that way.
_MONTH_FIRST = {"dd/MM/yyyy": "MM/dd/yyyy", "d/M/yyyy": "M/d/yyyy"}


def _date_format(pattern: str, layout: str) -> PiiFormat:
    """Build a format that permutes the day offset, so a date maps consistently across layouts."""
    high_radix, low_radix = _DAY_RADICES
    day_offset = f"datediff(try_to_date(value, '{layout}'), {_FIRST_DAY})"
    encrypted_date = f"date_add({_FIRST_DAY}, cipher[0] * {low_radix} + cipher[1])"
    formatted_date = f"date_format({encrypted_date}, '{layout}')"
    if month_first_layout := _MONTH_FIRST.get(layout):
        formatted_date = f"if(dayofmonth({encrypted_date}) > 12, {formatted_date}, date_format({encrypted_date}, '{month_first_layout}'))"
    return PiiFormat(
        kind="date",
        pattern=pattern,
        valid=let(f"day >= 0 AND day < {high_radix * low_radix}", day=day_offset),
        places=let(
            f"array(int(day DIV {low_radix}), day % {low_radix})", day=day_offset
        ),
        radices=f"array({high_radix}, {low_radix})",
        written=formatted_date,
    )


DATES = tuple(
    _date_format(p, layout)
    for p, layouts in _DATE_LAYOUTS.items()
    for layout in layouts
)

# Each character in an email's local part keeps its alphabet and case.
_ALPHABETS = [digits, ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"]
_LOCAL_PART_CHARS = "regexp_extract_all(substring_index(value, '@', 1), '.', 0)"
_ALPHABET = (
    f"get(filter({literal(_ALPHABETS)}, letters -> contains(letters, lower(sign))), 0)"
)
_REPLACEMENT_CHAR = let(
    "coalesce(if(sign = lower(sign), letter, upper(letter)), sign)",
    letter=f"substr({_ALPHABET}, n + 1, 1)",
)
_EMAIL_CHAR_CLASS = "0-9A-Za-zÀ-ÖØ-öø-ÿ"

# The domain is preserved.
EMAIL = PiiFormat(
    kind="email",
    pattern=(
        rf"[{_EMAIL_CHAR_CLASS}][{_EMAIL_CHAR_CLASS}._%+-]{{0,{MAX_PLACES - 1}}}+"
        r"@(?:[0-9A-Za-z-]{1,63}\.){1,8}[A-Za-z]{2,24}"
    ),
    places=f"transform({_LOCAL_PART_CHARS}, sign -> coalesce(instr({_ALPHABET}, lower(sign)) - 1, 0))",
    radices=f"transform({_LOCAL_PART_CHARS}, sign -> length({_ALPHABET}))",
    written=f"""concat(
        array_join(zip_with({_LOCAL_PART_CHARS}, cipher, (sign, n) -> {_REPLACEMENT_CHAR}), ''),
        '@', substring_index(value, '@', -1)
    )""",
)

NUMERIC_FORMATS = (
    CARD,
    NORTH_AMERICAN_PHONE,
    INTERNATIONAL_PHONE,
    SOCIAL_SECURITY,
    IPV4,
    IBAN,
    *DATES,
)
