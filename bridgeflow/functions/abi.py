"""SQL expressions for decoding the lowercase hex payloads of EVM logs.

A payload is '0x' followed by 64-digit words. Source data can contain truncated, non-hex and
oversized words; these decode to null, with or without ANSI mode, and never fail a job.
"""

WORD_DIGITS = 64


def word(index: int, data: str = "data") -> str:
    """Extract the word at zero-based `index`; partial or empty if the payload is too short."""
    return f"substr({data}, {3 + WORD_DIGITS * index}, {WORD_DIGITS})"


def truncate_payload(word_count: str, data: str = "data") -> str:
    """Truncate a payload to its first `word_count` words."""
    return f"substr({data}, 1, 2 + {WORD_DIGITS} * {word_count})"


def words(data: str = "data") -> str:
    """Split a payload into an array of words; the last may be incomplete."""
    return f"regexp_extract_all(substr({data}, 3), '(?s).{{1,{WORD_DIGITS}}}', 0)"


def add_hex_prefix(digits: str) -> str:
    """Prefix `digits` with '0x', preserving nulls."""
    return f"concat('0x', {digits})"


def word_address(text: str) -> str:
    """Extract the address from the low 20 bytes of a word."""
    return add_hex_prefix(f"substr({text}, 25)")


def topic_address(text: str) -> str:
    """Extract the address from the low 20 bytes of a topic."""
    return add_hex_prefix(f"substr({text}, 27)")


def _significant_digits(text: str, pattern: str) -> str:
    """Strip spaces, '0x' and leading zeros; return the digits if they match `pattern`, else ''."""
    return rf"regexp_extract({text}, r'^(?> *(?:0x)?0*(?=[0-9a-f]))({pattern}) *\z', 1)"


def hex_to_bigint(text: str) -> str:
    """Parse a hex string as a bigint; null for values >= 2^63."""
    return f"cast(conv({_significant_digits(text, '[0-7]?[0-9a-f]{1,15}+')}, 16, 10) AS bigint)"


def low_integer(text: str) -> str:
    """Parse the low 64 bits of a hex string as a bigint; null for values >= 2^63."""
    return hex_to_bigint(f"substr({text}, -16)")


def amount(text: str) -> str:
    """Parse a hex string as an exact decimal(38,0); null for values >= 10^38.

    `conv` is limited to 64 bits, so the high and low halves are converted separately.
    """
    digits = _significant_digits(text, "[0-9a-f]{1,32}+")
    high = (
        f"cast(conv(substr(lpad({digits}, 32, '0'), 1, 16), 16, 10) AS decimal(20,0))"
    )
    low = f"cast(conv(substr({digits}, -16), 16, 10) AS decimal(20,0))"
    return f"try_add(try_multiply({high}, {2**64}BD), {low})"


def first_amount(hex_array: str) -> str:
    """Return the first parseable amount in an array of hex strings."""
    null_amount = "cast(NULL AS decimal(38,0))"
    return f"reduce({hex_array}, {null_amount}, (found, hex) -> coalesce(found, {amount('hex')}))"


def native_text(value: str) -> str:
    """Extract the native token amount from a transaction's `value` struct as a decimal string."""
    return f"coalesce({value}.bignumeric_value, {value}.string_value)"


def decimal_amount(text: str) -> str:
    """Parse a digits-only string as a decimal(38,0); null if invalid or >= 10^38."""
    return (
        rf"if({text} RLIKE r'^0*[0-9]{{1,38}}\z', cast({text} AS decimal(38,0)), NULL)"
    )


def is_hex(text: str, digit_count: int) -> str:
    """Check whether `text` is '0x' followed by exactly `digit_count` hex digits."""
    return rf"({text} RLIKE r'^0x[0-9a-f]{{{digit_count}}}\z')"
