"""Keyed permutation of digit strings, implemented as a SQL expression."""

from bridgeflow.llm.expressions import let

ROUNDS = 10
# One SHA-512 digest provides four hex digits for each of the 32 positions updated per round.
MAX_PLACES = 64


def permute_digits(digits: str, radices: str, key: str, inverse: bool = False) -> str:
    """Build a keyed permutation of the array `digits`, where 0 <= `digits[i]` < `radices[i]`.

    Uses an alternating Feistel network with digit-wise addition, as in the FFX mode of Bellare,
    Rogaway and Spies. The two halves are the even and odd positions. Each round adds a keyed hash
    of one half to the other; `inverse` subtracts the hashes in reverse round order. Positions with
    a null radix are left unchanged. The three SQL arguments should be identifiers, not expressions.
    """
    rounds, sign = (
        (f"sequence({ROUNDS}, 1)", "-") if inverse else (f"sequence(1, {ROUNDS})", "+")
    )
    is_active = "place % 2 = turn % 2"
    inactive_half = f"string(filter(state, (digit, place) -> NOT {is_active}))"
    shift = "int(conv(substr(stream, place DIV 2 * 4 + 1, 4), 16, 10))"
    new_digit = f"coalesce(if({is_active}, pmod(digit {sign} {shift}, {radices}[place]), NULL), digit)"
    round_expr = let(
        f"transform(state, (digit, place) -> {new_digit})",
        stream=f"sha2(concat_ws('|', {key}, string({radices}), string(turn), {inactive_half}), 512)",
    )
    return f"aggregate({rounds}, {digits}, (state, turn) -> {round_expr})"
