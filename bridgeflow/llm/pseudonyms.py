"""Format-preserving pseudonymization of PII in text.

Card, phone, social security and bank account numbers, IPv4 addresses, dates and the local parts
of email addresses are each permuted by a Feistel network. For a given key, the mapping is
one-to-one and deterministic across documents and runs. No lookup table of the original values is
ever created.
"""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bridgeflow.functions.literals import case_when, literal
from bridgeflow.llm.expressions import let
from bridgeflow.llm.feistel import permute_digits
from bridgeflow.llm.personal_formats import EMAIL, NUMERIC_FORMATS, PiiFormat
from bridgeflow.llm.rows import with_struct_fields

_FORMATS = (EMAIL, *NUMERIC_FORMATS)

# Don't match inside a word or a longer dotted number, but allow a time suffix after a date.
_NUMBER_START = r"(?=[0-9+(A-Z])(?<!\d\.)"
_NUMBER_END = r"(?!\.?\d|(?!T\d)[A-Za-z])"
_ANY_NUMBER = "|".join(dict.fromkeys(fmt.pattern for fmt in NUMERIC_FORMATS))
_CANDIDATE = literal(
    f"(?<![0-9A-Za-z])(?:{EMAIL.pattern}|{_NUMBER_START}(?:{_ANY_NUMBER}){_NUMBER_END})"
)


def pseudonymize(docs: DataFrame, secret: str) -> DataFrame:
    """Replace PII in `text` with pseudonyms and add `findings` and `n_findings` columns.

    `findings` lists the `kind` and `pseudonym` of each value in order of appearance. Candidates
    that fail validation, such as a card number with a bad check digit or 30 February, are left
    unchanged. Anyone with `secret`, or the query plan containing its hash, can `restore` values.

    Rows are processed independently and long texts are processed in full. Null text stays null and
    has no findings. Output columns overwrite input columns with the same names.
    """
    return _replace_pii(docs, secret, inverse=False)


def restore(docs: DataFrame, secret: str) -> DataFrame:
    """Restore the values in `text` that `pseudonymize` replaced using the same `secret`.

    Dates are restored to the same day, but the format may differ if the pseudonym matches two
    formats (e.g. "10.11." or "May"). Null text stays null. Drops `findings` and `n_findings`.
    """
    return _replace_pii(docs, secret, inverse=True).drop("findings", "n_findings")


def _replace_pii(docs: DataFrame, secret: str, inverse: bool) -> DataFrame:
    key = literal(hashlib.sha256(secret.encode()).hexdigest())
    replaced_text_expr = f"""array_join(zip_with(
        split(text, {_CANDIDATE}), replaced, (gap, next) -> concat_ws('', gap, next.pseudonym)
    ), '')"""
    result_expr = let(
        f"""named_struct(
            'text', if(size(found) = 0, text, {replaced_text_expr}),
            'findings', found,
            'n_findings', bigint(size(found))
        )""",
        candidates=f"regexp_extract_all(coalesce(text, ''), {_CANDIDATE}, 0)",
        replaced=f"transform(candidates, value -> {_replacement_expr(key, inverse)})",
        found="filter(replaced, candidate -> candidate.kind IS NOT NULL)",
    )
    return with_struct_fields(docs, expr(result_expr))


def _replacement_expr(key: str, inverse: bool) -> str:
    """Build a SQL expression for the kind and pseudonym of `value`.

    Uses the first format that matches and validates. If there is none, the kind is null and the
    value is unchanged.
    """
    when_clauses = " ".join(
        f"WHEN if(value RLIKE {literal(f'^(?:{fmt.pattern})$')}, {fmt.valid}, false) THEN {i}"
        for i, fmt in enumerate(_FORMATS)
    )

    def case_by_format(get_expr: Callable[[PiiFormat], str]) -> str:
        return case_when("form", dict(enumerate(map(get_expr, _FORMATS))))

    pseudonym_expr = let(
        case_by_format(lambda fmt: fmt.written),
        plain=case_by_format(lambda fmt: fmt.places),
        radices=case_by_format(lambda fmt: fmt.radices),
        tweaked=f"concat({key}, kind)",
        cipher=permute_digits("plain", "radices", "tweaked", inverse),
    )
    return let(
        f"named_struct('kind', kind, 'pseudonym', if(kind IS NULL, value, {pseudonym_expr}))",
        form=f"CASE {when_clauses} END",
        kind=case_by_format(lambda fmt: literal(fmt.kind)),
    )
