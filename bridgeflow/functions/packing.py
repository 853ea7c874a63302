"""Pack hex strings as binary for shuffles, since shuffle compression cannot shrink random digits.

The encoding is lossless for any string and preserves equality, but not sort order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# High-cardinality string columns of legs and flows.
_HEX_COLUMNS = (
    "correlation_id",
    "tx_hash",
    "wallet",
    "deposit_tx_hash",
    "destination_tx_hash",
    "user_address",
)


def to_bytes(text: str) -> str:
    """Encode `text` as binary: half the size for '0x' plus lowercase hex pairs, else a byte more."""
    hex_bytes = f"unhex(substr({text}, 3))"
    is_hex = f"concat('0x', lower(hex({hex_bytes}))) = {text}"
    return f"if({is_hex}, concat(X'01', {hex_bytes}), concat(X'00', binary({text})))"


def to_text(packed: str) -> str:
    """Decode the output of `to_bytes` back to the original string."""
    body = f"substr({packed}, 2)"
    return f"if(substr({packed}, 1, 1) = X'01', concat('0x', lower(hex({body}))), string({body}))"


def get_packable_columns(df: DataFrame) -> list[str]:
    """Return the string columns of `df` that hold leg or flow IDs, hashes and wallet addresses."""
    return [
        name for name, dtype in df.dtypes if name in _HEX_COLUMNS and dtype == "string"
    ]


def convert_columns(
    df: DataFrame, columns: Sequence[str], func: Callable[[str], str]
) -> DataFrame:
    """Apply `func` (`to_bytes` or `to_text`) to the given columns."""
    return (
        df.withColumns({name: expr(func(name)) for name in columns}) if columns else df
    )
