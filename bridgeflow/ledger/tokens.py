"""Token dimension lookups, unmapped token discovery and metadata resolution."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from bridgeflow.functions.chains import NATIVE_TOKEN, coin_id
from bridgeflow.functions.literals import literal, alias_expressions
from bridgeflow.operators.frames import first_per_group
from bridgeflow.operators.joins import broadcast_if_small, is_broadcastable, lookup_join
from bridgeflow.schemas import ENRICHED_FLOW

UNKNOWN_SYMBOL = literal("UNKNOWN")
MANUAL_ORIGIN = literal("existing")
DEFAULT_DECIMALS = 18
TOKEN_KEY = ("token_address", "blockchain")

# Maps each side of a flow to the column that holds its token's chain.
SIDE_CHAINS = {"deposited": "source_chain", "received": "destination_chain"}


def with_token_metadata(
    df: DataFrame, dimension: DataFrame, output_col: str, token_col: str, chain_col: str
) -> DataFrame:
    """Add a struct column `output_col` with the token's `symbol`, `decimals` and a `mapped` flag.

    The dimension is manually maintained, so the lookup is case-insensitive and duplicate keys
    resolve to the smallest symbol. Missing values default to 'UNKNOWN' and 18 decimals. With the
    stored dimension, the struct also carries the `origin` of the matched row.
    """
    return _join_token_lookup(
        df, _build_token_lookup(dimension), output_col, token_col, chain_col
    )


def with_flow_token_metadata(flows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add the `deposited` and `received` token metadata structs to flows."""
    lookup = _build_token_lookup(dimension)
    for side, chain_col in SIDE_CHAINS.items():
        flows = _join_token_lookup(flows, lookup, side, f"token_{side}", chain_col)
    return flows


def _build_token_lookup(dimension: DataFrame) -> DataFrame:
    normalized = dimension.selectExpr(
        "lower(token_address) AS _token",
        "lower(blockchain) AS _chain",
        "symbol AS _symbol",
        "decimals AS _decimals",
        f"{'origin' if 'origin' in dimension.columns else MANUAL_ORIGIN} AS _origin",
    )
    order_by = ["_symbol NULLS LAST", "_decimals NULLS LAST"]
    deduplicated = first_per_group(normalized, ["_token", "_chain"], order_by)
    return broadcast(deduplicated) if is_broadcastable(normalized) else deduplicated


def _join_token_lookup(
    df: DataFrame, lookup: DataFrame, output_col: str, token_col: str, chain_col: str
) -> DataFrame:
    keyed = df.selectExpr(
        "*", f"lower({token_col}) AS _token", f"lower({chain_col}) AS _chain"
    )
    metadata_struct = f"""struct(
        coalesce(_symbol, {UNKNOWN_SYMBOL}) AS symbol,
        cast(coalesce(_decimals, {DEFAULT_DECIMALS}) AS bigint) AS decimals,
        _origin IS NOT NULL AS mapped,
        _origin AS origin
    )"""
    joined = lookup_join(keyed, lookup, ["_token", "_chain"])
    return joined.selectExpr(*df.columns, f"{metadata_struct} AS {output_col}")


def scale_by_decimals(raw_amount: str, metadata_col: str) -> str:
    """Return a SQL expression converting base units to whole tokens using the token's metadata struct."""
    return f"try_divide(cast({raw_amount} AS double), pow(10, {metadata_col}.decimals))"


def enrich(flows: DataFrame, dimension: DataFrame, *extra_columns: str) -> DataFrame:
    """Add symbol, decimals and normalized amount to both sides of flows, retaining `extra_columns`."""
    columns = {name: name for name in ENRICHED_FLOW.names}
    for side in SIDE_CHAINS:
        columns[f"token_{side}_address"] = f"token_{side}"
        columns[f"token_{side}_symbol"] = f"{side}.symbol"
        columns[f"token_{side}_decimals"] = f"{side}.decimals"
        columns[f"amount_{side}_raw"] = f"amount_{side}"
        columns[f"amount_{side}_normalized"] = scale_by_decimals(f"amount_{side}", side)
    return with_flow_token_metadata(flows, dimension).selectExpr(
        *alias_expressions(columns), *extra_columns
    )


def find_restatements(enriched: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return rows that change when re-enriched from `dimension`, with new values and `changed_side`."""
    flow_columns, is_changed = {}, {}
    for side in SIDE_CHAINS:
        metadata_struct = f"struct(token_{side}_symbol, token_{side}_decimals)"
        flow_columns[f"token_{side}"] = f"token_{side}_address"
        flow_columns[f"amount_{side}"] = f"amount_{side}_raw"
        flow_columns[f"{side}_before"] = metadata_struct
        is_changed[side] = f"{side}_before IS DISTINCT FROM {metadata_struct}"
    changed_side = f"""CASE
        WHEN {is_changed["deposited"]} AND {is_changed["received"]} THEN 'both'
        WHEN {is_changed["deposited"]} THEN 'deposited'
        WHEN {is_changed["received"]} THEN 'received'
    END"""
    flows = enriched.selectExpr("*", *alias_expressions(flow_columns))
    return (
        enrich(flows, dimension, "deposited_before", "received_before")
        .selectExpr(*ENRICHED_FLOW.names, f"{changed_side} AS changed_side")
        .filter("changed_side IS NOT NULL")
    )


def get_distinct_tokens(flows: DataFrame) -> DataFrame:
    """Return the distinct lowercase (token_address, blockchain) pairs from both sides of `flows`."""
    stack_args = ", ".join(
        f"lower(token_{side}), lower({chain_col})"
        for side, chain_col in SIDE_CHAINS.items()
    )
    return (
        flows.selectExpr(f"stack(2, {stack_args}) AS (token_address, blockchain)")
        .dropna()
        .distinct()
    )


def find_unmapped_tokens(tokens: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the lowercase `tokens` missing from the dimension. The native token needs no entry."""
    mapped_keys = dimension.selectExpr(
        *(f"lower({name}) AS {name}" for name in TOKEN_KEY)
    )
    contract_tokens = tokens.filter(f"token_address != {literal(NATIVE_TOKEN)}")
    return contract_tokens.join(
        broadcast_if_small(mapped_keys), list(TOKEN_KEY), "left_anti"
    )


def resolve_token_metadata(
    tokens: DataFrame, overrides: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Add symbol, decimals and `origin`, preferring pool overrides, then the latest quote, then defaults."""
    metadata_struct = "struct(symbol, decimals)"
    overrides = overrides.selectExpr(
        *TOKEN_KEY, f"{metadata_struct} AS override"
    ).distinct()
    latest_quotes = first_per_group(quotes, ["coin_id"], ["quoted_at DESC"])
    joined = (
        tokens.selectExpr("*", f"{coin_id('blockchain', 'token_address')} AS coin_id")
        .join(broadcast_if_small(overrides), list(TOKEN_KEY), "left")
        .join(
            latest_quotes.selectExpr("coin_id", f"{metadata_struct} AS quote"),
            "coin_id",
            "left",
        )
    )
    return joined.selectExpr(
        *tokens.columns,
        f"coalesce(override.symbol, quote.symbol, {UNKNOWN_SYMBOL}) AS symbol",
        f"coalesce(override.decimals, quote.decimals, {DEFAULT_DECIMALS}) AS decimals",
        """CASE
            WHEN override IS NOT NULL THEN 'override'
            WHEN quote IS NOT NULL THEN 'service'
            ELSE 'default'
        END AS origin""",
    )


def to_manual_dimension_rows(tokens: DataFrame) -> DataFrame:
    """Convert manually maintained tokens to the stored dimension's schema."""
    return tokens.selectExpr("*", f"{MANUAL_ORIGIN} AS origin")


def replace_manual_tokens(dimension: DataFrame, manual_tokens: DataFrame) -> DataFrame:
    """Replace the manual rows of `dimension` with `manual_tokens`, which override discovered rows."""
    discovered = dimension.filter(f"origin != {MANUAL_ORIGIN}")
    return to_manual_dimension_rows(manual_tokens).unionByName(
        find_unmapped_tokens(discovered, manual_tokens)
    )


def with_metadata_origins(enriched: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add the token metadata origin for each side of enriched flows, or null for unmapped tokens."""
    address_columns = {f"token_{side}": f"token_{side}_address" for side in SIDE_CHAINS}
    flows = with_flow_token_metadata(
        enriched.selectExpr("*", *alias_expressions(address_columns)), dimension
    )
    origin_columns = {f"{side}_origin": f"{side}.origin" for side in SIDE_CHAINS}
    return flows.selectExpr(*enriched.columns, *alias_expressions(origin_columns))
