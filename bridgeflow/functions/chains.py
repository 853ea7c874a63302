"""Names, IDs and special addresses of the supported chains."""

from bridgeflow.functions.literals import translate

# EIP-155 chain IDs.
CHAIN_IDS = {
    "ethereum": 1,
    "arbitrum": 42161,
    "optimism": 10,
    "avalanche": 43114,
    "polygon": 137,
}
UNKNOWN_CHAIN = "unknown"

# Chain name aliases used by the token metadata and price service.
QUOTE_SERVICE_NAMES = {"avalanche": "avax"}

# The conventional placeholder for a chain's native token, and the address used for mints and burns.
NATIVE_TOKEN = "0xeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeee"
ZERO_ADDRESS = "0x0000000000000000000000000000000000000000"


def chain_name(chain_id: str) -> str:
    """Map an EIP-155 chain ID to its name; null for unsupported IDs."""
    return translate(
        chain_id, {eip155_id: name for name, eip155_id in CHAIN_IDS.items()}
    )


def coin_id(chain: str, token_address: str) -> str:
    """Build the token ID used by the metadata and price service."""
    return f"concat({translate(chain, QUOTE_SERVICE_NAMES, otherwise=chain)}, ':', {token_address})"
