"""The three configuration tables that identify bridge contracts and events."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from bridgeflow.operators.lookups import Lookup
from bridgeflow.schemas import CONTRACT_ROLES

CONFIG_TABLES = frozenset({"bridge_registry", "bridge_contracts", "event_signatures"})
ROLES = (*CONTRACT_ROLES, "stargate_v2_pools")

# Maps each kind of registry entry to the raw log expression it is matched against.
REGISTRY_KINDS = {"contract": "address", "topic": "get(topics, 0)"}


def _registry_key(kind: str, chain: str, entry: str) -> str:
    return f"concat(lower({entry}), '|', {kind}, '|', {chain})"


class ChainConfig:
    """Enriches logs with registry, contract and signature lookups, each loaded at most once."""

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read_table = read_table

    def with_registered_flag(self, raw_logs: DataFrame) -> DataFrame:
        """Add `registered`: whether the log's contract or signature is in the chain's registry."""
        lookup_keys = [
            _registry_key(f"'{kind}'", "chain", expr)
            for kind, expr in REGISTRY_KINDS.items()
        ]
        return self._registry.flag(raw_logs, "registered", lookup_keys)

    def with_event_names(self, logs: DataFrame) -> DataFrame:
        """Add `event_name` by looking up `topic0`; null for unknown signatures."""
        return self._signatures.attach(logs)

    def with_roles(self, logs: DataFrame) -> DataFrame:
        """Add the lowercase address of every contract role on the log's chain."""
        return self._roles.attach(logs)

    def contract_addresses(self) -> DataFrame:
        """Return the distinct (chain, address) pairs of all role contracts and pools."""
        roles_array = f"array({', '.join(CONTRACT_ROLES)})"
        addresses = self._roles.table.selectExpr(
            "chain",
            f"explode(concat({roles_array}, coalesce(stargate_v2_pools, array()))) AS address",
        )
        return addresses.filter("address IS NOT NULL").distinct()

    @cached_property
    def chains(self) -> list[str]:
        """The distinct chains in the registry."""
        distinct_chains = self._read_table("bridge_registry").select("chain").distinct()
        return [chain for (chain,) in distinct_chains.collect()]

    @cached_property
    def labels_hash(self) -> int:
        """A hash of the event signatures and contract roles, for change detection."""
        tables = self._signatures.table, self._roles.table
        signatures_json, roles_json = (
            table.selectExpr("to_json(struct(*))") for table in tables
        )
        return (
            signatures_json.union(roles_json)
            .selectExpr("bit_xor(xxhash64(*))")
            .first()[0]
        )

    @cached_property
    def _registry(self) -> Lookup:
        key = _registry_key("kind", "chain", "entry")
        return Lookup(self._read_table("bridge_registry").selectExpr(f"{key} AS entry"))

    @cached_property
    def _signatures(self) -> Lookup:
        return Lookup(self._read_table("event_signatures"))

    @cached_property
    def _roles(self) -> Lookup:
        return Lookup(
            self._read_table("bridge_contracts").selectExpr(
                "chain",
                *(f"lower({role}) AS {role}" for role in CONTRACT_ROLES),
                "transform(stargate_v2_pools, pool -> lower(pool)) AS stargate_v2_pools",
            )
        )
