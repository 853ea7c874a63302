-- uses: unified_bridge_flows, token_dimension
WITH ledger AS (FROM unified_bridge_flows) FROM {enrichment given token_dimension}
