-- uses: previous_flows
WITH bridge_flows AS (FROM previous_flows) FROM {unified_bridge_flows given bridge_flows}
