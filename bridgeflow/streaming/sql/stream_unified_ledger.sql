-- uses: unified_bridge_flows
SELECT * FROM unified_bridge_flows
