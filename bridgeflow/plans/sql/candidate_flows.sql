-- uses: incrementally_staged
WITH staged AS (FROM incrementally_staged) FROM {bridge_flows given staged}
