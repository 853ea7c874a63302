-- uses: incrementally_staged
WITH staged AS (FROM incrementally_staged) FROM {stage_bridge_events given staged}
