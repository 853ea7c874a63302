-- uses: stage_bridge_events
SELECT * FROM stage_bridge_events
