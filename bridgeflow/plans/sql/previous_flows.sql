-- uses: previous_run
WITH run_parameters AS (FROM previous_run) FROM {bridge_flows given run_parameters}
