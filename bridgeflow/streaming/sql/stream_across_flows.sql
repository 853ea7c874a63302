-- uses: flow_across_matched
SELECT * FROM flow_across_matched
