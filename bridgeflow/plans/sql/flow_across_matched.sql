-- uses: bridge_flows
SELECT * FROM bridge_flows WHERE bridge_name = 'Across V3'
