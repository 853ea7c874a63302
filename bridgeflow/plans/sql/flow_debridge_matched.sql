-- uses: bridge_flows
SELECT * FROM bridge_flows WHERE bridge_name = 'deBridge DLN'
