"""Models trained on the feed ledger: settlement time, risk, demand, segments and anomalies."""
