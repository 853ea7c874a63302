"""DataFrame transformations for the ledger: staging, matching, tokens and data quality checks."""
