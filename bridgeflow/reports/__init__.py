"""Reports on volume, settlement time, wallets, relayers and input data quality."""
