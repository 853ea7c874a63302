"""A reconciled ledger of token transfers between blockchains, built with Spark from raw logs."""
