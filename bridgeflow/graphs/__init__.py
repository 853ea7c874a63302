"""Graph analysis of transfers: clustering, multi-hop journeys, fund tracing and ranking."""
