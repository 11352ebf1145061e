"""Reports on a completed run: tiers, demand, monthly changes, audit summaries and backtests."""
