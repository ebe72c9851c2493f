"""Statistical models: per-ticker regressions, a market-wide classifier and ticker clustering."""
