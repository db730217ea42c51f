"""Resource metrics for build sessions: time series, summaries, cost and right-sizing."""
