"""DataFrame-in, DataFrame-out operators (lazy plans, no actions)."""
