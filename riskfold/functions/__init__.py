"""Column-level building blocks: bands, rates, distribution tails, join helpers."""
