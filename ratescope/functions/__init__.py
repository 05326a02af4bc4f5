"""Column-level functions: cleaning helpers, special functions, distribution tails."""
