"""Models fitted to matrices using matrix products, sorts and cumulative sums."""
