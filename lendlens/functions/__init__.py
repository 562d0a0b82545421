"""Column-expression helpers: guarded arithmetic, rounding, flags, ladders and industry names."""
