"""DataFrame transforms: per-file cleaning, insert-only dimensions, the sales and
retention facts, reports, file checks, sketches and size-checked joins."""
