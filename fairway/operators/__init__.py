"""Order-dependent computations over groups that are too large for a single task."""
