"""Table storage for jobs: scratch space, versioned output and keyed tables."""
