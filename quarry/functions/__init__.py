"""Column-level building blocks: strings, vectors and spans."""
