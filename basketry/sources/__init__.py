"""Reading, binding, storing and generating tables."""
