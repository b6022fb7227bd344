"""Dataset jobs of the price pipeline, built from the generic operators."""
