"""Graph algorithms implemented as iterative joins and aggregations."""
