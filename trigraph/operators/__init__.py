"""Graph operators. Each takes a graph or a table and returns a DataFrame."""
