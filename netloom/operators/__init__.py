"""Operators: DataFrame-in, DataFrame-out steps of network builds and queries."""
