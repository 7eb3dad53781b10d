"""General-purpose DataFrame operators that keep results exact and tasks balanced under key skew."""
