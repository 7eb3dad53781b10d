"""The bronze, silver and gold layers, their delay rates, and the jobs that refresh them."""
