"""Reports on punctuality: by route, airline, airport and aircraft, and across the network."""
