"""Model training on gold flight data: feature encoding, fitting, experiments and the registry."""
