"""Reports, approximate aggregates and models built on the bronze and silver ad tables."""
