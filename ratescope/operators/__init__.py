"""DataFrame operators: cleaning, exposure, unit tables, profiles, tests and models."""
