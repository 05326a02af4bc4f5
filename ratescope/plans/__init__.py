"""Study plans: the named queries of the incident-rate study, built from operators."""
