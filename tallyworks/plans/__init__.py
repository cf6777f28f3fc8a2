"""Reports and pipelines built from the operators: manufacturing, audits, items, dictionary, shaping, refresh."""
