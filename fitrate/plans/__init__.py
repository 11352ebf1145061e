"""End-to-end jobs composed from the operators: the monthly run and the jobs that build on it."""
