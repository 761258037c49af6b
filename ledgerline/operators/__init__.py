"""DataFrame operators: change histories, incremental loads, ranking, daily counts and checks."""
