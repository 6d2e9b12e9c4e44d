"""DataFrame -> DataFrame operators: encoders, statistics, history, checks."""
