"""DataFrame operators: typing, integrity checks, features, statistics, model and evaluation."""
