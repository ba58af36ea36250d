"""DataFrame operators: cohorts, codes, events, cleaning, series, features,
sampling, metrics and training."""
