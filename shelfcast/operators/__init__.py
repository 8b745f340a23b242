"""DataFrame transformations for features, time series, scores and deployment reports."""
