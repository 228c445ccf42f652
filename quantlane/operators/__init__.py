"""DataFrame operators: as-of join, resampling, indicators, smoothing, options, gates, ranking."""
