"""DataFrame transforms: preparation, ranking, metrics, models and scoring."""
