"""Training: full-batch solvers driven by Spark aggregates, update rules,
checkpoints, and the data-parallel network trainer."""
