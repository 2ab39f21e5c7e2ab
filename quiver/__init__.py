"""quiver: supervised learning on Spark.

Ingest example files, prepare and split examples, train and evaluate models,
keep versioned model tensors and score batches or streams -- all as Spark
DataFrame jobs. See README.md for the module map.
"""

__version__ = "0.1.0"
