"""Rating analytics on Spark: ingest, split, fit regularized effects, tune, evaluate and profile."""

__version__ = "0.1.0"
