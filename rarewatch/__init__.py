"""rarewatch: rare-event classification on Spark.

DataFrame operators and stage jobs for validating, splitting and scaling labelled
tables, training class-weighted boosted trees, choosing decision thresholds,
computing exact ranking metrics, gating and promoting models, scoring in batch or
as a stream, and detecting distribution drift.
"""

__version__ = "0.1.0"
