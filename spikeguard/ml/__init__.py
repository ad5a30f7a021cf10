"""The detector as a pyspark.ml Estimator and Model."""

from spikeguard.ml.detector import IsolationForestDetector, IsolationForestDetectorModel

__all__ = ["IsolationForestDetector", "IsolationForestDetectorModel"]
