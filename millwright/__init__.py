"""Failure prediction for machine fleets on Apache Spark."""

from millwright.spec import FeatureSpec

__all__ = ["FeatureSpec"]
