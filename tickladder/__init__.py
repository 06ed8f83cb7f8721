"""Batch and streaming moving statistics and z-scores for price ticks on Spark."""

from tickladder.ladder import STANDARD_LADDER, Ladder, Rung

__all__ = ["STANDARD_LADDER", "Ladder", "Rung"]
