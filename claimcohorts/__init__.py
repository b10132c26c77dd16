"""Delivery and infant cohorts from health insurance claims, built and validated with Spark."""

from claimcohorts.config import StudyConfig

__all__ = ["StudyConfig"]
