"""Shared setup for champion/challenger tests, with a retraining policy that trains small models."""

from holdfast.plans.retraining import RetrainingPolicy
from holdfast.settings import TrainingSettings
from tests.tables import make_table

POLICY = RetrainingPolicy(training=TrainingSettings(trees=10))
