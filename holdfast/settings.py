"""Settings for feature engineering, drift detection and training. Defaults are the production values."""

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Horizon:
    """The as-of date for features and the length of the two windows that trend features compare.

    Data is not filtered at `as_of`: later activity counts as recent. For point-in-time correct
    features, filter the source tables with `holdfast.operators.history.tables_as_of` first.
    """

    as_of: date = date(2024, 12, 31)
    window_days: int = 90

    @property
    def recent_start(self) -> date:
        return self.as_of - timedelta(days=self.window_days)

    @property
    def older_start(self) -> date:
        return self.as_of - timedelta(days=2 * self.window_days)


@dataclass(frozen=True)
class DriftSettings:
    """Thresholds for drift detection.

    Kolmogorov-Smirnov p-values are exact when neither sample has more than `exact_sample_limit` values.
    Otherwise they use the asymptotic distribution, which slightly overestimates them for small samples.
    """

    significance: float = 0.05
    exact_sample_limit: int = 10_000

    def __post_init__(self):
        if self.exact_sample_limit > 20_000:
            raise ValueError(
                "Exact p-values can be had for samples of at most 20,000 values."
            )


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for data splitting and feature selection, and hyperparameters for the three model types."""

    seed: int = 42
    test_share: float = 0.2
    folds: int = 5

    min_variance: float = 0.01
    max_correlation: float = 0.9

    trees: int = 300
    max_depth: int = 5
    min_leaf_rows: int = 5

    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8

    inverse_penalty: float = 0.5
    max_iterations: int = 1000
