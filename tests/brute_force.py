"""Brute-force Python reference implementations used to verify the distributed statistics."""

import math
from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction


def pairwise_auc(scored: Sequence[tuple[float, int]]) -> float | None:
    positives, negatives = (
        [score for score, label in scored if label == target_label]
        for target_label in (1, 0)
    )
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return (
        u_statistic / (len(positives) * len(negatives))
        if positives and negatives
        else None
    )


def metrics_at_threshold(
    scored: Sequence[tuple[float, int]], threshold: float
) -> dict[str, Fraction]:
    predicted_positives = sum(score >= threshold for score, _ in scored)
    actual_positives = sum(label for _, label in scored)
    true_positives = sum(score >= threshold and label for score, label in scored)
    return {
        "precision_score": Fraction(true_positives, predicted_positives or 1),
        "recall_score": Fraction(true_positives, actual_positives or 1),
        "f1_score": Fraction(
            2 * true_positives, predicted_positives + actual_positives or 1
        ),
        "accuracy": Fraction(
            sum((score >= threshold) == label for score, label in scored), len(scored)
        ),
    }


def best_f1_threshold(scored: Sequence[tuple[float, int]]) -> float:
    return max(
        sorted({score for score, _ in scored}),
        key=lambda threshold: metrics_at_threshold(scored, threshold)["f1_score"],
    )


def ks_distance(a: Sequence[float], b: Sequence[float]) -> Fraction:
    if not a or not b:
        return Fraction(0)
    a, b = sorted(a), sorted(b)
    return max(
        abs(Fraction(bisect_right(a, x), len(a)) - Fraction(bisect_right(b, x), len(b)))
        for x in {*a, *b}
    )


def exact_ks_p_value(n: int, m: int, distance: Fraction) -> float:
    """Compute the exact KS p-value from an integer count of lattice paths strictly within `distance` of the diagonal."""
    limit = math.ceil(distance * n * m)
    paths = [1] + [0] * m
    for i in range(n + 1):
        for j in range(m + 1):
            paths[j] = (
                paths[j] + (paths[j - 1] if j else 0)
                if abs(i * m - j * n) < limit
                else 0
            )
    return float(1 - Fraction(paths[m], math.comb(n + m, n)))


def limiting_ks_p_value(n: int, m: int, distance: Fraction) -> float:
    z = distance * math.sqrt(n * m / (n + m))
    return (
        1.0
        if z < 0.2
        else 2
        * sum((-1) ** (k - 1) * math.exp(-2 * (k * z) ** 2) for k in range(1, 200))
    )
