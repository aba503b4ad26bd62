"""Weights and thresholds used to compute risk scores from incidents."""

from dataclasses import dataclass

MAX_SCORE = 100
RISK_LEVELS = ("LOW", "MEDIUM", "HIGH")
SEVERE_THRESHOLD = 4


@dataclass(frozen=True)
class ScoringPolicy:
    """Configuration for scoring events and companies.

    Attributes:
        recency_steps: ``(maximum age in days, weight)`` pairs, in ascending order of age.
        floor_weight: The weight of events older than the last step.
        points_per_severity: Points per severity level at full confidence and weight.
        top_events: The number of top event scores used to compute a company's score.
        top_categories: The number of categories listed in a company profile.
        medium_from: The minimum company score classified as MEDIUM.
        high_from: The minimum company score classified as HIGH.
    """

    recency_steps: tuple[tuple[int, float], ...] = ((7, 1.0), (30, 0.8))
    floor_weight: float = 0.6
    points_per_severity: int = 20
    top_events: int = 5
    top_categories: int = 3
    medium_from: float = 40.0
    high_from: float = 70.0

    def __post_init__(self) -> None:
        if not self.ages or self.ages != sorted(set(self.ages)):
            raise ValueError(
                "recency_steps must name at least one age, in rising order"
            )
        weights = [weight for _, weight in self.recency_steps] + [self.floor_weight]
        if weights != sorted(weights, reverse=True) or self.floor_weight < 0:
            raise ValueError("weights must not rise with age or be negative")
        if min(self.points_per_severity, self.top_events, self.top_categories) < 1:
            raise ValueError(
                "points_per_severity, top_events and top_categories must be at least 1"
            )
        if not 0 <= self.medium_from <= self.high_from <= MAX_SCORE:
            raise ValueError(
                f"level thresholds must satisfy 0 <= medium_from <= high_from <= {MAX_SCORE}"
            )

    @property
    def ages(self) -> list[int]:
        """The age thresholds, in days, after which an event's recency weight decreases."""
        return [age for age, _ in self.recency_steps]


DEFAULT_POLICY = ScoringPolicy()
