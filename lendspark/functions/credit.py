"""Business rules for default labels and credit decisions."""

from __future__ import annotations

from dataclasses import dataclass

from lendspark.functions.sql import literal

APPROVE = "Approve"
MANUAL_REVIEW = "Manual Review"
DECLINE = "Decline"

# Raw target value for a defaulted loan.
DEFAULTED = 2

# The standard classification threshold, and the thresholds used in reports.
DEFAULT_THRESHOLD = 0.5
REPORT_THRESHOLDS = (0.2, 0.35, 0.5)


def is_default(target: str = "target_raw") -> str:
    """Return 1 for a defaulted loan and 0 for any other target, including null."""
    return f"IF({target} = {DEFAULTED}, 1, 0)"


def predicts_default(
    pd: str = "pd_default", threshold: float = DEFAULT_THRESHOLD
) -> str:
    """Return 1 if the PD is at or above `threshold` and 0 if it is below."""
    return f"int({pd} >= {literal(threshold)})"


@dataclass(frozen=True)
class ReviewBand:
    """The probability of default (PD) range for manual review, from `low` (inclusive) to `high` (exclusive)."""

    low: float = 0.20
    high: float = 0.35

    def __post_init__(self) -> None:
        if not 0 <= self.low <= self.high <= 1:
            raise ValueError(
                f"a review band needs 0 <= low <= high <= 1, not {self.low} and {self.high}"
            )

    def approves(self, pd: str = "pd_default") -> str:
        return f"({pd} < {literal(self.low)})"

    def declines(self, pd: str = "pd_default") -> str:
        return f"({pd} >= {literal(self.high)})"

    def decision(self, pd: str = "pd_default") -> str:
        """Return the decision label. Any PD that is not below `high`, including null and NaN, is declined."""
        return (
            f"CASE WHEN {self.approves(pd)} THEN '{APPROVE}' "
            f"WHEN NOT {self.declines(pd)} THEN '{MANUAL_REVIEW}' ELSE '{DECLINE}' END"
        )


STANDARD_BAND = ReviewBand()
