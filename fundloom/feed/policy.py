"""Failure criteria and retry policy for price service requests."""

from dataclasses import dataclass

# HTTP status codes at or above this value are errors.
FIRST_ERROR_STATUS = 400


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings: one attempt per timeout, with a fixed delay between attempts. All times are in seconds."""

    timeouts: tuple[float, ...] = (20, 30, 40)
    pause: float = 5

    @property
    def attempts(self) -> range:
        """The attempt numbers, starting at 1."""
        return range(1, len(self.timeouts) + 1)


STANDARD_POLICY = RetryPolicy()
