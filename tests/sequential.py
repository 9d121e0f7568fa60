"""Sequential reference implementation of per-ad exponential moving averages."""

from collections import defaultdict


class MovingAverages:
    def __init__(self, alpha: float = 0.001):
        self._alpha = alpha
        self._of_ad = defaultdict(lambda: (0.0, 0.0))

    def add(self, ad_id: str, clicked: bool) -> tuple[float, float]:
        """Record a click or impression and return the ad's click and impression averages."""
        clicks, impressions = self._of_ad[ad_id]
        self._of_ad[ad_id] = (
            clicks * (1 - self._alpha) + self._alpha * clicked,
            impressions * (1 - self._alpha) + self._alpha * (not clicked),
        )
        return self._of_ad[ad_id]
