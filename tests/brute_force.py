"""Pure-Python reference implementation of the spike rules, using exact arithmetic to validate Spark's results."""

from fractions import Fraction


def is_spike(detector: str, current_window: dict, baseline: list[dict]) -> bool | None:
    """Return whether the window is a spike, or None on insufficient data. Compares squares to avoid square roots."""
    current_orders = current_window["order_count"]
    baseline_orders = sum(row["order_count"] for row in baseline)
    if len(baseline) < 5 or baseline_orders < 100 or current_orders < 10:
        return None
    if detector == "failure_rate_spike":
        baseline_mean = Fraction(
            sum(row["failed_order_count"] for row in baseline) + 1, baseline_orders + 2
        )
        deviation = (
            Fraction(current_window["failed_order_count"], current_orders)
            - baseline_mean
        )
        return (
            deviation > Fraction(15, 100)
            and deviation**2 > 9 * baseline_mean * (1 - baseline_mean) / current_orders
        )
    revenues = [Fraction(row["completed_revenue"]) for row in baseline]
    baseline_mean = sum(revenues) / len(revenues)
    if not baseline_mean:
        return None
    deviation = Fraction(current_window["completed_revenue"]) - baseline_mean
    return deviation > baseline_mean / 2 and deviation**2 * len(revenues) > 9 * sum(
        (revenue - baseline_mean) ** 2 for revenue in revenues
    )


def get_expected_status(
    detector: str, current_window: dict, baseline: list[dict]
) -> str:
    return {None: "insufficient_data", True: "flagged", False: "normal"}[
        is_spike(detector, current_window, baseline)
    ]
