"""When a ranking that settles slowly may leap ahead.

Where groups of pages keep all their score, what a ranking still lacks shrinks
by the damping in each step, and alternates if they link to and fro. Once that
is so, the steps to come are known, and a step can take them all at once: a
step from x to y with the factor f leads to (y - f * x) / (1 - f) instead.
"""

from __future__ import annotations


class Leaps:
    """Chooses the factor of each next step from the largest relative change of the last one.

    A leap takes two steps, with the damping and with its negative. It can raise
    what shrinks in yet another way, as in longer circles of links. So the next
    leap only comes if the last one saved steps.
    """

    def __init__(self, damping: float):
        self.damping, self.factor, self.last = damping, 0.0, None
        self.expected = float("inf")  # the change by now without the last leap

    def factor_after(self, change: float) -> float:
        """The factor of the next step; 0 for a plain one."""
        steady = self.last is not None and 0.9 * self.damping * self.last < change <= self.last
        self.last, self.expected = change, self.expected * self.damping
        if self.factor > 0:
            self.factor = -self.damping
        elif self.factor == 0 and steady and change < self.expected / 2:
            self.factor, self.expected = self.damping, change
        else:
            self.factor = 0.0
        return self.factor


def steps_ahead(factor: float) -> float:
    """How many times its own change a step with this factor adds on top."""
    return factor / (1 - factor)
