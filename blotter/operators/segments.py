"""The best cut of a series of daily counts into stretches of constant level.

A stretch of ``days`` days with ``n`` counts scores ``2 n ln(n / days)``, which is
twice the log likelihood of a constant Poisson rate but for terms that all cuts
share, and each stretch costs a fixed penalty.  The score is convex in where a
cut lies within a run of equal counts, so only the ends of such runs can be best
and a long run of empty days costs one step.  A start that a later one has
overtaken before the penalty can never lead again and is left out from then on."""

from __future__ import annotations

import numpy as np


def equal_runs(day: np.ndarray, n: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """``(starts, counts)`` of the runs of equal daily counts from ``first`` to
    ``last``, given the sorted days with counts."""
    starts = np.unique(np.concatenate(([first], day, day + 1)))
    starts = starts[starts <= last]
    counts = np.zeros(len(starts), np.int64)
    counts[np.searchsorted(starts, day)] = n
    new = np.concatenate(([True], counts[1:] != counts[:-1]))
    return starts[new], counts[new]


def best_cut(days: np.ndarray, n: np.ndarray, penalty: float) -> list[int]:
    """The positions at which the best stretches start, for runs of ``days`` days
    with ``n`` counts a day."""
    day, total = (np.concatenate(([0], np.cumsum(c))) for c in (days, days * n))
    best, back = np.zeros(len(day)), np.zeros(len(day), np.int64)
    open_starts = np.zeros(1, np.int64)
    for end in range(1, len(day)):
        counts = total[end] - total[open_starts]
        rate = np.maximum(counts, 1) / (day[end] - day[open_starts])
        score = best[open_starts] + 2 * counts * np.log(rate)
        at = score.argmax()
        best[end], back[end] = score[at] - penalty, open_starts[at]
        open_starts = np.append(open_starts[score > best[end]], end)
    cuts, end = [], len(day) - 1
    while end:
        end = int(back[end])
        cuts.append(end)
    return cuts[::-1]
