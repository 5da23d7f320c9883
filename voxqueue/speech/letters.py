"""Words as sequences of letters, and letters as short sequences of sounds.

Each letter has a few states with a mean each; all states share one covariance.
A word is the states of its letters in order. Recordings are cut into states, or
recognized as words, by the most probable path.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

STATES = 2
"""States of each letter."""
PAUSE = " "
"""The unit for silence and noise before, between and after words."""
WORD_COST = 12.0
"""Log probability that a word has to gain over a pause to be heard."""
STAY = np.log(0.7)
MOVE = np.log(0.3)


@dataclass
class Model:
    """``means`` has a row per unit and state, after ``whitening``; ``words`` are those that can be heard."""

    units: list[str]
    words: list[str]
    means: np.ndarray
    whitening: np.ndarray

    def states(self, text: str) -> np.ndarray:
        """Rows of ``means`` for each state of a text."""
        number = {x: k for k, x in enumerate(self.units)}
        return np.concatenate([number[x] * STATES + np.arange(STATES) for x in text])

    @cached_property
    def lexicon(self) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """The pause and all words, rows of ``means`` for their states, and the first and last state of each."""
        names = [PAUSE, *self.words]
        states = [self.states(x) for x in names]
        lasts = np.cumsum([len(x) for x in states]) - 1
        return names, np.concatenate(states), np.concatenate([[0], lasts[:-1] + 1]), lasts

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Log probability of each frame in each state, up to a constant."""
        white = features @ self.whitening
        return -0.5 * ((white ** 2).sum(axis=-1)[..., None] - 2 * white @ self.means.T + (self.means ** 2).sum(axis=1))


def flat_path(loud: np.ndarray, length: int) -> np.ndarray:
    """A first guess of a path: equal parts for all states but the pauses around them."""
    heard = np.flatnonzero(loud)
    first, last = (heard[0], heard[-1] + 1) if len(heard) else (0, len(loud))
    path = np.zeros(len(loud), np.int64)
    inner = length - 2 * STATES
    path[first:last] = STATES + np.arange(last - first) * inner // max(last - first, 1)
    path[last:] = length - 1
    return path


def align(scores: np.ndarray, skips: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best path through states in order, for each of several score arrays (shift, frame, state).

    ``skips`` marks states that may be entered from before the pause in front of
    them. Returns the total score per shift and the path of the best one.
    """
    shifts, frames, n = scores.shape
    total = np.full((shifts, n), -np.inf)
    total[:, 0] = scores[:, 0, 0]
    total[:, STATES] = scores[:, 0, STATES]
    steps = np.zeros((shifts, frames, n), np.int8)
    moved, skipped = np.full((2, shifts, n), -np.inf)
    skip = np.where(skips[1 + STATES:], MOVE, -np.inf)
    for t in range(1, frames):
        np.add(total[:, :-1], MOVE, out=moved[:, 1:])
        np.add(total[:, :-1 - STATES], skip, out=skipped[:, 1 + STATES:])
        total += STAY
        np.greater(moved, total, out=steps[:, t], casting="unsafe")
        np.maximum(total, moved, out=total)
        steps[:, t][skipped > total] = 2
        np.maximum(total, skipped, out=total)
        total += scores[:, t]
    ends = np.stack([total[:, -1], total[:, -1 - STATES]])
    best = int(ends.max(axis=0).argmax())
    state = n - 1 - STATES * int(ends[:, best].argmax())
    path = np.zeros(frames, np.int64)
    for t in range(frames - 1, -1, -1):
        path[t] = state
        state -= (0, 1, 1 + STATES)[steps[best, t, state]]
    return ends.max(axis=0), path


def hear(model: Model, features: np.ndarray) -> list[str]:
    """The most probable words of a recording, over all shifts of its spectrum."""
    names, rows, firsts, lasts = model.lexicon
    costs = np.full(len(names), WORD_COST)
    costs[0] = 0
    scores = model.scores(features)
    shifts, frames, _ = scores.shape
    every = np.arange(shifts)
    total = np.full((shifts, len(rows)), -np.inf)
    since = np.zeros((shifts, len(rows)), np.int64)
    entry = np.zeros(shifts)
    heard, begun = np.zeros((frames, shifts), np.int64), np.zeros((frames, shifts), np.int64)
    moved, came = np.empty_like(total), np.empty_like(since)
    for t in range(frames):
        np.add(total[:, :-1], MOVE, out=moved[:, 1:])
        moved[:, firsts] = entry[:, None] - costs
        came[:, 1:] = since[:, :-1]
        came[:, firsts] = t
        total += STAY
        np.copyto(since, came, where=moved > total)
        np.maximum(total, moved, out=total)
        total += scores[:, t].take(rows, axis=1)
        ends = total[:, lasts]
        heard[t] = ends.argmax(axis=1)
        begun[t] = since[every, lasts[heard[t]]]
        entry = ends.max(axis=1) + MOVE
    best, t, out = int(entry.argmax()), frames - 1, []
    while t >= 0:
        out.append(names[heard[t, best]])
        t = int(begun[t, best]) - 1
    return [x for x in reversed(out) if x != PAUSE]
