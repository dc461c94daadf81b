"""Helpers for running keyed state update functions without Spark."""

from itertools import pairwise

import pandas as pd


class KeyedStateHarness:
    """Apply a state update function to micro-batches of dicts, keeping separate state per key."""

    def __init__(self, step, key):
        self.step, self.key, self.states = step, key, {}

    def __call__(self, rows):
        emitted = []
        for key in set(map(self.key, rows)):
            group_pdf = pd.DataFrame([row for row in rows if self.key(row) == key])
            self.states[key], output = self.step(key, group_pdf, self.states.get(key))
            emitted += output
        return emitted


def split_into_micro_batches(rows, rng):
    """Split rows into randomly sized micro-batches and shuffle the rows within each."""
    boundaries = sorted(
        {0, len(rows), *rng.choices(range(len(rows) + 1), k=rng.choice([0, 3, 40]))}
    )
    return [
        rng.sample(rows[start:stop], stop - start)
        for start, stop in pairwise(boundaries)
    ]
