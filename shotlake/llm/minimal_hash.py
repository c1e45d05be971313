"""A minimal perfect hash: every key of a fixed set gets a number of its own, from 0 without gaps."""

from __future__ import annotations

import numpy as np

from shotlake.llm.text_batches import mix

_U = np.uint64
#: Places per key in each round; more make rounds fewer.
ROOM = 2


class MinimalHash:
    """Slots for distinct 128-bit keys, given as an array of two 64-bit columns.

    In each round the keys that are alone at their place take it; the others
    try again in the next round. A key's slot is the number of taken places before its own. The
    key that stands in each slot is kept, so that a lookup is verified.
    """

    def __init__(self, keys: np.ndarray):
        self.rounds: list[tuple[np.ndarray, np.ndarray]] = []
        taken, rest = 0, keys
        while len(rest):
            place = self._place(rest, len(self.rounds), ROOM * len(rest))
            alone = np.bincount(place, minlength=ROOM * len(rest)) == 1
            self.rounds.append((alone, taken + np.cumsum(alone) - 1))
            taken += int(alone.sum())
            rest = rest[~alone[place]]
        self.keys = np.zeros_like(keys)
        slots = self._slots(keys)
        self.keys[slots] = keys
        if (self.keys[slots] != keys).any():
            raise ValueError("keys must be distinct")

    @staticmethod
    def _place(keys: np.ndarray, round_: int, size: int) -> np.ndarray:
        return (mix(keys[:, 0] + mix(keys[:, 1] + _U(round_))) % _U(size)).astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for k, (alone, number) in enumerate(self.rounds):
            place = self._place(keys[open_], k, len(alone))
            here = alone[place]
            slots[open_[here]] = number[place[here]]
            open_ = open_[~here]
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for keys outside the set."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int64)
        slots = self._slots(keys)
        return np.where((self.keys[slots] == keys).all(axis=1), slots, -1)
