"""Logistic mixing of hashed-context bit predictors, as numpy arrays.

A token is spelled as its bytes and a closing space, each byte as eight bits. For
every bit, tables addressed by a hash of the last few bytes and the bits already
known hold how often a 1 followed. Their log odds are summed with weights that
depend on the bit's place (the gate), and a small adaptive table corrects the
mixed probability where it proved wrong. The chances of all tokens add up to one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of context per predictor; -1 stands for the whole token so far.
ORDERS = (0, 1, 2, 3, 4, -1)
SLOT_BITS = 19
SLOTS = 1 << SLOT_BITS
PRIOR = 0.4
#: Gates: eight bit places for the first, second, third and later bytes.
PLACES = 4
LEVELS = 24
CHUNK = 1 << 18

_U = np.uint64
_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)


def token_chunks(lengths: np.ndarray, data: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Tokens with a closing space each, in chunks: (tokens, bytes, bytes per token)."""
    ends = np.cumsum(lengths)
    a = 0
    while a < len(lengths):
        before = ends[a] - lengths[a]
        z = max(a + 1, int(np.searchsorted(ends, before + CHUNK, "right")))
        sizes = lengths[a:z] + 1
        spelled = np.full(int(sizes.sum()), 0x20, np.uint8)
        closing = np.zeros(len(spelled), bool)
        closing[np.cumsum(sizes) - 1] = True
        spelled[~closing] = data[before: ends[z - 1]]
        yield slice(a, z), spelled, sizes
        a = z


def contexts(spelled: np.ndarray, sizes: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """A context hash per predictor and byte, and each byte's place in its token."""
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(spelled)) - np.repeat(starts, sizes)
    values = spelled.astype(np.uint64) + _U(1)
    out, recent = [], np.zeros(len(spelled), np.uint64)
    for order in range(max(ORDERS) + 1):
        if order:
            earlier = np.zeros(len(spelled), np.uint64)
            earlier[order:] = values[:-order] if order else 0
            earlier[place < order] = 0
            recent = (recent + earlier) * _U(_MIX[1])
        if order in ORDERS:
            out.append((recent + _U(order + 1)) * _U(_MIX[0]))
    powers = np.cumprod(np.full(int(sizes.max()) + 1, _MIX[2], np.uint64))
    total = np.zeros(len(spelled) + 1, np.uint64)
    np.cumsum(values * powers[place], out=total[1:])
    out.append((total[:-1] - np.repeat(total[starts], sizes) + _U(99)) * _U(_MIX[0]))
    return out, place


def bits(spelled: np.ndarray, hashes: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """For each of the eight bits: its number, its values, and the slot in every table."""
    known = np.ones(len(spelled), np.uint64)
    for k in range(8):
        bit = (spelled >> (7 - k)) & 1
        spread = known * _U(_MIX[1])
        yield k, bit, [(((h ^ spread) * _U(_MIX[2])) >> _U(64 - SLOT_BITS)).astype(np.int64) for h in hashes]
        known = known * _U(2) + bit


def count_bits(lengths: np.ndarray, data: np.ndarray, counts: np.ndarray) -> None:
    """Add every token once to ``counts`` (predictors, 2, slots): all bits, and ones."""
    one = counts.dtype.type(1)  # adding another type is many times slower
    for _, spelled, sizes in token_chunks(lengths, data):
        hashes, _ = contexts(spelled, sizes)
        for _, bit, slots in bits(spelled, hashes):
            ones = bit.astype(bool)
            for table, at in zip(counts, slots, strict=True):
                np.add.at(table[0], at, one)
                np.add.at(table[1], at[ones], one)


def log_odds(ones: np.ndarray, total: np.ndarray) -> np.ndarray:
    return np.log((ones + PRIOR) / (total - ones + PRIOR)).astype(np.float32)


class Mixer:
    """Gated weights and the adaptive correction, learned online."""

    def __init__(self, weights: np.ndarray | None = None, corrections: np.ndarray | None = None):
        self.weights = np.full((8 * PLACES, len(ORDERS)), 0.3) if weights is None else weights
        #: Per gate and level of confidence: how many bits there were, and how many ones.
        self.corrections = np.zeros((2, 8 * PLACES, LEVELS)) if corrections is None else corrections

    @staticmethod
    def levels(mixed: np.ndarray) -> np.ndarray:
        return ((np.clip(mixed, -7.99, 7.99) + 8) * (LEVELS / 16)).astype(np.int64)

    def learn(self, lengths: np.ndarray, data: np.ndarray, counts: np.ndarray, rate: float = 0.02) -> int:
        """One pass over tokens that ``counts`` holds; each is predicted as if it weren't in there."""
        seen = 0
        for _, spelled, sizes in token_chunks(lengths, data):
            hashes, place = contexts(spelled, sizes)
            place = np.minimum(place, PLACES - 1)
            seen += len(spelled)
            for k, bit, slots in bits(spelled, hashes):
                inputs = np.stack([log_odds(np.maximum(0, t[1][at] - bit), np.maximum(0, t[0][at] - 1)) for t, at in zip(counts, slots, strict=True)])
                for part in np.array_split(np.arange(len(spelled)), max(1, len(spelled) // 8192)):
                    gate = place[part] * 8 + k
                    mixed = (self.weights[gate].T * inputs[:, part]).sum(0)
                    error = bit[part] - 1 / (1 + np.exp(-mixed))
                    size = np.maximum(1, np.bincount(gate, minlength=8 * PLACES))
                    for i in range(len(ORDERS)):
                        self.weights[:, i] += rate * np.bincount(gate, error * inputs[i, part], minlength=8 * PLACES) / size
                    cell = gate * LEVELS + self.levels(mixed)
                    self.corrections[0] += np.bincount(cell, minlength=8 * PLACES * LEVELS).reshape(-1, LEVELS)
                    self.corrections[1] += np.bincount(cell, bit[part], minlength=8 * PLACES * LEVELS).reshape(-1, LEVELS)
        return seen

    def log10_chances(self, lengths: np.ndarray, data: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """log10 of each token's probability, from log-odds ``tables`` (predictors, slots)."""
        out = np.zeros(len(lengths))
        middle = 1 / (1 + np.exp(-((np.arange(LEVELS) + 0.5) * 16 / LEVELS - 8)))
        refined = (self.corrections[1] + 20 * middle) / (self.corrections[0] + 20)
        weights = self.weights.astype(np.float32)
        for tokens, spelled, sizes in token_chunks(lengths, data):
            hashes, place = contexts(spelled, sizes)
            place = np.minimum(place, PLACES - 1)
            cost = np.zeros(len(spelled))
            for k, bit, slots in bits(spelled, hashes):
                gate = place * 8 + k
                mixed = np.zeros(len(spelled), np.float32)
                for i, at in enumerate(slots):
                    mixed += weights[gate, i] * tables[i][at]
                one = 0.5 / (1 + np.exp(-mixed)) + 0.5 * refined[gate, self.levels(mixed)]
                cost += np.log10(np.clip(np.where(bit, one, 1 - one), 1e-9, 1))
            out[tokens] = np.add.reduceat(cost, np.cumsum(sizes) - sizes)
        return out
