"""Logistic mixing of what follows the preceding words, as numpy arrays.

Running text is predicted word by word. The first bits of a word's fingerprint
name its class; for every bit, tables addressed by a hash of no, one or two
preceding words and the bits already known hold how often a 1 followed in the
training text. Their log odds are summed with weights that depend on how well
the contexts are known (the gate). The chances of all classes add up to one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from staffwise.llm.bit_mixing import log_odds
from staffwise.llm.blocks import scramble

#: Predictors: one for each number of preceding words, from none to two.
CONTEXTS = 3
CLASS_BITS = 12
CLASSES = 1 << CLASS_BITS
SLOT_BITS = 21
SLOTS = 1 << SLOT_BITS
#: Bits that share one hash; their counts lie side by side.
GROUP = 4
#: Gates: unknown, rare or well-known context, for one and for two preceding words.
GATES = 9
WELL_KNOWN = 4
CHUNK = 1 << 14

_U = np.uint64
_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def classes(prints: np.ndarray) -> np.ndarray:
    return (prints >> _U(64 - CLASS_BITS)).astype(np.int64)


def preceding(prints: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """A hash of the no, one and two words before each word, in reading order; texts start afresh."""
    out = np.zeros((CONTEXTS, len(prints)), np.uint64)
    for n in range(1, CONTEXTS):
        earlier = np.ones(len(prints), np.uint64)
        earlier[n:] = np.where(texts[n:] == texts[:-n], prints[:-n], _U(1))
        out[n] = scramble(out[n - 1] * _U(_MIX[1]) + earlier + _U(n))
    return out


def bits(codes: np.ndarray, contexts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each bit of the classes: its values, and the slot in every table."""
    for k in range(0, CLASS_BITS, GROUP):
        known = ((codes >> (CLASS_BITS - k)) + (1 << k)).astype(np.uint64) * _U(_MIX[0])
        lines = (((contexts ^ known) * _U(_MIX[1])) >> _U(64 - SLOT_BITS + GROUP)).astype(np.int64) << GROUP
        place = np.ones(len(codes), np.int64)
        for j in range(k, k + GROUP):
            bit = (codes >> (CLASS_BITS - 1 - j)) & 1
            yield bit, lines + place
            place = place * 2 + bit


def chunks(codes: np.ndarray, contexts: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    for a in range(0, len(codes), CHUNK):
        yield slice(a, a + CHUNK), codes[a: a + CHUNK], contexts[:, a: a + CHUNK]


def count_words(codes: np.ndarray, contexts: np.ndarray, counts: np.ndarray) -> None:
    """Add every word of running text to ``counts`` (predictors, 2, slots): all bits, and ones."""
    one = counts.dtype.type(1)  # adding another type is many times slower
    for _, some, before in chunks(codes, contexts):
        for bit, slots in bits(some, before):
            ones = bit.astype(bool)
            for table, at in zip(counts, slots, strict=True):
                np.add.at(table[0], at, one)
                np.add.at(table[1], at[ones], one)


def paired(counts: np.ndarray) -> np.ndarray:
    """Both counts of a slot as one complex number, so that one look-up finds them."""
    pairs = np.empty((len(counts), counts.shape[2]), np.complex64)
    pairs.real, pairs.imag = counts[:, 0], counts[:, 1]
    return pairs


def certainty(total: np.ndarray) -> np.ndarray:
    """0 for an unknown context, 1 for a rare and 2 for a well-known one."""
    return (total > 0).astype(np.uint8) + (total >= WELL_KNOWN)


def predictions(counts: np.ndarray) -> np.ndarray:
    """Log odds and certainty of every slot, again as one complex number."""
    return paired(np.stack([log_odds(counts[:, 1], counts[:, 0]), certainty(counts[:, 0])], 1))


class WordMixer:
    """Gated weights of the predictors, learned online."""

    def __init__(self, weights: np.ndarray | None = None):
        if weights is None:
            weights = np.full((GATES, CONTEXTS), 0.5)
            weights[0] = 1, 0, 0
        self.weights = weights

    def learn(self, codes: np.ndarray, contexts: np.ndarray, pairs: np.ndarray, rate: float = 0.05) -> int:
        """One pass over text that ``pairs`` counts; each word is predicted as if it weren't in there."""
        for _, some, before in chunks(codes, contexts):
            for bit, slots in bits(some, before):
                held = np.stack([t[at] for t, at in zip(pairs, slots, strict=True)])
                one = bit.astype(np.float32)
                total, ones = held.real - np.float32(1), held.imag - one
                inputs = log_odds(ones, total)
                gate = certainty(total[1]) * 3 + certainty(total[2])
                weights = self.weights.astype(np.float32)
                error = one - 1 / (1 + np.exp(-sum(weights[gate, i] * x for i, x in enumerate(inputs))))
                size = np.maximum(1, np.bincount(gate, minlength=GATES))
                for i in range(CONTEXTS):
                    self.weights[:, i] += rate * np.bincount(gate, error * inputs[i], minlength=GATES) / size
        return len(codes)

    def log10_chances(self, codes: np.ndarray, contexts: np.ndarray, known: np.ndarray) -> np.ndarray:
        """log10 of each class's probability after its preceding words, from ``predictions``."""
        out = np.zeros(len(codes))
        weights = np.ascontiguousarray(self.weights.T, np.float32)
        for part, some, before in chunks(codes, contexts):
            for bit, slots in bits(some, before):
                held = [t[at] for t, at in zip(known, slots, strict=True)]
                gate = (held[1].imag * 3 + held[2].imag).astype(np.int64)
                mixed = sum(w[gate] * h.real for w, h in zip(weights, held, strict=True))
                out[part] -= np.log(1 + np.exp(np.where(bit, -mixed, mixed)))
        return out / np.log(10)
