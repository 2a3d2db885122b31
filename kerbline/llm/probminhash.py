"""Weighted word shingles, their probability Jaccard similarity, and the ProbMinHash signature that estimates it.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard Similarity",
2020. When no shingle repeats, probability Jaccard equals the standard Jaccard similarity.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from kerbline.llm.tasks import mix64

_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)


class Shingles(NamedTuple):
    """A text's distinct shingle ``hashes`` in ascending order, with their relative frequencies as ``weights``."""

    hashes: np.ndarray
    weights: np.ndarray


def extract_shingles(text: str, ngram_size: int) -> Shingles:
    """Hash the word n-grams of a text, lowercased and split on ASCII whitespace. A shorter text yields one shingle."""
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, text.lower().encode().split()), np.uint64
    )
    hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 1), np.uint64)
    for offset in range(min(ngram_size, len(word_hashes))):
        hashes = (
            hashes * _SPLITMIX_INCREMENT + word_hashes[offset : offset + len(hashes)]
        )
    unique_hashes, counts = np.unique(mix64(hashes), return_counts=True)
    return Shingles(unique_hashes, counts / len(hashes))


def compute_signature(shingles: Shingles, n_slots: int) -> np.ndarray:
    """Compute the ProbMinHash signature: for each slot, the hash of the shingle with the earliest arrival time.

    Each shingle seeds a Poisson process with its weight as the rate, and each arrival is assigned to a random slot.
    A shingle is pruned once its elapsed time reaches the largest per-slot minimum, as it can no longer update a slot.
    """
    min_times = np.full(n_slots, np.inf)
    signature = np.zeros(n_slots, np.uint64)
    (hashes, weights), elapsed, n_drawn = shingles, np.zeros(len(shingles.hashes)), 0
    while len(hashes):
        # Filling every slot takes about n_slots * log(n_slots) arrivals in total (coupon collector's problem).
        n_arrivals = math.ceil(n_slots * math.log(n_slots + 1) / len(hashes))
        bits = mix64(
            hashes
            + np.arange(n_drawn + 1, n_drawn + n_arrivals + 1, dtype=np.uint64)[:, None]
            * _SPLITMIX_INCREMENT
        )
        slots = ((bits & np.uint64(0xFFFFFF)) * np.uint64(n_slots) >> 24).view(np.int64)
        interarrival_times = -np.log(((bits >> 24).view(np.int64) + 0.5) / (1 << 40))
        times = elapsed + np.cumsum(interarrival_times, axis=0) / weights
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        min_indices = np.flatnonzero(times == min_times[slots])
        signature[slots.ravel()[min_indices]] = hashes[min_indices % len(hashes)]
        active = times[-1] < min_times.max()
        hashes = hashes[active]
        weights = weights[active]
        elapsed = times[-1][active]
        n_drawn = n_drawn + n_arrivals
    return signature


def compute_band_keys(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of a signature to a 64-bit key. Equal keys indicate the same band index and slot values."""
    slot_hashes = mix64(
        signature + np.arange(len(signature), dtype=np.uint64) * _SPLITMIX_INCREMENT
    )
    return slot_hashes.reshape(n_bands, -1).sum(axis=1).view(np.int64)


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Compute the exact similarity: the sum over shared shingles i of 1 / sum_j max(x[j] / x[i], y[j] / y[i]).

    After sorting by x / y, the maximum is the y term for every j <= i and the x term for every j > i.
    """
    _, left_indices, right_indices = np.intersect1d(
        left.hashes, right.hashes, assume_unique=True, return_indices=True
    )
    x = left.weights[left_indices]
    y = right.weights[right_indices]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
    )
