"""Weighted MinHash using improved consistent weighted sampling (ICWS; Ioffe 2010).

Two weighted sets draw the same sample with a probability equal to their weighted Jaccard similarity.
For each element and sample, ``r`` and ``c`` follow Gamma(2, 1) and ``beta`` is uniform; then

    t = floor(ln(weight) / r + beta)        a = c / exp(r * (t - beta + 1))

and the sample is the element with the smallest ``a``, together with its ``t``.

Here the three variables are derived from independent exponentials ``e0``, ``e1`` and ``e2`` as
``c = e0 + e1``, ``r = ln(c / e0) + e2`` and ``beta = e2 / r``. This gives the same joint distribution and
makes ``a`` equal to ``e0`` at weight 1. Among the many unit-weight elements, only the one with the
smallest hash can therefore be selected, so the logarithms are skipped for the rest.
"""

from __future__ import annotations

import numpy as np

from heatwire.llm.blocks import RaggedArray, splitmix64

_POSITION_MASK = (1 << 30) - 1


def compute_weighted_minhash(
    sets: RaggedArray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return a signature of ``n_samples`` hashes per non-empty set. Elements must be well-mixed 64-bit values."""
    is_unit = weights == 1
    unit_sets = sets.where(is_unit)
    unit_starts = unit_sets.firsts
    is_candidate = ~is_unit
    is_candidate[np.flatnonzero(is_unit)[unit_starts]] = True
    candidates = sets.where(is_candidate)
    log_weights = np.log(weights[is_candidate])
    set_starts = candidates.firsts
    unit_indices = np.flatnonzero(is_unit[is_candidate])
    indices = np.arange(len(log_weights))

    samples = np.empty((n_samples, len(set_starts)), np.uint64)
    for sample_index, multiplier in enumerate(
        splitmix64(np.arange(1, n_samples + 1, dtype=np.uint64)) | 1
    ):
        seeds = candidates.values * multiplier
        seeds[unit_indices] = np.minimum.reduceat(
            unit_sets.values * multiplier, unit_starts
        )
        a, t = _draw_icws_samples(seeds, log_weights)
        # Positive floats sort like their bit patterns, so packing the index into the low bits gives the argmin.
        min_indices = (
            np.minimum.reduceat(
                a.view(np.int64) & ~_POSITION_MASK | indices, set_starts
            )
            & _POSITION_MASK
        )
        samples[sample_index] = seeds[min_indices] + t[min_indices].astype(
            np.int64
        ).view(np.uint64)
    return samples.T


def compute_band_hashes(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash each band."""
    bands = signatures.reshape(len(signatures), n_bands, signatures.shape[1] // n_bands)
    hashes = np.broadcast_to(np.arange(n_bands, dtype=np.uint64), bands.shape[:2])
    for sample_index in range(bands.shape[2]):
        hashes = splitmix64(hashes + bands[:, :, sample_index])
    return hashes.view(np.int64)


def _draw_icws_samples(
    seeds: np.ndarray, log_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    random_bits = splitmix64(seeds)
    e0 = -np.log1p(-_to_unit_interval(seeds >> 12, 52))
    e1 = -np.log(_to_unit_interval(random_bits >> 32, 32))
    e2 = -np.log(_to_unit_interval(random_bits & 0xFFFFFFFF, 32))
    c = e0 + e1
    r = np.log(c / e0) + e2
    beta = e2 / r
    t = np.floor(log_weights / r + beta)
    return c * np.exp(r * (beta - t - 1)), t


def _to_unit_interval(values: np.ndarray, n_bits: int) -> np.ndarray:
    return (values.view(np.int64) + 0.5) * 2.0**-n_bits
