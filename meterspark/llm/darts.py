"""DartMinHash signatures of weighted sets (Christiani, "DartMinHash", 2020).

Each element seeds a unit-rate Poisson process of points ("darts") on a weight-by-rank plane. A dart
hits a weighted set if it lies below its element's weight. Each dart is hashed to one signature
position, and each position keeps its lowest-rank hit. The probability that two sets match at a
position is then exactly their weighted Jaccard similarity.

Only low-rank darts matter, so a signature of size k costs about ``elements + k log k`` hashes
instead of ``elements * k``.
"""

import math

import numpy as np

from meterspark.llm.batches import GOLDEN_GAMMA, mix64, expand_run_lengths

# CDF of Poisson(1), the number of darts in a cell of unit area.
POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(18)])


def compute_signature(
    elements: np.ndarray, weights: np.ndarray, size: int
) -> np.ndarray:
    """Compute the signature of non-empty, distinct 64-bit ``elements`` with positive weights."""
    # This initial limit fills every position about 95% of the time. It does not affect the result.
    max_rank = size * (math.log(size) + 3) / weights.sum()
    while True:
        dart_hashes, ranks = _generate_darts(elements, weights, max_rank)
        min_ranks = np.full(size, np.inf)
        np.minimum.at(min_ranks, (dart_hashes % size).view(np.int64), ranks)
        if min_ranks.max() < np.inf:
            return mix64(min_ranks.view(np.uint64))
        max_rank *= 2


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_rank: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and ranks of the darts that hit the set with a rank below ``max_rank``.

    Region ``r`` of an element spans weights ``2**r - 1`` to ``2**(r + 1) - 1`` and is split along
    the rank axis into cells of unit area. A cell's darts depend only on its element, region and
    cell index.
    """
    element_idx, level = expand_run_lengths(
        np.ceil(np.log2(weights + 1)).astype(np.int64)
    )
    region_span = np.exp2(level)
    coverage = (weights[element_idx] + 1) / region_span - 1
    region_seed = mix64(elements[element_idx] + level.view(np.uint64) * GOLDEN_GAMMA)

    region_idx, cell_pos = expand_run_lengths(
        np.ceil(max_rank * region_span).astype(np.int64)
    )
    cell_seed = mix64(region_seed[region_idx] + cell_pos.view(np.uint64) * GOLDEN_GAMMA)

    cell_idx, dart_pos = expand_run_lengths(
        POISSON_CDF.searchsorted(_hash_to_uniform(cell_seed))
    )
    rank_hashes = mix64(
        cell_seed[cell_idx] + (dart_pos + 1).view(np.uint64) * GOLDEN_GAMMA
    )
    dart_hashes = mix64(rank_hashes + GOLDEN_GAMMA)
    region_idx = region_idx[cell_idx]
    ranks = (cell_pos[cell_idx] + _hash_to_uniform(rank_hashes)) / region_span[
        region_idx
    ]
    hit_idx = np.flatnonzero(
        (ranks < max_rank) & (_hash_to_uniform(dart_hashes) < coverage[region_idx])
    )
    return dart_hashes[hit_idx], ranks[hit_idx]


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 11).view(np.int64) * 2.0**-53
