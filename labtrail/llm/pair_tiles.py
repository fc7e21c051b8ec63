"""Count id pairs by direct addressing into tiles of the co-occurrence matrix.

Ids are assigned by descending frequency, so most pairs fall in a few tiles near the origin. These
are counted in dense arrays. Pairs in all other tiles are counted by sorting a coordinate list.
"""

import numpy as np

# Ids must be below 2**ID_BITS so that a pair fits in one 64-bit key.
ID_BITS = 31
# Each tile spans 2**TILE_BITS ids per side.
TILE_BITS = 8
# Only this many tiles along each axis, starting at the origin, are checked for density.
CORNER_TILES = 64
# A tile is dense if it has at least one entry per this many cells, bounding memory by input size.
CELLS_PER_ENTRY = 4


def encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each pair of ids as a single int64 key."""
    return left.astype(np.int64) << ID_BITS | right


def count_pairs(
    keys: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys from `encode_pair_keys` with their counts or summed `weights`."""
    tile_size = 1 << TILE_BITS
    tile_cells = 1 << 2 * TILE_BITS
    left = keys >> ID_BITS
    right = keys & (1 << ID_BITS) - 1
    row = left >> TILE_BITS
    column = right >> TILE_BITS
    overflow_tile = CORNER_TILES**2
    tiles = np.where(
        np.maximum(row, column) < CORNER_TILES,
        row * CORNER_TILES + column,
        overflow_tile,
    )
    dense_tiles = np.flatnonzero(
        np.bincount(tiles)[:overflow_tile] * CELLS_PER_ENTRY >= tile_cells
    )
    slots = np.full(overflow_tile + 1, -1)
    slots[dense_tiles] = range(len(dense_tiles))
    is_dense = slots[tiles] >= 0

    addresses = (
        slots[tiles] * tile_cells
        + (left & tile_size - 1) * tile_size
        + (right & tile_size - 1)
    )[is_dense]
    dense_counts = np.bincount(
        addresses, None if weights is None else weights[is_dense]
    )
    nonzero = np.flatnonzero(dense_counts)
    row, column = np.divmod(dense_tiles[nonzero // tile_cells], CORNER_TILES)
    dense_keys = encode_pair_keys(
        row * tile_size + nonzero % tile_cells // tile_size,
        column * tile_size + nonzero % tile_size,
    )

    if weights is None:
        sparse_keys, sparse_counts = np.unique(keys[~is_dense], return_counts=True)
    else:
        sparse_keys, inverse = np.unique(keys[~is_dense], return_inverse=True)
        sparse_counts = np.bincount(inverse, weights[~is_dense])
    return np.r_[dense_keys, sparse_keys], np.r_[
        dense_counts[nonzero], sparse_counts
    ].astype(np.int64)
