"""Which students a tree learns from, and with what weights.

A draw is a hash of the student's key and the draw's seed. It is therefore the same after a retry
or a restart and for any partitioning, and it can be repeated later for an audit.
"""

import hashlib

import numpy as np

from labtrail.models.settings import Booster

# What `draw_for` returns.
SAMPLING_SPEC_TYPE = (
    "struct<fold: int, seed: bigint, row_share: double, temperature: double>"
)
# The five constants of the XXH64 hash.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5


def derive_seed(*parts: float) -> int:
    """A 63-bit seed that has nothing in common with that of other `parts`."""
    digest = hashlib.sha256(repr([float(part) for part in parts]).encode()).digest()
    return int.from_bytes(digest[:8]) >> 1


def make_sampling_spec(booster: Booster, fold: int, tree: int, seed: int) -> dict:
    """The draw of a model's tree, numbered from 1. Boosters that sample alike draw alike."""
    sampling = {
        "row_share": booster.row_share,
        "temperature": booster.weight_temperature,
    }
    turn = (tree - 1) // booster.redraw_every
    return {
        "fold": fold,
        "seed": derive_seed(seed + fold, turn, *sampling.values()),
        **sampling,
    }


def sample_weight_sql(draw: str, student: str) -> str:
    """SQL for a student's weight in a draw: 0 if they are held out or not drawn."""

    def uniform(purpose: int) -> str:
        bits = f"shiftrightunsigned(xxhash64({student}, {draw}.seed, {purpose}), 12)"
        return f"({bits} + 0.5D) / {2**52}"

    weight = (
        f"IF({draw}.temperature = 0, 1D, pow(-ln({uniform(1)}), {draw}.temperature))"
    )
    return f"IF(fold <> {draw}.fold AND {uniform(0)} < {draw}.row_share, {weight}, 0D)"


def compute_sample_weights(
    draw: dict, keys: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """`drawn_weight` for arrays of students, whose `keys` are their unsigned `xxhash64`."""
    seed = _rotate_left(np.array([draw["seed"]], np.uint64) * _P2, 31) * _P1
    seeded = _mix_bits(_rotate_left((keys + (_P5 + 8)) ^ seed, 27) * _P1 + _P4)

    def uniform(purpose: int) -> np.ndarray:
        bits = (
            _mix_bits(
                _rotate_left((seeded + (_P5 + 4)) ^ (purpose * _P1), 23) * _P2 + _P3
            )
            >> 12
        )
        return (bits.view(np.int64) + 0.5) / 2**52

    is_drawn = folds != draw["fold"]
    if draw["row_share"] < 1:
        is_drawn &= uniform(0) < draw["row_share"]
    return is_drawn * (
        (-np.log(uniform(1))) ** draw["temperature"] if draw["temperature"] else 1.0
    )


def _rotate_left(bits: np.ndarray, places: int) -> np.ndarray:
    return bits << places | bits >> 64 - places


def _mix_bits(bits: np.ndarray) -> np.ndarray:
    bits = (bits ^ bits >> 33) * _P2
    bits = (bits ^ bits >> 29) * _P3
    return bits ^ bits >> 32
