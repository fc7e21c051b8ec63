"""Verify candidate pairs by exact similarity, one tile at a time.

As in a hash join, a tile's build side (one block of texts) is held in memory while its probe side
is streamed. Each probe is compared with the build-side texts that share one of its keys. Candidate
pairs are never materialized as rows.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import chain, groupby, islice, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from labtrail.llm.shingles import ShingleBag, probability_jaccard
from labtrail.llm.workers import Columns, map_batches
from labtrail.operators.groups import lookup_join
from labtrail.storage.scratch import MeasuredTable, measure

# Floating-point error can put a similarity that equals the threshold just below it.
SIMILARITY_TOLERANCE = 1e-9
# Tile roles, in sort order. HOST is the build side and GUEST the probe side. A PEER is on both
# sides, and probes only nodes with smaller ids.
HOST, PEER, GUEST = range(3)
# With at least this many candidates, a vectorized prefilter is cheaper than comparing each one.
_PREFILTER_MIN_SIZE = 8
_LINKS_PER_BATCH = 10_000


class TileMember(NamedTuple):
    """A text in a tile. `met` lists the nodes it has already been compared with."""

    tile: int
    role: int
    node: int
    group: int
    keys: list[int]
    met: list[int]
    bag: ShingleBag


def verified_links(
    visits: DataFrame, bags: MeasuredTable, threshold: float
) -> DataFrame:
    """Return enough links between groups (`first`, `second`) to connect all similar candidates.

    `visits` has every `TileMember` field except `bag`. `bags` has the `hashes` and `weights` of
    every node involved.
    """
    join_side = measure(visits).for_join
    if join_side.is_broadcast:
        members = bags.rows.join(join_side.rows, "node")
    else:
        members = lookup_join(join_side.rows, bags.for_join, ["node"])

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tiles = groupby(
            chain.from_iterable(map(_read_tile_members, batches)), attrgetter("tile")
        )
        links = chain.from_iterable(
            _find_tile_links(tile, threshold) for _, tile in tiles
        )
        while link_batch := list(islice(links, _LINKS_PER_BATCH)):
            yield dict(zip(("first", "second"), zip(*link_batch)))

    partitioned = members.repartition("tile").sortWithinPartitions("tile", "role")
    return map_batches(partitioned, verify_partition, "first long, second long")


class TileIndex:
    """A tile's build-side texts, indexed by key and by shingle."""

    def __init__(self, texts: Sequence[TileMember]):
        self.texts = texts
        self._nodes = np.array([text.node for text in texts], np.int64)
        self._by_node = _build_inverted_index([text.node] for text in texts)
        self._by_key = _build_inverted_index(text.keys for text in texts)
        self._by_met = _build_inverted_index(text.met for text in texts)

    def candidates(self, probe: TileMember) -> np.ndarray:
        """Return indices of texts sharing a key with `probe`, skipping pairs already compared."""
        is_candidate = np.zeros(len(self.texts), bool)
        for key in probe.keys:
            is_candidate[self._by_key.get(key, [])] = True
        for node in probe.met:
            is_candidate[self._by_node.get(node, [])] = False
        is_candidate[self._by_met.get(probe.node, [])] = False
        if probe.role == PEER:
            is_candidate &= self._nodes < probe.node
        return np.flatnonzero(is_candidate)

    def screened(
        self, indices: np.ndarray, bag: ShingleBag, cutoff: float
    ) -> np.ndarray:
        """Prefilter `indices`, dropping texts that overlap `bag` too little to reach `cutoff`."""
        if len(indices) < _PREFILTER_MIN_SIZE:
            return indices
        own, other = (shares[indices] for shares in self._shares(bag))
        return indices[own * other >= cutoff * (own + other - own * other)]

    def _shares(self, bag: ShingleBag) -> list[np.ndarray]:
        """Return, per text, the fractions of its weight and of `bag`'s on their shared shingles."""
        hashes, text_ids, shares = self._index
        starts = np.searchsorted(hashes, bag.hashes)
        counts = np.searchsorted(hashes, bag.hashes, "right") - starts
        hits = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
            counts.sum()
        )
        hit_weights = (shares[hits], np.repeat(bag.weights / bag.weights.sum(), counts))
        return [
            np.bincount(text_ids[hits], weights, len(self.texts))
            for weights in hit_weights
        ]

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All shingle hashes in sorted order, with their text indices and normalized weights."""
        hashes, weights = zip(*(text.bag for text in self.texts))
        text_ids = np.repeat(np.arange(len(hashes)), list(map(len, hashes)))
        shares = np.concatenate(
            [text_weights / text_weights.sum() for text_weights in weights]
        )
        hashes = np.concatenate(hashes)
        order = np.argsort(hashes)
        return hashes[order], text_ids[order], shares[order]


def split_build_and_probe(
    members: Iterator[TileMember],
) -> tuple[TileIndex, Iterator[TileMember]]:
    """Split a tile's members, sorted by role, into a build-side index and a lazy probe iterator."""
    build_side, probes = [], []
    for member in members:
        if member.role != HOST:
            probes.append(member)
        if member.role == GUEST:
            break
        build_side.append(member)
    return TileIndex(build_side), chain(probes, members)


def _build_inverted_index(value_lists: Iterable[list[int]]) -> dict[int, np.ndarray]:
    """Map each value to the indices of the lists that contain it."""
    postings = defaultdict(list)
    for i, values in enumerate(value_lists):
        for value in values:
            postings[value].append(i)
    return {value: np.array(indices) for value, indices in postings.items()}


def _read_tile_members(batch: pa.RecordBatch) -> Iterator[TileMember]:
    hashes, weights = (batch[name].values.to_numpy() for name in ShingleBag._fields)
    bounds = pairwise(batch["hashes"].offsets.to_pylist())
    bags = (ShingleBag(hashes[start:end], weights[start:end]) for start, end in bounds)
    return map(
        TileMember, *(batch[name].to_pylist() for name in TileMember._fields[:-1]), bags
    )


def _find_tile_links(
    members: Iterator[TileMember], threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of a tile's similar pairs, skipping groups already connected."""
    (index, probes), cutoff = (
        split_build_and_probe(members),
        threshold - SIMILARITY_TOLERANCE,
    )
    roots = np.array([text.group for text in index.texts], np.int64)
    parents: dict[int, int] = {}
    for probe in probes:
        root = probe.group
        while root in parents:
            root = parents[root]
        candidates = index.candidates(probe)
        for i in index.screened(
            candidates[roots[candidates] != root], probe.bag, cutoff
        ).tolist():
            low, high = sorted((root, int(roots[i])))
            if (
                low != high
                and probability_jaccard(probe.bag, index.texts[i].bag) >= cutoff
            ):
                parents[high] = root = low
                roots[roots == high] = low
                yield low, high
