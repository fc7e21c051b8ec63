import random
from collections import Counter, defaultdict
from itertools import combinations, groupby
from operator import attrgetter

import pytest

from labtrail.llm import near_dedup, tiling
from labtrail.llm.components import connected_components
from labtrail.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from labtrail.llm.verification import TileMember, split_build_and_probe
from tests.llm import corpus
from tests.llm.test_shingles import reference_shingle_counts, reference_similarity


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def brute_force_near_dedup(rows):
    """Compare all pairs of texts and yield `(doc_id, class_id, class_size, kept)` for each row."""
    bags = [reference_shingle_counts(text) for _, text in rows]
    edges = [
        (i, j)
        for (i, x), (j, y) in combinations(enumerate(bags), 2)
        if not x.keys().isdisjoint(y) and reference_similarity(x, y) >= 0.8 - 1e-9
    ]
    clusters = defaultdict(list)
    for row_index, root in reference_connected_components(
        range(len(rows)), edges
    ).items():
        clusters[root].append(rows[row_index][0])
    for doc_ids in clusters.values():
        doc_ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        yield from (
            (doc_id, doc_ids[0], len(doc_ids), rank == 0)
            for rank, doc_id in enumerate(doc_ids)
        )


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_near_duplicate_rows():
    """Build rows with edits above and below the threshold, a transitive chain, a shared passage and a boundary pair."""
    original = corpus.generate_text(200, 200)
    passage = corpus.generate_text(201, 90)
    chain_words = corpus.generate_text(202, 400).split()
    unique_words = [f"w{i}" for i in range(54)]
    texts = [
        *(apply_random_edits(original, seed % 8, seed) for seed in range(48)),
        *(" ".join(chain_words[start : start + 150]) for start in range(0, 250, 12)),
        *(passage + " " + corpus.generate_text(300 + i, 8 + i) for i in range(40)),
        " ".join(unique_words),
        " ".join(unique_words[:44]),
    ]
    random.Random(0).shuffle(texts)
    return [
        *corpus.make_edge_case_rows(),
        *enumerate(texts, 100),
        (100, texts[0]),
        (None, original),
    ]


def assert_matches_brute_force(spark, rows, similarity=SimilarityConfig()):
    actual_df = find_near_duplicates(
        corpus.with_conflicting_columns(corpus.make_documents(spark, rows)), similarity
    )
    assert corpus.sort_rows(actual_df.drop("doc_key").collect()) == corpus.sort_rows(
        brute_force_near_dedup(rows)
    )


@pytest.fixture
def passes(monkeypatch):
    """Record each verification pass's tiles as lists of `TileMember`s without shingle bags."""
    recorded_passes = []
    original_verified_links = near_dedup.verified_links

    def spy_verified_links(members_df, *args):
        members = sorted(
            TileMember(**row.asDict(), bag=None) for row in members_df.collect()
        )
        recorded_passes.append(
            [list(tile) for _, tile in groupby(members, attrgetter("tile"))]
        )
        return original_verified_links(members_df, *args)

    monkeypatch.setattr(near_dedup, "verified_links", spy_verified_links)
    return recorded_passes


def count_candidate_pairs(passes):
    """Count how many times each node pair is generated as a candidate."""
    tile_splits = (
        split_build_and_probe(iter(tile)) for tiles in passes for tile in tiles
    )
    return Counter(
        frozenset((probe.node, build_side.texts[index].node))
        for build_side, probe_side in tile_splits
        for probe in probe_side
        for index in build_side.candidates(probe)
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(block_bytes=20_000)]
)
def test_clusters_match_brute_force(spark, similarity):
    assert_matches_brute_force(spark, make_near_duplicate_rows(), similarity)


def test_near_misses_use_two_passes_with_small_tiles_and_no_duplicate_pairs(
    spark, passes
):
    original = corpus.generate_text(3, 100)
    rows = [(seed, apply_random_edits(original, 2, seed)) for seed in range(700)]
    find_near_duplicates(
        corpus.make_documents(spark, rows), SimilarityConfig(block_bytes=100_000)
    )
    pair_counts = count_candidate_pairs(passes)
    assert len(passes) == 2 and max(map(len, passes[1])) < len(rows) / 5
    assert len(pair_counts) > 100_000 and set(pair_counts.values()) == {1}


def test_near_miss_does_not_trigger_cross_block_comparisons_within_large_cluster(
    spark, passes
):
    original = corpus.generate_text(4, 200)
    rows = [(doc_id, f"{original} end{doc_id}") for doc_id in range(600)]
    rows += [(600 + seed, apply_random_edits(original, 7, seed)) for seed in range(3)]
    rows += [
        (700 + seed, apply_random_edits(original, 7, seed) + " end")
        for seed in range(3)
    ]
    deduplicated_df = drop_near_duplicates(
        corpus.make_documents(spark, rows), SimilarityConfig(block_bytes=50_000)
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 600, 601, 602]
    assert sum(map(len, passes[1])) < 4 * len(rows)


def test_tiling_covers_all_cross_cluster_pairs_in_bucket_without_join_fanout(
    spark, monkeypatch
):
    num_clusters, cluster_size = 24, 32
    nodes_df = spark.range(num_clusters * cluster_size).selectExpr(
        "id AS node",
        f"id - id % {cluster_size} AS group",
        "1000L AS bytes",
        "CAST(array() AS array<long>) AS pivots",
        "array(1L, 2L, 3L) AS keys",
        "0L AS first",
        "1D AS share",
    )
    fanout_ratios = []
    original_matched = tiling.matched

    def spy_matched(df, *args):
        joined_df = original_matched(df, *args)
        fanout_ratios.append(joined_df.count() / df.count())
        return joined_df

    monkeypatch.setattr(tiling, "matched", spy_matched)
    member_rows = tiling.build_candidate_tiles(nodes_df, 0.8, 2**22).collect()
    assert (
        max(fanout_ratios) == 1
        and len(member_rows) < 0.6 * num_clusters * num_clusters * cluster_size
    )
    members = sorted(TileMember(**row.asDict(), bag=None) for row in member_rows)
    pair_counts = count_candidate_pairs(
        [[list(tile) for _, tile in groupby(members, attrgetter("tile"))]]
    )
    cross_cluster_counts = [
        n
        for pair, n in pair_counts.items()
        if len({node // cluster_size for node in pair}) == 2
    ]
    assert cross_cluster_counts == [1] * (
        num_clusters * (num_clusters - 1) // 2 * cluster_size**2
    )


def test_clusters_match_brute_force_without_broadcast(spark, nothing_is_small):
    original = corpus.generate_text(1, 200)
    rows = [(seed, apply_random_edits(original, seed % 3, seed)) for seed in range(60)]
    rows += [
        (seed, apply_random_edits(original, 4 + seed % 3, seed))
        for seed in range(61, 80)
    ]
    assert_matches_brute_force(spark, [*rows, (60, corpus.generate_text(2))])


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, passes):
    rows = [
        (doc_id, corpus.generate_text(0, 90) + " " + corpus.generate_text(doc_id, 40))
        for doc_id in range(1, 401)
    ]
    assert drop_near_duplicates(corpus.make_documents(spark, rows)).count() == len(rows)
    assert 0 < count_candidate_pairs(passes).total() < 10 * len(rows)


def test_connected_components_on_path_star_and_random_graphs(spark, either_way):
    rng = random.Random(0)
    path = rng.sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((99, leaf) for leaf in range(50, 70)), (80, 80)]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    components = connected_components(
        spark.createDataFrame(edges, "first long, second long")
    )
    roots = reference_connected_components(range(200), edges)
    assert dict(components.rows.collect()) == {
        n: root for n, root in roots.items() if n != root
    }


def test_empty_input_returns_no_rows(no_docs):
    deduplicated_df = drop_near_duplicates(no_docs)
    assert (deduplicated_df.dtypes, deduplicated_df.collect()) == (no_docs.dtypes, [])
