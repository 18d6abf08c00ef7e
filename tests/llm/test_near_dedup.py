import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from heatwire.llm.blocks import RaggedArray, splitmix64
from heatwire.llm.components import connected_components
from heatwire.llm.corpus import staging
from heatwire.llm.near_dedup import NearDedupConfig, cluster_near_duplicates
from heatwire.llm.weighted_sampling import compute_weighted_minhash
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    id_order,
    generate_text,
    replace_random_words,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows


def compute_expected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node |= dict.fromkeys(merged, merged)
    return {frozenset(members) for members in component_by_node.values()}


def compute_expected_clusters(rows, config):
    def count_shingles(text):
        words = [word.decode().lower() for word in text.encode().split()]
        return Counter(
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, min(len(words), 1)))
        )

    term_freqs = {text or "": count_shingles(text or "") for _, text in rows}
    doc_freqs = Counter(shingle for tfs in term_freqs.values() for shingle in tfs)
    doc_freq_floor = min(
        max(config.rare_texts, config.rare_share * len(term_freqs)), len(term_freqs)
    )
    idf = {
        shingle: 1 + math.log(len(term_freqs) / max(doc_freq, doc_freq_floor))
        for shingle, doc_freq in doc_freqs.items()
    }
    vectors = {
        text: {s: (1 + math.log(tf)) * idf[s] for s, tf in tfs.items()}
        for text, tfs in term_freqs.items()
    }
    weight_sums = {text: sum(vector.values()) for text, vector in vectors.items()}

    def are_similar(a, b):
        overlap = sum(
            min(vectors[a][s], vectors[b][s])
            for s in vectors[a].keys() & vectors[b].keys()
        )
        return (
            overlap > 0
            and overlap / (weight_sums[a] + weight_sums[b] - overlap)
            >= config.threshold - 1e-12
        )

    for texts in compute_expected_components(
        vectors, [pair for pair in combinations(vectors, 2) if are_similar(*pair)]
    ):
        ids = sorted(
            (doc_id for doc_id, text in rows if (text or "") in texts), key=id_order
        )
        yield from ((doc_id, ids[0], len(ids), doc_id == ids[0]) for doc_id in ids)


@pytest.mark.parametrize("seed", range(4))
def test_minhash_collision_rate_approximates_weighted_jaccard(seed):
    weights = np.random.default_rng(seed).choice(
        [0, 0.2, 0.9, 1, 1, 1, 1.7, 6], (2, 12 * seed + 6)
    )
    rows, elements = np.nonzero(weights)
    sets = RaggedArray.with_lengths(
        splitmix64(elements.astype(np.uint64) + 1), np.bincount(rows)
    )
    signature_a, signature_b = compute_weighted_minhash(
        sets, weights[rows, elements], 4_000
    )
    assert (signature_a == signature_b).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.025
    )


def test_unit_weight_fast_path_matches_general_path():
    sets = RaggedArray.with_lengths(
        splitmix64(np.arange(1, 61, dtype=np.uint64)), [20, 0, 40]
    )
    weights = np.random.default_rng(0).choice([0.5, 1, 1, 2], 60)
    assert np.array_equal(
        compute_weighted_minhash(sets, weights, 300),
        compute_weighted_minhash(sets, weights * (1 + 1e-12), 300),
    )


def test_clusters_match_brute_force(spark):
    original = generate_text("original", 150)
    passage = generate_text("passage", 70)
    texts = [replace_random_words(original, i, i % 7) for i in range(70)]
    texts += [f"{passage} {generate_text(i, 4 + i)}" for i in range(40)]
    mutated_text = generate_text("drift", 120)
    texts += [
        mutated_text := replace_random_words(mutated_text, i, 2) for i in range(25)
    ]
    texts += [generate_text(i, 60) for i in range(100, 160)] + [
        original.upper(),
        "go go go go go go",
        "go " * 7,
    ]
    rows = list(enumerate(texts))
    config = NearDedupConfig(rare_texts=30, shard_texts=2, tile_bytes=6_000)
    expected = list(compute_expected_clusters(rows, config))
    assert len({size for _, _, size, _ in expected}) >= 3
    assert_rows_equal(
        cluster_near_duplicates(create_documents_df(spark, rows), config), expected
    )


def test_handles_edge_cases_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(14)]
    # Sharing 8 of 10 shingles meets the 0.8 threshold; sharing 7 of 9 does not.
    boundary_cases = [
        words,
        words[:12],
        ["Few", "words"],
        ["few", "words"],
        words[::-1][:13],
        words[::-1][:11],
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(map(" ".join, boundary_cases), 100)]
    expected = list(compute_expected_clusters(rows, NearDedupConfig()))
    assert {
        (101, 100, 2, False),
        (103, 102, 2, False),
        (105, 105, 1, True),
        (None, 1, 3, False),
    } < set(expected)
    assert_rows_equal(
        cluster_near_duplicates(create_documents_df(spark, rows)), expected
    )


def test_connected_components_on_graph_exceeding_single_task_limit(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(60)] + [
        (100, node) for node in range(101, 200)
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(50)]
    with staging(spark) as stage:
        labels = collect_sorted_rows(
            connected_components(
                create_df(spark, edges, "left bigint, right bigint"), stage, 25
            )
        )
    components = {
        frozenset(node for node, node_label in labels if node_label == label)
        for _, label in labels
    }
    assert components == compute_expected_components(
        {node for edge in edges for node in edge}, edges
    )
