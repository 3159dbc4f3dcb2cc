"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from rollcall.llm import corpus, jaccard_join
from rollcall.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from rollcall.llm.minhash import SIGNATURE_DTYPE, SimilarityConfig, words_of
from rollcall.operators import joins
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    load_sample_documents,
)
from tests.support import to_multiset


def reference_jaccard_classes(texts):
    tokenized = [(text or "").lower().encode().split() for text in texts]
    shingles = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    degrees = [0] * len(shingles)
    clusters = [{doc_id} for doc_id in range(len(shingles))]
    for a, b in combinations(range(len(shingles)), 2):
        overlap = len(shingles[a] & shingles[b])
        if 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                clusters[a] | clusters[b],
            )
            for member in merged:
                clusters[member] = merged
    return [
        (n, min(members), len(members), degrees[n], n == min(members))
        for n, members in enumerate(clusters)
    ]


def mutate_text(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = str(rng.random())
    return " ".join(words)


def run_jaccard_classes(spark, texts):
    return cluster_near_duplicates(frame(spark, enumerate(texts))).drop(
        *corpus.KEY_COLUMNS
    )


def test_clusters_and_link_counts_match_brute_force(spark, data_dir):
    rng = random.Random(1)
    long_text = generate_text(1, 60_000)
    boundary_texts = [
        generate_text(seed, num_words)
        for seed in range(10, 30)
        for num_words in (54, 44 - seed % 2)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "A",
        "two words",
        "Two\nwords",
        long_text,
        mutate_text(rng, long_text, 100),
        *boundary_texts,
    ]
    texts += [row["text"] for row in load_sample_documents(data_dir)]
    assert to_multiset(run_jaccard_classes(spark, texts)) == to_multiset(
        reference_jaccard_classes(texts)
    )


def test_large_clusters_and_chains_stay_connected_across_tiles_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_NODES_PER_BLOCK", 9)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(1)
    original = generate_text(1, 150)
    chain = [generate_text(2, 150)]
    for _ in range(30):
        chain.append(mutate_text(rng, chain[-1], 2))
    large_cluster = [
        mutate_text(rng, original, rng.randint(1, 3)) for _ in range(60)
    ] + [original] * 40
    shared_prefix_texts = [
        f"{generate_text(3, 60)} {generate_text(seed, 30)}" for seed in range(10, 40)
    ]
    texts = chain + large_cluster + shared_prefix_texts
    assert to_multiset(run_jaccard_classes(spark, texts)) == to_multiset(
        reference_jaccard_classes(texts)
    )
    without_link_counts = cluster_near_duplicates(
        frame(spark, enumerate(texts)), count_links=False
    ).drop(*corpus.KEY_COLUMNS)
    assert to_multiset(without_link_counts) == to_multiset(
        (*row[:3], row[4]) for row in reference_jaccard_classes(texts)
    )


def test_skips_comparisons_between_already_connected_nodes(spark):
    def link_all_nodes(tile):
        assert tile["low_block"][0].as_py() == 0
        indices = np.arange(len(tile))
        return (
            tile.sort_by([("block", "ascending"), ("node", "ascending")]),
            indices[:-1],
            indices[1:],
        )

    members = spark.range(500).selectExpr(
        "binary(string(id)) AS node", "7L AS group", "20L AS blocks"
    )
    edges = (
        jaccard_join._build_spanning_edges(members, lambda df: df, link_all_nodes)
        .distinct()
        .collect()
    )
    assert len(edges) == 499 and len({edge.dst for edge in edges}) == 1


def test_keeps_one_full_row_per_cluster_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 100) for seed in range(3))
    docs = frame(
        spark,
        [
            (5, text_a),
            (5, text_a),
            (None, text_a + " x"),
            (7, text_a + " y"),
            (5, text_b),
            (None, text_c),
            (8, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(5, text_a), (5, text_b), (None, text_c), (8, None)]
    )


def test_posterior_crosses_tolerance_at_min_matches():
    config = SimilarityConfig(tolerance=1e-3)
    grid = (np.arange(100_000) + 0.5) / 100_000
    for num_hashes, min_matches in config.least_matches.items():
        likelihoods = [
            grid**matches * (1 - grid) ** (num_hashes - matches)
            for matches in (min_matches - 1, min_matches)
        ]
        posterior_below, posterior_at_min = (
            likelihood[grid >= 0.8].sum() / likelihood.sum()
            for likelihood in likelihoods
        )
        assert posterior_below < 1e-3 <= posterior_at_min


@pytest.mark.parametrize(
    ("shorter", "jaccard", "survivors"), [(84, 0.8, 300), (34, 0.3, 0)]
)
def test_signatures_estimate_jaccard_and_prune_dissimilar_pairs(
    shorter, jaccard, survivors
):
    config = SimilarityConfig()
    texts = [
        generate_text(seed, num_words)
        for num_words in (104, shorter)
        for seed in range(300)
    ]
    signatures = np.array(
        [
            np.frombuffer(config.signature(words_of(text)), SIGNATURE_DTYPE)
            for text in texts
        ]
    )
    match_rates = (signatures[:300] == signatures[300:]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(jaccard, abs=0.01)
    assert match_rates.std() == pytest.approx(
        (jaccard * (1 - jaccard) / config.values) ** 0.5, rel=0.15
    )
    assert (
        len(config.surviving_pairs(signatures, np.arange(600), np.arange(600))[0])
        == survivors
    )
