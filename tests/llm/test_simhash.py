import random

import pytest

from pithead.llm.components import connected_components
from pithead.llm.simhash import drop_near_duplicates, near_duplicate_groups
from pithead.llm.trie_join import find_spanning_edges
from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_by_id,
    corpus,
    generate_text,
    with_conflicting_columns,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def flip_bits(value, bits):
    return to_signed_int64(value ^ sum(1 << bit for bit in bits))


def assert_edges_connect_near_duplicates(spark, values, max_distance, **options):
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in values]
    )
    edges = find_spanning_edges(fingerprints_df, max_distance, **options).collect()
    near_duplicate_pairs = brute_force.find_near_duplicate_pairs(
        {value: value for value in values}, max_distance
    )
    assert brute_force.roots(values, edges) == brute_force.roots(
        values, near_duplicate_pairs
    )
    return edges, near_duplicate_pairs


@pytest.mark.parametrize(("shingle_words", "max_distance"), [(4, 4), (2, 9)])
def test_groups_match_all_pairs_comparison(spark, shingle_words, max_distance):
    originals = [generate_text(seed, 600) for seed in range(8)]
    variants = [
        f"{text} {generate_text(extra_words, extra_words)}"
        for text in originals
        for extra_words in (0, 1, 3, 10, 30, 90)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *originals,
        *variants,
        originals[0].upper().replace(" ", "\t\n"),
        generate_text(1, 20_000),
    ]
    hashes = {
        doc_id: brute_force.simhash(text, shingle_words)
        for doc_id, text in enumerate(texts)
    }
    roots = brute_force.roots(
        hashes, brute_force.find_near_duplicate_pairs(hashes, max_distance)
    )
    docs = with_conflicting_columns(
        corpus(spark, texts), "fingerprint", "component_id", "root"
    )
    groups_df = near_duplicate_groups(docs, shingle_words, max_distance)
    assert collect_by_id(groups_df, "fingerprint", "component_id") == [
        (to_signed_int64(hashes[doc_id]), roots[doc_id]) for doc_id in hashes
    ]
    assert len(set(roots.values())) < len(set(hashes.values()))


@pytest.mark.parametrize("max_distance", [0, 1, 4, 7])
def test_connects_pairs_at_max_hamming_distance_but_not_beyond(spark, max_distance):
    rng = random.Random(max_distance)
    values = {0, -1, -(2**63), 2**63 - 1}
    for distance in [max_distance, max_distance + 1] * 300:
        values |= {
            base_hash := to_signed_int64(rng.getrandbits(64)),
            flip_bits(base_hash, rng.sample(range(64), distance)),
        }
    assert_edges_connect_near_duplicates(spark, sorted(values), max_distance)


def test_splitting_oversized_trie_nodes_preserves_connectivity(spark):
    rng = random.Random(5)
    cluster = {
        flip_bits(-7, rng.sample(range(64), rng.randint(2, 4))) for _ in range(500)
    }
    assert_edges_connect_near_duplicates(spark, sorted(cluster), 2, per_task=110)


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    values = [to_signed_int64(value << 28) for value in range(512)]
    edges, near_duplicate_pairs = assert_edges_connect_near_duplicates(spark, values, 4)
    assert len(edges) <= 5 * len(values) < len(near_duplicate_pairs) / 20


def test_connected_components_merges_chains_and_stars_across_tasks(spark):
    nodes = random.Random(1).sample(range(-500, 500), 90)
    edges = [
        *zip(nodes[:39], nodes[1:40]),
        *((nodes[40], leaf) for leaf in nodes[41:80]),
    ]
    edges += zip(nodes[80::2], nodes[81::2])
    random.Random(2).shuffle(edges)
    components_df = connected_components(
        make_df(spark, "node bigint, other bigint", edges + edges[:5]),
        links_per_task=12,
    )
    assert dict(components_df.collect()) == brute_force.roots(nodes, edges)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    first, second, third = (generate_text(seed, 80) for seed in range(3))
    rows = [
        (7, first),
        (3, first.upper()),
        (None, first),
        (5, second),
        (5, second),
        (None, third),
        (9, None),
        (8, " "),
    ]
    docs = with_conflicting_columns(
        corpus(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]),
        "is_first",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_by_id(deduplicated_df, "doc_id", "text") == [
        (None, third),
        (3, first.upper()),
        (5, second),
        (8, " "),
    ]
    assert_extra_columns_preserved(deduplicated_df)


def test_handles_heavily_skewed_duplicate_group(spark):
    groups_df = near_duplicate_groups(
        corpus(spark, ["unlike the rest", *["the same few words"] * 3000])
    )
    assert collect_by_id(groups_df, "component_id") == [0, *[1] * 3000]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(corpus(spark, [])).collect() == []
