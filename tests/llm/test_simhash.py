"""Check SimHash fingerprints and connected components against a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from marginlens.llm import components
from marginlens.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def simhash_in_python(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def partition(nodes, edges):
    """Return the graph's connected components as a set of frozensets."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            component_by_node.update(
                dict.fromkeys(
                    merged := component_by_node[a] | component_by_node[b], merged
                )
            )
    return set(component_by_node.values())


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(6)
    texts = [
        None,
        "",
        " \x0b",
        "One",
        "ONE",
        "one two",
        "É a b",
        "é a b",
        "a\xa0b c\x1cd e",
        "a b c a b c a b d",
    ]
    for _ in range(6):
        words = generate_text(rng, 500).split()
        for _ in range(8):
            words[rng.randrange(500)] = "edited"
            texts.append(" ".join(words))
    fingerprints = [simhash_in_python(text) for text in texts]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    expected = {
        doc_id: min(group)
        for group in partition(range(len(texts)), similar_pairs)
        for doc_id in group
    }
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root_id]).bit_count() > 3
        for doc_id, root_id in expected.items()
    )

    docs_df = make_documents(spark, texts)
    actual = collect_by_id(group_near_duplicates(docs_df))
    assert [
        actual[doc_id].fingerprint % 2**64 for doc_id in range(len(texts))
    ] == fingerprints
    assert {doc_id: row.component_id for doc_id, row in actual.items()} == expected
    assert collect_by_id(drop_near_duplicates(docs_df)).keys() == set(expected.values())


@pytest.mark.parametrize(
    ("radius", "tile_size"), [(3, 4096), (3, 20), (3, 1), (0, 5), (6, 3)]
)
def test_connectivity_is_preserved_for_any_tile_size(spark, radius, tile_size):
    rng = random.Random(7)
    fingerprints = {
        0,
        -1,
        -(2**63),
        2**63 - 1,
        *(rng.getrandbits(64) - 2**63 for _ in range(150)),
    }
    for base_fingerprint in list(fingerprints):
        for num_flips in (1, 3, 4, 6):
            mask = sum(1 << bit for bit in rng.sample(range(64), num_flips))
            fingerprints.add(((base_fingerprint + 2**63) ^ mask) - 2**63)
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    edges_df = link_fingerprints(
        spark.createDataFrame(pa.table({"fingerprint": list(fingerprints)})),
        radius,
        tile_size,
    )
    assert partition(fingerprints, edges_df.collect()) == partition(
        fingerprints, similar_pairs
    )


@pytest.mark.parametrize("links_per_task", [10_000, 20])
def test_connected_components_of_path_star_and_random_graphs(
    spark, monkeypatch, as_if_large, links_per_task
):
    monkeypatch.setattr(components, "MAX_LINKS_PER_TASK", links_per_task)
    rng = random.Random(8)
    edges = [(node, node + 1) for node in range(120)] + [
        (-1, -node) for node in range(2, 200)
    ]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(110)]
    roots = dict(
        components.connected_components(
            spark.createDataFrame(edges, "a long, b long")
        ).collect()
    )
    actual = {
        frozenset(node for node in roots if roots[node] == root)
        for root in roots.values()
    }
    assert actual == partition({node for edge in edges for node in edge}, edges)


def test_deduplicates_repeated_rows_and_blank_documents(spark):
    deduplicated_rows = drop_near_duplicates(make_edge_case_documents(spark)).collect()
    assert sorted(row.doc_id or 0 for row in deduplicated_rows) == [0, 0, 1, 5, 6, 6]
