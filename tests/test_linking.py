"""Tests comparing graph and similarity operators with brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from riskloom.operators import similarity
from riskloom.operators.dedup import deduplicate_events
from riskloom.operators.entities import cluster_company_keys
from riskloom.operators.graph import connected_components, follow_chains
from riskloom.operators.validation import accepted, validate
from tests.building import make_dataframe, make_report
from tests.comparing import collect_sorted_rows


def group_by_component(pairs) -> set[frozenset]:
    members = defaultdict(set)
    for member, label in pairs:
        members[label].add(member)
    return set(map(frozenset, members.values()))


def reference_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, frozenset([dst])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def test_connected_components_on_long_chains_stars_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(node, node + 1) for node in range(1000, 1200)],
        *[(2999, leaf) for leaf in range(2000, 2300)],
        *[tuple(rng.sample(range(3000, 3300), 2)) for _ in range(200)],
    ]
    labels = connected_components(
        spark.createDataFrame(edges * 2, "a bigint, b bigint")
    )
    assert group_by_component(
        collect_sorted_rows(labels)
    ) == reference_connected_components(edges)


def test_chains_terminate_unless_they_reach_a_cycle(spark):
    edges = [(node, node + 1) for node in range(70)] + [
        (100, 101),
        (101, 102),
        (102, 100),
        (103, 100),
        (104, 103),
    ]
    chains = follow_chains(spark.createDataFrame(edges, "node int, target int"))
    assert collect_sorted_rows(chains.filter("ended"), "node", "target", "hops") == [
        (node, 70, 70 - node) for node in range(70)
    ]
    assert collect_sorted_rows(chains.filter("NOT ended"), "node") == [
        (node,) for node in range(100, 105)
    ]


def test_name_clusters_match_brute_force_edit_distance(spark):
    def is_one_edit_apart(shorter: str, longer: str) -> bool:
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = random.Random(6)
    keys = sorted(
        {"".join(rng.choices("ab", k=rng.randint(9, 12))) for _ in range(220)}, key=len
    )
    edges = [
        (a, b)
        for a, b in combinations(keys, 2)
        if len(a) >= 10 and is_one_edit_apart(a, b)
    ]
    clusters = cluster_company_keys(
        accepted(
            validate(
                make_dataframe(
                    spark, "raw_reports", [make_report(company_name=k) for k in keys]
                )
            )
        )
    )
    assert len(edges) > 50
    assert group_by_component(
        collect_sorted_rows(clusters, "company_key", "cluster_key")
    ) == reference_connected_components(edges + [(k, k) for k in keys])


@pytest.mark.parametrize(
    ("threshold", "max_days"), [(0.8, 3), (0.7, 7), (0.5, 0), (1.0, 1)]
)
def test_near_duplicate_pairs_match_brute_force_jaccard(spark, threshold, max_days):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(150)]
    reports = []
    for length in [1, 2, 3, 4, 5, 9, 20, 25, 60, 66, 72, 85] * 2:
        words = rng.sample(vocabulary, length)
        for _ in range(8):
            sampled_words = rng.sample(
                words, length - rng.randint(0, (length + 2) // 5)
            )
            text = " ".join(
                sampled_words + rng.sample(vocabulary, rng.choice([0, 0, 1]))
            )
            reports.append(
                make_report(
                    description=text, published_at=f"{rng.randint(1, 8)}-6-2025"
                )
            )
    incidents = deduplicate_events(
        accepted(validate(make_dataframe(spark, "raw_reports", reports)))
    )

    rows = collect_sorted_rows(incidents, "report_id", "description", "published_at")
    tokenized = [
        (report_id, set(text.split()), published_at)
        for report_id, text, published_at in rows
    ]
    expected = [
        (a, b, len(x & y) / len(x | y))
        for (a, x, published_a), (b, y, published_b) in combinations(tokenized, 2)
        if abs(published_a - published_b).days <= max_days
        and len(x & y) / len(x | y) >= threshold
    ]
    assert expected
    assert (
        collect_sorted_rows(
            similarity.find_near_duplicate_pairs(incidents, threshold, max_days).drop(
                "company_key"
            )
        )
        == expected
    )
