"""Tests for connected components and fuzzy name matching against brute-force references. All names are synthetic."""

import random
from collections import defaultdict
from datetime import date
from itertools import combinations
from string import ascii_lowercase

import pytest

from casemill.functions.similarity import token_set_similarity
from casemill.operators import name_matching, name_signatures, skew
from casemill.operators.components import find_connected_components
from tests.support import make_df, rows

# Includes pairs that score exactly 80, with unmatched characters positioned to minimize shared signatures.
BORDERLINE_NAMES = [
    "pq",
    "pXq",
    "pqrs",
    "pqXYrs",
    "pqXrs",
    "pqYrs",
    "pqrstuvw",
    "pqXYrstXYuvw",
    "pXqrXstXuvXw",
    "p",
]


def brute_force_groups(edges) -> set[frozenset]:
    members_by_token = defaultdict(set)
    for member, token in edges:
        members_by_token[token].add(member)
    groups: list[set] = []
    for members in members_by_token.values():
        overlapping = [group for group in groups if group & members]
        groups = [group for group in groups if not group & members] + [
            members.union(*overlapping)
        ]
    return {frozenset(group) for group in groups if len(group) > 1}


def generate_edges(shape: str) -> list[tuple[int, int]]:
    rng = random.Random(1)
    if shape == "chain":
        return [(member, member + step) for member in range(1500) for step in (0, 1)]
    random_edges = [(rng.randrange(9000), rng.randrange(9000)) for _ in range(3000)]
    return {
        "scattered": random_edges * 2,
        "hub": random_edges + [(member, -1) for member in range(5000)],
        "empty": [],
    }[shape]


@pytest.mark.parametrize("shape", ["chain", "scattered", "hub", "empty"])
def test_connected_components_are_exact_across_many_small_tasks(spark, shape):
    edges = generate_edges(shape)
    components = defaultdict(set)
    for member, component_id in rows(
        find_connected_components(
            make_df(spark, "member bigint, token bigint", edges), links_per_task=400
        )
    ):
        components[component_id].add(member)
    assert set(map(frozenset, components.values())) == brute_force_groups(edges)
    assert all(component_id in members for component_id, members in components.items())


def generate_misspelled_names(count: int) -> list[str]:
    rng = random.Random(2)
    words = [
        "".join(rng.choices("abdeikoɔAK\U0001f64f", k=rng.randint(1, 9)))
        for _ in range(40)
    ]
    names = [" ".join(rng.sample(words, rng.randint(1, 5))) for _ in range(count // 4)]
    while len(names) < count:
        chars = list(rng.choice(names))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(
                ["", "a", "z", " ", "\t", f" {rng.choice(words)} "]
            )
        names.append("".join(chars))
    return names


@pytest.mark.parametrize(
    ("threshold", "popular_uses"), [(67, 32), (80, 32), (95, 32), (80, 0), (80, 1000)]
)
def test_finds_all_similar_pairs_in_large_block(
    spark, monkeypatch, threshold, popular_uses
):
    monkeypatch.setattr(name_signatures, "POPULAR_USES", popular_uses)
    monkeypatch.setattr(skew, "_MIN_LANE_ROWS", 3)
    names_by_id = {
        f"C{n:03d}": name
        for n, name in enumerate(
            generate_misspelled_names(400) + ["Ama Kofi"] * 10 + BORDERLINE_NAMES
        )
    }
    blocking_key = {"date_of_birth": date(1990, 1, 1), "branch": "Main"}
    customers = make_df(
        spark,
        "customer_records",
        [
            {"customer_id": key, "name": names_by_id[key], **blocking_key}
            for key in names_by_id
        ],
    )
    scored_pairs = (
        (a, b, token_set_similarity(names_by_id[a], names_by_id[b]))
        for a, b in combinations(names_by_id, 2)
    )
    expected = [pair for pair in scored_pairs if pair[2] >= threshold]
    matches_df = name_matching.find_similar_customers(customers, threshold)
    assert rows(matches_df, "customer_id_a", "customer_id_b", "score") == expected


def test_small_block_generates_each_candidate_pair_once(spark):
    names = ["Akosua Boateng", "Akosua Boatang", "Akosuah Boateng"]
    blocking_key = {"date_of_birth": date(1990, 1, 1), "branch": "Main"}
    customers = make_df(
        spark,
        "customer_records",
        [{"customer_id": name, "name": name, **blocking_key} for name in names],
    )
    assert (
        name_matching.generate_candidate_pairs(
            name_matching.build_name_blocks(customers)
        ).count()
        == 3
    )


def test_finds_all_similar_pairs_with_skewed_block_sizes(spark):
    names = generate_misspelled_names(300)
    names_by_branch = {"Main": names, "Annex": names[::3], "Market": BORDERLINE_NAMES}
    records = [
        {
            "customer_id": f"{branch}{n:03d}",
            "name": name,
            "date_of_birth": date(1990, 1, 1),
            "branch": branch,
        }
        for branch in sorted(names_by_branch)
        for n, name in enumerate(names_by_branch[branch])
    ]
    pairs = ((a, b) for a, b in combinations(records, 2) if a["branch"] == b["branch"])
    scored_pairs = (
        (a["customer_id"], b["customer_id"], token_set_similarity(a["name"], b["name"]))
        for a, b in pairs
    )
    matches_df = name_matching.find_similar_customers(
        make_df(spark, "customer_records", records)
    )
    assert rows(matches_df, "customer_id_a", "customer_id_b", "score") == [
        pair for pair in scored_pairs if pair[2] >= 80
    ]


def test_rare_keys_prune_candidate_pairs_for_common_first_name(spark, monkeypatch):
    rng, num_names = random.Random(3), 500
    names = [
        "Kwame " + "".join(rng.choices(ascii_lowercase, k=rng.randint(6, 10))).title()
        for _ in range(num_names)
    ]
    blocking_key = {"date_of_birth": date(1990, 1, 1), "branch": "Main"}
    customers = make_df(
        spark,
        "customer_records",
        [{"customer_id": name, "name": name, **blocking_key} for name in names],
    )
    name_blocks = name_matching.build_name_blocks(customers)
    rare_key_pair_count = name_matching.generate_candidate_pairs(name_blocks).count()
    monkeypatch.setattr(name_signatures, "POPULAR_USES", num_names)
    assert (
        10 * rare_key_pair_count
        < name_matching.generate_candidate_pairs(name_blocks).count()
    )


def test_rejects_threshold_too_low_to_guarantee_recall(spark):
    with pytest.raises(ValueError, match="67"):
        name_matching.find_similar_customers(
            make_df(spark, "customer_records", []), threshold=60
        )
