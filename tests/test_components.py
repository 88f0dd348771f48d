import random

import pytest

from casemill.operators.components import find_components_from_pairs
from tests.support import make_df, rows


def reference_components(pairs):
    components = []
    for pair in pairs:
        overlapping = [
            members for members in components if not members.isdisjoint(pair)
        ]
        components = [
            members for members in components if members not in overlapping
        ] + [set(pair).union(*overlapping)]
    return sorted(sorted(members) for members in components if len(members) > 1)


@pytest.mark.parametrize("links_per_task", [200, 100_000])
def test_components_match_set_merging_reference(
    spark, without_broadcast, links_per_task
):
    rng = random.Random(0)
    chain = [(member, member + 1) for member in range(200)]
    star = [(1000, member) for member in range(1001, 1300)]
    random_pairs = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(120)
    ]
    pairs = [*chain, *star, *random_pairs, *[(-1, -2)] * 50, (-2, -1), (5000, 5000)]

    components = {}
    for member, component_id in rows(
        find_components_from_pairs(
            make_df(spark, "left bigint, right bigint", pairs), links_per_task
        )
    ):
        components.setdefault(component_id, []).append(member)
    assert sorted(map(sorted, components.values())) == reference_components(pairs)
    assert all(component_id in members for component_id, members in components.items())


def test_empty_input_returns_no_components(spark):
    assert (
        rows(
            find_components_from_pairs(make_df(spark, "left bigint, right bigint", []))
        )
        == []
    )
