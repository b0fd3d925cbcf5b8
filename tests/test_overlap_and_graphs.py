"""Tests for overlap counts and graph algorithms against brute force and known graph structures."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from reelmill.operators.communities import detect_movie_communities
from reelmill.operators.graph import connected_components
from reelmill.plans.affinity import movie_communities
from reelmill.workspace import materialize
from tests.support import frame, rows_of

BASKET_ITEM_SCHEMA = {"basket": "bigint", "item": "bigint", "weight": "double"}


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(3)
    items = [*range(-2, 47), 2**62]
    sizes = [50, 45, 40, 30, 1, 0, *(rng.randrange(2, 9) for _ in range(90))]
    return [
        {item: rng.choice([0.0, 1.0, 2.5]) for item in {7, *rng.sample(items, size)}}
        for size in sizes
    ]


@pytest.fixture
def entries(spark, baskets):
    rows = [
        (index, *entry)
        for index, basket in enumerate(baskets)
        for entry in basket.items()
    ]
    return frame(spark, BASKET_ITEM_SCHEMA, rows)


def brute_force_overlaps(baskets, min_count):
    pair_counts, dot_products = Counter(), Counter()
    for basket in baskets:
        for a, b in combinations(sorted(basket), 2):
            pair_counts[a, b] += 1
            dot_products[a, b] += basket[a] * basket[b]
    return sorted(
        (*pair, n, dot_products[pair])
        for pair, n in pair_counts.items()
        if n >= min_count
    )


def test_connected_components_of_chain_star_and_isolated_nodes(spark):
    chain = list(range(1000, 1400))
    star = list(range(1, 300))
    random.Random(4).shuffle(chain)
    edges = [
        *pairwise(chain),
        *((2**50, leaf) for leaf in star),
        (5000, 5000),
        (1, 2**50),
    ]
    nodes = [*chain, *star, 2**50, 5000, 5001]
    components = connected_components(
        frame(spark, {"node": "bigint"}, [(node,) for node in nodes]),
        frame(spark, {"node_a": "bigint", "node_b": "bigint"}, edges),
    )
    expected = [(node, 1000, 400) for node in chain] + [
        (node, 1, 300) for node in [*star, 2**50]
    ]
    assert rows_of(components) == sorted([*expected, (5000, 5000, 1), (5001, 5001, 1)])


def test_detects_planted_communities_despite_noise_and_hub_node(spark):
    rng = random.Random(5)
    clusters = [list(range(100 * n, 100 * n + 12)) for n in range(1, 13)]
    hub, rarely_rated, isolated = 1, 2, 3
    ratings = {(0, rarely_rated), (10**6, isolated)}
    for user in range(480):
        movie_ids = [
            hub,
            *rng.sample(clusters[user % 12], 6),
            rng.choice(rng.choice(clusters)),
        ]
        ratings.update((user, movie) for movie in movie_ids)

    result = detect_movie_communities(
        frame(spark, {"user_id": "bigint", "movie_id": "bigint"}, ratings)
    )
    rows, members = result.collect(), defaultdict(set)
    for row in rows:
        members[row.community_id].add(row.movie_id)
    assert all(row.community_size == len(members[row.community_id]) for row in rows)
    assert all(community_id == min(movies) for community_id, movies in members.items())
    assert {row.movie_id for row in rows if not row.is_core} - {hub} == {
        rarely_rated,
        isolated,
    }
    communities = sorted(
        filter(None, (sorted(movies - {hub}) for movies in members.values()))
    )
    assert communities == [[rarely_rated, *clusters[0]], [isolated], *clusters[1:]]
