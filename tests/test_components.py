"""Compare connected components and edit-distance matching with brute-force results."""

import random
from itertools import combinations, product

from pyspark.sql import functions as F

from tallyhouse.operators import components
from tallyhouse.operators.spelling import one_edit_links
from tallyhouse.sources.folders import Scratch
from tests.support import assert_rows_equal, create_df

EDITS = [("", 1), ("*", 0), ("*", 1), ("", 2)]


def brute_force_clusters(links):
    clusters = {node: {node} for node, _ in links}
    for (node, link), (other_node, other_link) in combinations(links, 2):
        if link is not None and link == other_link:
            merged = clusters[node] | clusters[other_node]
            clusters.update(dict.fromkeys(merged, merged))
    return [(node, min(cluster), len(cluster)) for node, cluster in clusters.items()]


def compute_clusters(spark, links):
    links_df = create_df(spark, "node string, link string", links)
    return components.assign_clusters(
        links_df.select("node").distinct(), components.star_edges(links_df)
    )


def test_clusters_match_brute_force(spark, either_scale):
    rng = random.Random(11)
    links = [(f"n{rng.randrange(300)}", f"l{rng.randrange(330)}") for _ in range(400)]
    links += [(f"m{i}", "hot") for i in range(150)]
    links += [
        ("alone", None),
        ("lonely", None),
        ("", "odd"),
        ("é𝔸", "odd"),
        *links[:20],
    ]
    assert_rows_equal(compute_clusters(spark, links), brute_force_clusters(links))


def test_long_sorted_chain_converges_in_few_iterations(spark, at_scale, monkeypatch):
    calls, original = [], components._best_neighbours
    monkeypatch.setattr(
        components,
        "_best_neighbours",
        lambda *args: calls.append(args) or original(*args),
    )
    links = [(f"{i + offset:04}", str(i)) for i in range(999) for offset in (0, 1)]
    assert_rows_equal(
        compute_clusters(spark, links), [(f"{i:04}", "0000", 1000) for i in range(1000)]
    )
    assert 1 < len(calls) <= 15


def test_links_match_pairs_with_levenshtein_distance_one(spark, either_scale):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("a:𝔸", repeat=length)
    ]
    words = random.Random(5).sample(words, 70)
    long_prefix = "x" * 2_000
    address_name_pairs = [("home", word) for word in {"", "a", *words}] + [
        ("away", "a"),
        ("away", "lone"),
    ]
    address_name_pairs += [
        ("far", long_prefix + suffix) for suffix in ("ab", "ac", "ba")
    ]
    name = "abcdefghijklmnopqrstu"
    typos = {
        name[:pos] + inserted + name[pos + num_deleted :]
        for pos in range(22)
        for inserted, num_deleted in EDITS
    }
    address_name_pairs += [("every position", variant) for variant in {name, *typos}]
    records = [(str(i), *pair) for i, pair in enumerate(address_name_pairs)]
    nodes_df = create_df(spark, "node string, address string, name string", records)

    left_df = nodes_df.alias("one")
    right_df = nodes_df.alias("other")
    expected_df = left_df.join(right_df, "address").filter(
        F.levenshtein("one.name", "other.name") == 1
    )
    with Scratch(spark) as scratch:
        links_df = one_edit_links(nodes_df, "address", "name", scratch)
        actual_df = links_df.alias("one").join(links_df.alias("other"), "link")
        actual_df = actual_df.filter("one.node != other.node")
        node_columns = ["one.node", "other.node"]
        assert_rows_equal(
            actual_df.select(node_columns).distinct(), expected_df.select(node_columns)
        )
