import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from linkatlas.operators.graph import components, spreading
from linkatlas.operators.graph.communities import communities
from linkatlas.operators.graph.components import connected_components
from linkatlas.operators.graph.messages import bidirectional_channels
from linkatlas.operators.graph.pagerank import pagerank
from linkatlas.queries import graph
from linkatlas.queries.enrichment_sql import AD_HOST_LIST, HOST_CATEGORY
from linkatlas.queries.graph_sql import REDIRECT_TARGETS
from linkatlas.session import configured
from linkatlas.sources.scratch import keep
from tests import models
from tests.odd_tables import START
from tests.support import (
    anchors,
    assert_matches_sql,
    to_multiset,
    create_dataframe,
    run_sql,
    write_snapshot,
)

EDGES_SCHEMA = "source_site string, target_site string"


def commonest(heard):
    return min(heard, key=lambda value: (-heard.count(value), value))


@pytest.fixture(scope="module")
def chain_snapshot(spark, tmp_path_factory):
    """Build a snapshot with a long chain leading into a cycle, tied seeds, and a component unreachable from any seed."""
    edges = [
        *pairwise(f"c{n}" for n in range(8)),
        ("c7", "c5"),
        ("c7", "z"),
        ("c7", "y"),
        ("z", "y"),
        ("i", "j"),
    ]
    records = [
        (
            source + target,
            "f",
            1,
            "response",
            f"http://{source}",
            START,
            200,
            None,
            None,
            anchors(f"http://{target}"),
        )
        for source, target in edges
    ]
    directory = [
        ("http://z", "Arts"),
        ("http://y", "News"),
        ("http://unlinked", "Games"),
        ("http://i", None),
    ]
    lines = [("0.0.0.0 z y unlinked",)]
    folder = tmp_path_factory.mktemp("chain")
    return write_snapshot(
        folder, warc_records=records, url_directory=directory, ad_host_lines=lines
    )


@pytest.fixture(
    params=["sample_snapshot", "odd_snapshot", "chain_snapshot", "empty_snapshot"]
)
def snapshot(request):
    if request.param == "odd_snapshot":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def test_components_match_reference_model(spark, snapshot):
    assert to_multiset(graph.site_components(spark, snapshot)) == to_multiset(
        models.components(models.site_edges(snapshot))
    )


def test_long_chain_forms_single_component(spark):
    edges = list(pairwise(f"{n:04d}" for n in range(1000)))
    assert to_multiset(
        connected_components(keep(create_dataframe(spark, edges, EDGES_SCHEMA)))
    ) == to_multiset(models.components(edges))


def test_components_are_merged_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "PAIRS_AT_ONCE", 20)
    rng = random.Random(4)
    edges = [(f"a{rng.randrange(700)}", f"b{rng.randrange(700)}") for _ in range(800)]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert to_multiset(
            connected_components(
                create_dataframe(spark, edges, EDGES_SCHEMA).repartition(5)
            )
        ) == to_multiset(models.components(edges))


@pytest.mark.parametrize(
    "extra",
    [[], [("c", "dead end"), ("a", "another")]],
    ids=["no dead ends", "dead ends"],
)
def test_pagerank_matches_power_iteration(spark, extra):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), *extra]
    out_degree = Counter(source for source, _ in edges)
    in_degree = Counter(target for _, target in edges)
    ranks = dict.fromkeys(in_degree, 1 / len(in_degree))
    for _ in range(3):
        base_rank = (
            0.5
            + 0.5 * sum(rank for site, rank in ranks.items() if not out_degree[site])
        ) / len(ranks)
        ranks = {
            site: base_rank
            + 0.5 * sum(ranks[s] / out_degree[s] for s, t in edges if t == site)
            for site in ranks
        }
    expected = [
        (site, in_degree[site], out_degree[site], rank) for site, rank in ranks.items()
    ]
    assert to_multiset(
        pagerank(
            create_dataframe(spark, edges, EDGES_SCHEMA), iterations=3, damping=0.5
        )
    ) == to_multiset(expected)


def test_ad_distances_match_reference_model(spark, snapshot):
    edges = models.site_edges(snapshot)
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    reached = models.propagate_from_seeds(
        successors,
        {host: host for host, *_ in to_multiset(run_sql(snapshot, AD_HOST_LIST))},
        min,
    )
    expected = [
        (site, *reversed(reached.get(site, (None, None))))
        for site in models.build_adjacency(edges)
    ]
    assert to_multiset(graph.ad_link_distance(spark, snapshot)) == to_multiset(expected)


def test_propagated_categories_match_reference_model(spark, snapshot):
    adjacency = models.build_adjacency(models.site_edges(snapshot))
    seeds = {
        host: category
        for host, _, category, *_ in to_multiset(run_sql(snapshot, HOST_CATEGORY))
        if category
    }
    reached = models.propagate_from_seeds(adjacency, seeds, commonest)
    expected = [(site, *reached.get(site, (None, None))) for site in adjacency]
    assert to_multiset(graph.category_propagation(spark, snapshot)) == to_multiset(
        expected
    )


def test_propagation_reaches_last_layer_of_deep_graph(spark):
    rng, num_layers = random.Random(6), 42
    edges = [
        (f"{layer}-{index}", f"{layer + 1}-{(index + offset) % 8}")
        for layer in range(num_layers - 1)
        for index in range(8)
        for offset in (0, rng.choice([-1, 1]))
    ]
    seeds = {f"0-{index}": rng.choice(["a", "b", "\uffff", "😀"]) for index in range(8)}
    expected = [
        (site, *result)
        for site, result in models.propagate_from_seeds(
            models.build_adjacency(edges), seeds, commonest
        ).items()
    ]
    edges_df = keep(create_dataframe(spark, edges, EDGES_SCHEMA))
    seeds_df = create_dataframe(spark, seeds.items(), "site string, value string")
    assert to_multiset(
        spreading.spread(
            edges_df, bidirectional_channels(edges_df), seeds_df, spreading.commonest
        )
    ) == to_multiset(expected)


def test_redirect_resolution_handles_long_chains_and_cycles(spark, tmp_path):
    chain_with_cycle = [*(f"ring{n}" for n in range(40)), "ring30"]
    hops = [
        *pairwise(f"long{n}" for n in range(70)),
        *pairwise(chain_with_cycle),
        ("self", "self"),
    ]
    records = [
        (
            src,
            "f",
            1,
            "response",
            f"http://{src}",
            START,
            301,
            None,
            f"http://{dst}",
            None,
        )
        for src, dst in hops
    ]
    records.append(
        (
            "end",
            "f",
            1,
            "response",
            "http://long69",
            START,
            404,
            None,
            "http://ignored",
            None,
        )
    )
    snapshot = write_snapshot(tmp_path, warc_records=records)
    targets_df = graph.redirect_targets(spark, snapshot)
    assert_matches_sql(targets_df, snapshot, REDIRECT_TARGETS)
    assert ("http://long0", "http://long69", 69, 404, False) in to_multiset(targets_df)


def test_planted_communities_are_detected_despite_hub(spark):
    rng = random.Random(2)
    groups = [[f"g{group}-{member:02d}" for member in range(15)] for group in range(8)]
    edges = [
        pair
        for group in groups
        for pair in combinations(group, 2)
        if rng.random() < 0.6
    ]
    edges += [(first[0], second[1]) for first, second in pairwise(groups)]
    edges += [(site, "hub") for group in groups for site in group]
    edges += combinations(["farm-a", "farm-b", "farm-c"], 2)
    rows_by_site = {
        row.site: row
        for row in communities(create_dataframe(spark, edges, EDGES_SCHEMA)).collect()
    }
    assert all(
        rows_by_site[site].community == group[0] for group in groups for site in group
    )
    assert rows_by_site["farm-c"][1:] == ("farm-a", 3, 1.0)
    assert rows_by_site["g3-00"].inside_share < 1


def test_communities_cover_all_sites_and_exceed_modularity_threshold(
    spark, sample_snapshot
):
    edges = models.site_edges(sample_snapshot)
    rows = graph.site_communities(spark, sample_snapshot).collect()
    sizes = Counter(row.community for row in rows)
    assert sorted(row.site for row in rows) == sorted(models.build_adjacency(edges))
    assert all(
        row.community_size == sizes[row.community] and row.community <= row.site
        for row in rows
    )
    assert models.modularity(edges, {row.site: row.community for row in rows}) > 0.3


def test_empty_graph_has_no_communities(spark, empty_snapshot):
    assert graph.site_communities(spark, empty_snapshot).isEmpty()
