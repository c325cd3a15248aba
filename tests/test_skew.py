"""Tests for the skew-handling operators and the physical plans of the main queries."""

import random
import re
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from linkatlas.functions.once import evaluate_once
from linkatlas.operators import asof
from linkatlas.operators.asof import as_of_join
from linkatlas.operators.graph.components import connected_components
from linkatlas.operators.graph.contraction import relabel_endpoints
from linkatlas.operators.joins import lookup_join
from linkatlas.operators.ordered import (
    last_non_null,
    add_row_numbers,
    previous_non_null,
    running_row_number,
    add_running_aggregates,
    add_global_running_aggregates,
    running_min,
    total,
)
from linkatlas.operators.skew import detect_hot_keys
from linkatlas.queries import graph, links
from linkatlas.sources.scratch import Scratch, keep, get_checkpoint_dir
from linkatlas.sources.storage import list_entry_names
from tests.support import to_multiset, get_executed_plan, create_dataframe


def max_partition_fraction(df):
    partition_counts_df = (
        keep(df.withColumn("task", F.spark_partition_id())).groupBy("task").count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 5 < 2, 7).when(F.col("id") % 5 == 2, F.col("id"))
    return spark.range(20_000).select("id", key.alias("key"))


def test_hot_keys_must_meet_fraction_and_row_count_thresholds(spark, skewed):
    assert to_multiset(
        skewed.where(detect_hot_keys(skewed, ["key"])).select("key").distinct()
    ) == to_multiset([(7,), (None,)])
    assert detect_hot_keys(skewed.where("id < 2000"), ["key"]) is None
    assert (
        detect_hot_keys(spark.range(1_000_000).selectExpr("id % 100 AS key"), ["key"])
        is None
    )
    assert detect_hot_keys(skewed.limit(0), ["key"]) is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join_and_balances_partitions(
    spark, skewed, how, as_if_large
):
    lookup_df = spark.range(2000).selectExpr("id div 2 AS key", "id AS value")
    joined_df = lookup_join(skewed, lookup_df, "key", how)
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(skewed.join(lookup_df, "key", how))
    assert max_partition_fraction(joined_df) < 0.25


def test_lookup_join_rejects_mismatched_key_types(spark, skewed):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(skewed, spark.range(10).selectExpr("int(id) AS key"), "key")


def test_lookup_join_broadcasts_only_tables_known_to_be_small(spark, skewed):
    assert "Broadcast" in get_executed_plan(
        lookup_join(skewed, spark.range(10).toDF("key"), "key")
    )
    large_join_df = lookup_join(skewed, spark.range(10**10).toDF("key"), "key")
    assert (
        "Broadcast" not in large_join_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("groups", [["key"], []], ids=["grouped", "overall"])
def test_running_aggregates_carry_across_partitions(spark, groups, as_if_large):
    rng = random.Random(5)
    hot_keys = ["hot"] * 6 + [None] * 3
    rows = [
        (rng.choice([*hot_keys, f"k{n % 9}"]), n, rng.choice([None] * 150 + [-n]))
        for n in range(1500)
    ]
    expected, rows_by_group = [], defaultdict(list)
    for key, number, mark in reversed(rows):
        window_rows = rows_by_group[key if groups else None]
        previous_marks = [mark for _, mark in window_rows if mark is not None]
        window_rows.append((number, mark))
        marks = previous_marks + [mark] * (mark is not None)
        aggregates = (
            len(window_rows),
            sum(n for n, _ in window_rows),
            min(marks, default=None),
        )
        expected.append(
            (
                key,
                number,
                mark,
                *aggregates,
                (marks or [None])[-1],
                (previous_marks or [None])[-1],
            )
        )

    mark = F.col("mark")
    agg_specs = {
        "a": running_row_number(),
        "b": total(F.col("number")),
        "c": running_min(mark),
        "d": last_non_null(mark),
        "e": previous_non_null(mark),
    }
    df = create_dataframe(spark, rows, "key string, number int, mark int")
    order_by = [F.desc("number")]
    if groups:
        actual_df = add_running_aggregates(
            df, groups, order_by, detect_hot_keys(df, groups), **agg_specs
        )
    else:
        actual_df = add_global_running_aggregates(df, order_by, **agg_specs)
    assert to_multiset(actual_df) == to_multiset(expected)
    assert max_partition_fraction(actual_df) < 0.45


@pytest.mark.parametrize(
    ("hot_entries", "page"), [(5, 64), (640, 64), (640, 5), (13, 4)]
)
def test_as_of_join_finds_latest_entry_in_short_and_long_histories(
    spark, monkeypatch, hot_entries, page, as_if_large
):
    monkeypatch.setattr(asof, "PAGE_ENTRIES", page)
    rng = random.Random(9)
    history = [
        (key, time, rng.choice([None, time]))
        for key, count in [("hot", hot_entries), ("cold", 3)]
        for time in rng.sample(range(100, 900), count)
    ]
    keys = ["hot", "hot", "cold", "other", None]
    times = [None, *range(0, 1000, 7)]
    rows = [(n, rng.choice(keys), rng.choice(times)) for n in range(1500)]

    def get_value_as_of(key, event_time):
        entries = [
            entry
            for entry in history
            if entry[0] == key and event_time is not None and entry[1] <= event_time
        ]
        return max(entries)[2] if entries else None

    events_df = create_dataframe(spark, rows + rows[:50], "id int, key string, at int")
    actual_df = as_of_join(
        events_df,
        create_dataframe(
            spark, history + history[:3], "key string, time int, value int"
        ),
        "key",
        "at",
        "time",
        "value",
    )
    assert to_multiset(actual_df) == to_multiset(
        (*row, get_value_as_of(*row[1:])) for row in rows + rows[:50]
    )


@pytest.mark.parametrize(
    "query",
    [
        links.page_links,
        links.offsite_links,
        links.links_per_file,
        links.resolved_relative_links,
        graph.site_link_graph,
    ],
)
def test_pages_are_scanned_and_parsed_once_in_jvm(spark, odd_snapshot, query):
    plan = get_executed_plan(query(spark, odd_snapshot))
    assert plan.count("FileScan") == plan.count(r"(?s)\G") == 1
    assert not re.search("Python|InArrow|InPandas", plan)


def test_evaluate_once_prevents_recomputation_in_filter(skewed):
    hashed_df = skewed.select(
        evaluate_once(F.md5(F.col("id").cast("string"))).alias("digest")
    ).where("digest LIKE 'a%'")
    assert get_executed_plan(hashed_df).count("md5(") == 1


def test_connected_components_cleans_up_intermediate_tables(spark):
    edges_df = create_dataframe(
        spark, [("a", "b"), ("b", "c")], "source_site string, target_site string"
    )
    with Scratch(spark) as scratch:
        assert connected_components(edges_df).count() == 3
        assert len(list_entry_names(spark, scratch.path)) == 1


def test_scratch_tables_are_deleted_on_context_exit(spark):
    outer_df = keep(spark.range(3))
    with Scratch(spark) as scratch:
        assert scratch.path.startswith(get_checkpoint_dir(spark))
        [scratch_file] = keep(spark.range(3).coalesce(1)).inputFiles()
        assert Path(scratch_file.removeprefix("file://")).exists()
    assert not Path(scratch_file.removeprefix("file://")).exists()
    assert outer_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    def make_fake_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session({}))


def test_relabel_endpoints_avoids_skew_on_star_graph(spark, as_if_large):
    edges_df = keep(spark.range(1, 200_001).selectExpr("id AS leaf", "0L AS hub"))
    site_groups_df = keep(spark.range(200_001).selectExpr("id AS site", "7L AS group"))
    relabelled_df = relabel_endpoints(edges_df, site_groups_df, ("leaf", "hub"))
    assert to_multiset(relabelled_df.groupBy("leaf", "hub").count()) == to_multiset(
        [(7, 7, 200_000)]
    )
    assert max_partition_fraction(relabelled_df) <= 0.25


@pytest.mark.parametrize("count", [0, 3, 5000])
def test_rows_are_numbered_across_partitions_without_extra_shuffle(
    spark, as_if_large, count
):
    numbered_df = add_row_numbers(spark.range(count), [F.desc("id")], "place")
    assert to_multiset(numbered_df) == to_multiset(
        (number, count - number) for number in range(count)
    )
    assert "Exchange" not in get_executed_plan(numbered_df)
