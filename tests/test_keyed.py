import random
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    configured,
    keyed,
    physical_plan,
    collect_records,
)
from tickspark.functions.ordering import desc_nulls_last_keys
from tickspark.operators.components import find_connected_components
from tickspark.operators.keyed import (
    MAX_BROADCAST_KEYS,
    join_dimension,
    salted_join,
    rank_top_n,
    with_global_rank,
    exclude_existing_keys,
)


def test_global_rank_is_contiguous_across_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_global_rank(spark.range(1000), [-F.col("id")])
    assert ranked_df.rdd.getNumPartitions() > 1
    assert [tuple(row) for row in ranked_df.collect()] == [
        (1000 - rank, rank) for rank in range(1, 1001)
    ]


def test_rank_top_n_sorts_nulls_last_and_breaks_ties(spark):
    df = spark.createDataFrame(
        [("a", None), ("c", 2.0), ("b", 2.0), ("d", -9.0)], "name string, size double"
    )
    ranked_df = rank_top_n(df, [*desc_nulls_last_keys("size"), "name"], 10)
    assert keyed(ranked_df, "place", "name") == {1: "b", 2: "c", 3: "d", 4: "a"}


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("broadcast_limit", [10_000, 100])
def test_join_dimension_matches_plain_join_and_broadcasts_only_below_limit(
    spark, broadcast_limit, how
):
    fact_df = spark.range(300).withColumn(
        "key", F.when(F.col("id") < 100, 7).when(F.col("id") < 290, F.col("id"))
    )
    dimension_df = spark.createDataFrame(
        [(7, "hot"), (7, "twice"), (150, "long" * 50), (999, None)],
        "key long, label string",
    )
    auto_broadcast_disabled = configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with auto_broadcast_disabled, mock.patch(
        "tickspark.operators.keyed.MAX_BROADCAST_BYTES", broadcast_limit
    ):
        joined_df = join_dimension(fact_df, dimension_df, ["key"], how)
        assert_same_rows(
            collect_records(joined_df),
            collect_records(fact_df.join(dimension_df, "key", how)),
        )
        assert ("Broadcast" in physical_plan(joined_df)) == (broadcast_limit == 10_000)


def test_salted_join_distributes_skewed_key_across_partitions(spark):
    skewed_df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") < 3000, 0).otherwise(F.col("id"))
    )
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = salted_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in joined_df.select(F.spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 9000 and max(partition_sizes.values()) < 2000


@pytest.mark.parametrize("claimed_rows", [3, MAX_BROADCAST_KEYS + 1])
def test_exclude_existing_keys_broadcasts_only_small_batches(spark, claimed_rows):
    batch_df = spark.createDataFrame(
        [(1, "a"), (1, None), (2, "a")], "one int, two string"
    )
    existing_df = spark.createDataFrame(
        [(1, None), (2, "a"), (2, "a")], batch_df.schema
    )
    new_df = exclude_existing_keys(batch_df, existing_df, ["one", "two"], claimed_rows)
    assert ("Broadcast" in physical_plan(new_df)) == (claimed_rows == 3)
    assert [tuple(row) for row in new_df.collect()] == [(1, "a")]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1999, leaf) for leaf in range(1000, 1200)),
        *((rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)),
        (5000, 5000),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    roots = keyed(
        find_connected_components(spark.createDataFrame(edges, "one int, other int")),
        "node",
        "root",
    )
    assert roots == {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }
