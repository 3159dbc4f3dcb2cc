"""Tests for physical plans and cluster behaviour that output checks on small datasets cannot cover."""

from dataclasses import replace
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from rollcall.definitions import get_sql_definition
from rollcall.insights.stays import teacher_moves
from rollcall.jobs.monthly import monthly_report
from rollcall.operators.edges import resolve_final_labels, relabel_edges
from rollcall.plans import activity, reports
from rollcall.quality.accounts import posts_after_leaving
from rollcall.quality.duplicates import enrollment_overlaps
from rollcall.runtime import materialize, run_concurrently, get_checkpoint_dir, stage
from rollcall.settings import DEFAULTS
from rollcall.shop.extracts import order_items
from rollcall.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    configured,
    physical_plan,
    write_tables,
)


@pytest.fixture(autouse=True)
def full_plans(spark):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def test_single_day_report_prunes_partitions_and_columns(spark, awkward, tmp_path):
    Tables(spark, awkward).log.write.partitionBy("log_date").parquet(
        str(tmp_path / "activity_log.parquet")
    )
    plan = physical_plan(activity.top_active_centers(spark, tmp_path))
    assert (
        "= 2024-01-15)], PushedFilters: [" in plan and "EqualTo(action,create)" in plan
    )
    assert "ReadSchema: struct<menu:string,action:string,center:bigint>" in plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small):
    center_count_plan = physical_plan(reports.center_count(spark, small))
    assert (
        "ReadSchema: struct<kind:string,addresses:array<struct<alpha2:string>>>"
        in center_count_plan
    )
    assert "ReadSchema: struct<id:bigint,type:string,alpha2:string>" in physical_plan(
        reports.user_count(spark, small)
    )
    assert "PushedFilters: [In(product_status" in physical_plan(
        order_items(spark, small)
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("limit", "broadcast"), [(50_000, True), (2_000_000, False), (None, False)]
)
def test_active_centers_are_broadcast_only_when_limit_is_small(
    spark, small, limit, broadcast
):
    details_df = activity.active_center_details(
        spark, small, replace(DEFAULTS, active_center_limit=limit)
    )
    assert ("BroadcastExchange" in physical_plan(details_df)) == broadcast


def small_skew_thresholds(partitions="200", factor="5"):
    return {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": factor,
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("partitions", "factor"),
    [("8", "2"), ("200", "5")],
    ids=["few tasks", "Spark's defaults"],
)
def test_user_count_uses_skew_joins_for_hot_child_and_center_keys(
    spark, large, partitions, factor
):
    tables = Tables(spark, large)
    skewed_cols = {
        name: F.when(F.col("id") % 3 == 0, 1).otherwise(F.col(name))
        for name in ("child_id", "center_id")
    }
    skewed_tables = {
        **tables,
        "enrollments_enrollment": materialize(
            tables.enrollments.withColumns(skewed_cols).repartition(8)
        ),
    }
    with configured(spark, small_skew_thresholds(partitions, factor)):
        counts_df = reports.user_count(spark, skewed_tables)
        counts_df.collect()
    assert physical_plan(counts_df).count("skew=true") == 2


@pytest.mark.usefixtures("like_a_cluster")
def test_relabel_edges_uses_skew_joins_for_hot_src_and_dst_nodes(spark):
    nodes_df = spark.range(0, 60_000, 1, 8)
    edges_df = stage(
        nodes_df.selectExpr(
            "if(id % 3 = 0, 1, id) AS src", "if(id % 3 = 1, 2, id) AS dst"
        )
    )
    labels_df = stage(nodes_df.selectExpr("id AS node", "id % 2 AS label"))
    with configured(spark, small_skew_thresholds()):
        contracted_df = relabel_edges(edges_df, labels_df).distinct()
        assert {(edge.src, edge.dst) for edge in contracted_df.collect()} == {
            (0, 0),
            (1, 0),
            (1, 1),
        }
    assert physical_plan(contracted_df).count("skew=true") == 2


@pytest.mark.usefixtures("like_a_cluster")
def test_resolve_final_labels_uses_skew_join_for_hot_label(spark):
    nodes_df = spark.range(0, 60_000, 1, 8)
    label_dfs = [
        stage(nodes_df.selectExpr("id AS node", f"{expr} AS label"))
        for expr in ("if(id % 3 = 0, 3, id)", "id % 2")
    ]
    with configured(spark, small_skew_thresholds()):
        groups_df = (
            resolve_final_labels(label_dfs)
            .groupBy("label")
            .agg(F.min("node"), F.count("*"))
        )
        assert sorted(groups_df.collect()) == [(0, 2, 20_000), (1, 0, 40_000)]
    assert physical_plan(groups_df).count("skew=true") == 1


def test_enrollment_overlaps_distributes_hot_child_key_across_partitions(
    spark, tmp_path
):
    enrollments = [
        {"id": n, "child_id": 1, "date_approved": "2023-01-01"} for n in range(1000)
    ]
    overlaps_df = enrollment_overlaps(
        spark, write_tables(tmp_path, enrollments_enrollment=enrollments)
    )
    partition_sizes = [
        row["count"]
        for row in overlaps_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 1000 * 999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_monthly_report_is_independent_of_row_order_and_partitioning(spark, awkward):
    shuffled_tables = {
        name: df.orderBy(F.rand(1)).repartition(5)
        for name, df in Tables(spark, awkward).items()
    }
    assert_matches_sql(
        monthly_report(spark, shuffled_tables),
        get_sql_definition(monthly_report),
        awkward,
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("report", [teacher_moves, posts_after_leaving])
def test_results_are_unchanged_after_shuffle_file_loss(spark, awkward, report):
    result_df = report(spark, awkward)
    rows_before = to_multiset(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert rows_before and to_multiset(result_df) == rows_before


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = urlparse(get_checkpoint_dir(spark)).path
    assert all(
        checkpoint_dir in path
        for path in stage(materialize(spark.range(3))).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_has_no_local_fallback_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_spark)
    fake_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_checkpoint_dir(fake_spark) == "hdfs:///shared"


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda size: 1 / size, [1, 0])
