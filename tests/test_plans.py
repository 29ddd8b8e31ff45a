"""Tests for the physical plan properties that the jobs rely on to scale."""

import contextlib
import io
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from coldledger import runtime
from coldledger.operators.weights import count_weight_quantities
from coldledger.plans.data_folder import load_validated_declarations
from coldledger.plans.enrichment import label
from coldledger.queries import QUERIES
from coldledger.sources.tables import rebalance_scan


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.fixture
def large(session_with):
    """Return a session with auto-broadcast disabled, so only tables a job measures as small are broadcast."""
    return session_with({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize("name", ["enrich_declarations", "match_models_by_token"])
def test_labelling_avoids_shuffles_and_python_udfs(large, folders, name):
    plan = get_query_plan(QUERIES[name](large, folders["sample"]))
    assert plan.count("FileScan") == 1
    for operator in (" Exchange ", "Python", "Arrow", "Cartesian", "NestedLoop"):
        assert operator not in plan


def test_filter_pushdown_does_not_duplicate_search_or_normalization(large, folders):
    enriched_df = QUERIES["enrich_declarations"](large, folders["sample"])
    plan = get_query_plan(
        enriched_df.filter("competitor = 'Tavi' AND models LIKE 'Q%'"), "formatted"
    )
    assert plan.count("crc32(") == 1 and plan.count("filter(rule_groups") == 1
    assert plan.count("upper(coalesce(detailed_description") == 1


def test_alias_lookup_avoids_joins(large, folders):
    plan = get_query_plan(QUERIES["classify_competitors"](large, folders["sample"]))
    assert not any(operator in plan for operator in ("Join", "Exchange", "Python"))


def test_collect_if_small_respects_row_and_size_limits(large):
    def try_collect(num_rows: int, width: int) -> list | None:
        return runtime.collect_if_small(
            large.range(num_rows).selectExpr(f"repeat('x', {width}) AS text")
        )

    assert try_collect(0, 1) == [] and try_collect(3, 2) == [("xx",)] * 3
    assert try_collect(3, 5000) == [("x" * 5000,)] * 3
    assert (
        try_collect(runtime.MAX_BROADCAST_ROWS + 1, 1) is None
        and try_collect(40, 10**6) is None
    )


def test_median_pass_reads_only_weight_lines(large, folders):
    counts_df = count_weight_quantities(
        label(*load_validated_declarations(large, folders["sample"]))
    )
    plan = get_query_plan(counts_df, "formatted")
    assert "In(quantity_units, [KGS,KGS ])" in plan and "importer_address" not in plan


def test_monthly_competitor_value_prunes_scan_to_four_columns(large, folders):
    plan = get_query_plan(
        QUERIES["monthly_competitor_value"](large, folders["sample"]), "formatted"
    )
    (read_schema,) = [
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    ]
    assert read_schema.count(",") == 3


@pytest.mark.parametrize(
    "name", ["top_importers", "draw_review_sample", "first_shipments"]
)
def test_window_group_limit_is_applied_before_shuffle(large, folders, name):
    plan = get_query_plan(QUERIES[name](large, folders["sample"]))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_broadcast_if_small_respects_row_and_size_limits(large):
    def is_broadcast(df: DataFrame) -> bool:
        return "Broadcast" in get_query_plan(
            large.range(10).join(runtime.broadcast_if_small(df), "id")
        )

    assert is_broadcast(large.range(100))
    assert not is_broadcast(large.range(runtime.MAX_BROADCAST_ROWS + 1))
    assert not is_broadcast(
        large.range(40).selectExpr("id", "repeat(string(id), 1000000)")
    )


def test_large_join_side_is_computed_once_and_never_collected(large):
    row_counter = large.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    wide_df = large.range(2000).selectExpr(
        "id", "array(struct(repeat('x', 20000) || id)) AS nested"
    )
    right_df = runtime.broadcast_if_small(
        wide_df.mapInArrow(count_rows, wide_df.schema)
    )
    joined_df = large.range(10).join(right_df, "id")
    assert len(joined_df.collect()) == 10 and row_counter.value == 2000
    assert "Broadcast" not in get_query_plan(
        joined_df
    ) and "LocalTableScan" not in get_query_plan(joined_df)


def test_join_side_exceeding_max_result_size_uses_shuffle_join(large):
    noise_expr = "array_join(transform(sequence(1, 160), n -> sha2(id || ' ' || n, 512)), '') AS noise"
    wide_df = large.range(2500).selectExpr("id", noise_expr)
    # The scheduler reads this limit from the SparkContext's own conf at the start of every stage.
    jvm_conf = large.sparkContext._jsc.sc().conf()
    jvm_conf.set("spark.driver.maxResultSize", "30m")
    try:
        with pytest.raises(Exception, match="maxResultSize"):
            wide_df.collect()
        assert (
            len(
                large.range(10)
                .join(runtime.broadcast_if_small(wide_df), "id")
                .collect()
            )
            == 10
        )
    finally:
        jvm_conf.remove("spark.driver.maxResultSize")


def test_repartitions_only_tables_with_few_large_row_groups(spark, tmp_path):
    def is_repartitioned(name: str, num_rows: int, num_files: int) -> bool:
        noise_df = spark.range(0, num_rows, 1, num_files).selectExpr(
            "xxhash64(id) AS noise"
        )
        return "Exchange" in get_query_plan(
            rebalance_scan(runtime.stage(noise_df, str(tmp_path / name)))
        )

    cores = spark.sparkContext.defaultParallelism
    assert is_repartitioned("one large", 400_000, 1) == (cores > 1)
    assert not is_repartitioned("one small", 100, 1)
    assert not is_repartitioned("many", 400_000, cores)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
