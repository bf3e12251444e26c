"""Physical-plan properties that matter at scale: pushdown, pruning, partial work before shuffles."""

from tickstream.operators import clustering as C
from tickstream.operators import messages as M
from tickstream.operators import refcsv
from tickstream.operators import refdata as R
from tickstream.plans import batches as B


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_stats_push_topic_filter_and_aggregate_map_side(spark, sf001):
    plan = _plan(B.feature_batch_stats(spark, sf001))
    assert "EqualTo(topic,trades)" in plan
    assert "msg_key" not in plan and "src_partition" not in plan
    assert plan.count("HashAggregate") >= 2


def test_standin_centres_limit_before_shuffle(spark, sf001):
    vec = M.feature_vectors(spark.read.parquet(f"{sf001}/trade_messages.parquet"))
    plan = _plan(C.standin_centres(vec))
    assert "WindowGroupLimit" in plan


def test_execution_copies_removed_by_hash_aggregate(spark, sf001):
    plan = _plan(R.distinct_executions(spark.read.parquet(f"{sf001}/executions.parquet")))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_reference_lines_are_not_shuffled_to_their_headers(spark, sf001):
    plan = _plan(refcsv.split_lines(spark.read.parquet(f"{sf001}/ref_csv_lines.parquet")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_opposite_legs_are_not_gathered_to_be_broadcast(spark, sf001):
    plan = _plan(B.leg_pair_check(spark, sf001))
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_tokens_are_dealt_out_before_they_are_counted(spark, sf001):
    plan = _plan(B.token_counts(spark, sf001))
    counted, read = plan.split("Exchange hashpartitioning")
    assert "HashAggregate" in counted and "HashAggregate" not in read
