"""Test that physical plans contain the optimizations the jobs rely on at scale."""

import re

import pytest

from tests.support import assert_matches_sql, day, create_df
from threadtally.intervals import BatchFilter
from threadtally.modes import SUBMISSION
from threadtally.operators.captures import filter_latest_captures
from threadtally.operators.summaries import join_summary
from threadtally.operators.term_counts import count_weekly_terms, extract_weekly_terms
from threadtally.plans.collection.cursors import keyset_page
from threadtally.plans.community.posts import top_posts_by_week
from threadtally.plans.loads.deletions import purge_deleted_content
from threadtally.plans.schedule.weekly import weekly_run
from threadtally.plans.wordcounts.stages import title_filter_funnel, title_terms
from threadtally.plans.wordcounts.vocabularies import daily_term_counts
from threadtally.sources.inputs import Inputs
from threadtally.sources.json_lines import filter_valid, validate_lines
from threadtally.sources.tables import Periods


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def count_plan_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_term_counting_uses_one_scan_three_shuffles_and_no_python_udfs(
    spark, sample_dir, plan_of
):
    inputs = Inputs(spark, sample_dir)
    terms_df = extract_weekly_terms(
        inputs.posts(SUBMISSION), SUBMISSION, inputs.lexicon()
    )
    plan = plan_of(count_weekly_terms(terms_df))
    assert (
        count_plan_operators(plan, "Scan parquet"),
        count_plan_operators(plan, "Exchange"),
    ) == (1, 3)
    assert "Python" not in plan and "Join" not in plan
    assert "num_comments" not in plan, "unused columns are not read"
    assert plan.count("regexp_replace") == 1, "a text is normalized once"


@pytest.mark.parametrize("query", [title_terms, title_filter_funnel, daily_term_counts])
def test_lexicon_is_not_copied_into_each_row(spark, sample_dir, plan_of, query):
    assert "_buckets#" not in plan_of(query(spark, sample_dir))


@pytest.mark.parametrize("query", [keyset_page, top_posts_by_week])
def test_group_limits_apply_before_each_shuffle(spark, sample_dir, plan_of, query):
    plan = plan_of(query(spark, sample_dir))
    assert (
        len(re.findall(r"row_number\(\), \d+, Partial", plan))
        == count_plan_operators(plan, "Exchange")
        == 2
    )


def test_json_is_parsed_once_after_filter_pushdown(spark, sample_dir, plan_of):
    lines_df = Inputs(spark, sample_dir).raw("archive_lines")
    plan = plan_of(
        filter_valid(validate_lines(lines_df)).filter(
            "post_mode = 'comment' AND created_utc > 0"
        )
    )
    assert plan.count("parseJson") == 1
    assert "EqualTo(post_mode,comment)" in plan


def test_period_filter_prunes_partitions(spark, warehouse, plan_of):
    schema = "id STRING, day DATE, subreddit STRING"
    table = warehouse.table("posts", schema, ["day", "subreddit"])
    table.append(create_df(spark, schema, [("a", day(0), "x")]))
    periods = Periods.of(table.period_columns, [[day(0)], [day(1)]])
    plan = plan_of(table.read().filter(periods.condition()))
    assert (
        re.search(r"PartitionFilters: .*2022-03-06", plan)
        and count_plan_operators(plan, "Filter") == 0
    )


def test_subreddit_and_week_filters_are_pushed_down(spark, sample_dir, plan_of):
    captures_df = Inputs(spark, sample_dir).captures(SUBMISSION)
    batch_filter = BatchFilter.parse(["stocks"], "2022-03-06")
    for condition, column in [
        (batch_filter.files(), "file_week"),
        (batch_filter.posts(), "created_utc"),
    ]:
        (pushed_filters,) = re.findall(
            "PushedFilters: .*", plan_of(captures_df.filter(condition))
        )
        assert (
            "EqualTo(subreddit,stocks)" in pushed_filters
            and f"({column}," in pushed_filters
        )
    plan = plan_of(filter_latest_captures(captures_df, batch_filter.posts()))
    assert plan.index("Window") < plan.index(
        "LeftSemi"
    ), "only the candidates are shuffled"


def test_weekly_run_reads_only_its_date_partitions(spark, sample_dir, plan_of):
    plan = plan_of(weekly_run(spark, sample_dir, subreddits=["stocks"]))
    assert re.search(r"PartitionFilters: .*2022-03-13.*2022-03-19", plan)
    assert "EqualTo(subreddit,stocks)" in plan


def test_deleted_posts_are_not_broadcast_above_row_limit(
    spark, awkward_dir, plan_of, monkeypatch
):
    dataframe_class, plans = type(spark.range(0)), []
    original_join = dataframe_class.join

    def join_spy(*args):
        plans.append(plan_of(joined_df := original_join(*args)))
        return joined_df

    monkeypatch.setattr(dataframe_class, "join", join_spy)
    monkeypatch.setattr("threadtally.operators.summaries.MAX_BROADCAST_ROWS", -1)
    purged_df = purge_deleted_content(spark, awkward_dir)
    assert_matches_sql(purged_df, purge_deleted_content, awkward_dir)
    assert plans and not re.findall(r"BroadcastExchange\nInput .*\bid#", "".join(plans))


def test_uses_skew_join_when_summary_is_too_large_to_broadcast(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    df = session.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 9 = 0, id, 0) AS key"
    )
    joined_df = join_summary(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in plan_of(joined_df)
