"""Plan shape: built-in operators only, no Cartesian products, pruned scans, bounded top-k."""

from __future__ import annotations

from forumlens import jobs

from .conftest import SMALL


def plan_of(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_headline_plans(spark):
    for name in ("posts_per_year", "top_users_by_views", "top_badge_per_year",
                 "top_questions_by_comment_score", "top_posts_by_period_votes"):
        plan = plan_of(getattr(jobs, name)(spark, SMALL))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_top_k_is_bounded_and_scans_are_pruned(spark):
    plan = plan_of(jobs.top_posts_by_period_votes(spark, SMALL))
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters: [In(VoteTypeId" in plan or "In(VoteTypeId" in plan
    assert "Body" not in plan


def test_badges_scanned_once_and_no_window(spark):
    plan = plan_of(jobs.top_badge_per_year(spark, SMALL))
    assert plan.count("FileScan parquet") == 1
    assert "Window" not in plan


def test_per_group_top_k_trims_before_shuffle(spark):
    frame = jobs.top_questions_by_views_per_year(spark, SMALL)
    plan = frame._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_hot_posts_are_counted_before_the_shuffle(spark):
    for name in ("votes_by_period_per_post", "vote_type_counts_per_post", "period_votes_by_post_type"):
        lines = plan_of(getattr(jobs, name)(spark, SMALL)).splitlines()
        exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
        assert any("partial_count" in line for line in lines[exchange:]), name
