"""Every job with a stated result agrees with its DuckDB reference SQL, on clean and on
dirty tables (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from forumlens import jobs
from forumlens.plans import analyses, graphs, operations, quality, reports, sessions, tags

from .conftest import MEDIUM, ODD, SMALL, as_multiset, duck, normalise

CHECKED = {
    "user_sessions": sessions.USER_SESSIONS_REFERENCE_SQL,
    "author_reputation_at_vote": sessions.AUTHOR_REPUTATION_AT_VOTE_REFERENCE_SQL,
    "answerer_triangles": graphs.ANSWERER_TRIANGLES_REFERENCE_SQL,
    "tag_association_rules": tags.TAG_ASSOCIATION_RULES_REFERENCE_SQL,
    "posts_per_year": analyses.POSTS_PER_YEAR_REFERENCE_SQL,
    "top_users_by_views": analyses.TOP_USERS_BY_VIEWS_REFERENCE_SQL,
    "top_badge_per_year": analyses.TOP_BADGE_PER_YEAR_REFERENCE_SQL,
    "top_badge_per_year_all_ties": analyses.TOP_BADGE_PER_YEAR_ALL_TIES_REFERENCE_SQL,
    "top_questions_by_comment_score": analyses.TOP_QUESTIONS_BY_COMMENT_SCORE_REFERENCE_SQL,
    "top_posts_by_period_votes": analyses.TOP_POSTS_BY_PERIOD_VOTES_REFERENCE_SQL,
    "votes_by_period_per_post": analyses.VOTES_BY_PERIOD_PER_POST_REFERENCE_SQL,
    "question_views_per_user": analyses.QUESTION_VIEWS_PER_USER_REFERENCE_SQL,
    "comment_score_per_question": analyses.COMMENT_SCORE_PER_QUESTION_REFERENCE_SQL,
    "badge_share_per_year": analyses.BADGE_SHARE_PER_YEAR_REFERENCE_SQL,
    "yearly_forum_summary": reports.YEARLY_FORUM_SUMMARY_REFERENCE_SQL,
    "user_activity_summary": reports.USER_ACTIVITY_SUMMARY_REFERENCE_SQL,
    "comment_count_check": quality.COMMENT_COUNT_CHECK_REFERENCE_SQL,
    "answer_count_check": quality.ANSWER_COUNT_CHECK_REFERENCE_SQL,
    "orphan_reference_report": quality.ORPHAN_REFERENCE_REPORT_REFERENCE_SQL,
    "repeated_rows_report": quality.REPEATED_ROWS_REPORT_REFERENCE_SQL,
    "top_questions_by_views_per_year": reports.TOP_QUESTIONS_BY_VIEWS_PER_YEAR_REFERENCE_SQL,
    "top_tags_per_year": reports.TOP_TAGS_PER_YEAR_REFERENCE_SQL,
    "answer_rates_per_year": reports.ANSWER_RATES_PER_YEAR_REFERENCE_SQL,
    "first_answer_delay": reports.FIRST_ANSWER_DELAY_REFERENCE_SQL,
    "top_answerers_by_score": reports.TOP_ANSWERERS_BY_SCORE_REFERENCE_SQL,
    "top_locations_by_users": reports.TOP_LOCATIONS_BY_USERS_REFERENCE_SQL,
    "posts_per_year_by_type": reports.POSTS_PER_YEAR_BY_TYPE_REFERENCE_SQL,
    "top_k_posts_by_score": reports.TOP_K_POSTS_BY_SCORE_REFERENCE_SQL,
    "vote_type_share_per_year": reports.VOTE_TYPE_SHARE_PER_YEAR_REFERENCE_SQL,
    "best_answer_per_question": reports.BEST_ANSWER_PER_QUESTION_REFERENCE_SQL,
    "votes_with_period": reports.VOTES_WITH_PERIOD_REFERENCE_SQL,
    "vote_type_counts_per_post": reports.VOTE_TYPE_COUNTS_PER_POST_REFERENCE_SQL,
    "activity_union": reports.ACTIVITY_UNION_REFERENCE_SQL,
    "latest_badges_per_user": reports.LATEST_BADGES_PER_USER_REFERENCE_SQL,
    "answers_with_question_and_author": reports.ANSWERS_WITH_QUESTION_AND_AUTHOR_REFERENCE_SQL,
    "comments_per_post": reports.COMMENTS_PER_POST_REFERENCE_SQL,
    "badges_per_user_by_class": reports.BADGES_PER_USER_BY_CLASS_REFERENCE_SQL,
    "user_post_score_stats": reports.USER_POST_SCORE_STATS_REFERENCE_SQL,
    "top_users_by_views_per_year": reports.TOP_USERS_BY_VIEWS_PER_YEAR_REFERENCE_SQL,
    "first_award_per_badge": reports.FIRST_AWARD_PER_BADGE_REFERENCE_SQL,
    "period_votes_by_post_type": reports.PERIOD_VOTES_BY_POST_TYPE_REFERENCE_SQL,
    "question_thread_summary": reports.QUESTION_THREAD_SUMMARY_REFERENCE_SQL,
    "accepted_answer_quality_per_year": reports.ACCEPTED_ANSWER_QUALITY_PER_YEAR_REFERENCE_SQL,
    "closed_questions_per_year": reports.CLOSED_QUESTIONS_PER_YEAR_REFERENCE_SQL,
    "comment_reply_delay": reports.COMMENT_REPLY_DELAY_REFERENCE_SQL,
    "tag_growth_per_year": reports.TAG_GROWTH_PER_YEAR_REFERENCE_SQL,
    "vote_delay_per_year": reports.VOTE_DELAY_PER_YEAR_REFERENCE_SQL,
    "user_retention_per_signup_year": reports.USER_RETENTION_PER_SIGNUP_YEAR_REFERENCE_SQL,
    "select_columns": operations.SELECT_COLUMNS_REFERENCE_SQL,
    "rename_columns": operations.RENAME_COLUMNS_REFERENCE_SQL,
    "derive_column": operations.DERIVE_COLUMN_REFERENCE_SQL,
    "reorder_columns": operations.REORDER_COLUMNS_REFERENCE_SQL,
    "select_star": operations.SELECT_STAR_REFERENCE_SQL,
    "filter_equals": operations.FILTER_EQUALS_REFERENCE_SQL,
    "filter_in": operations.FILTER_IN_REFERENCE_SQL,
    "filter_not_in": operations.FILTER_NOT_IN_REFERENCE_SQL,
    "filter_not_null": operations.FILTER_NOT_NULL_REFERENCE_SQL,
    "filter_greater": operations.FILTER_GREATER_REFERENCE_SQL,
    "filter_and": operations.FILTER_AND_REFERENCE_SQL,
    "join_shared_key": operations.JOIN_SHARED_KEY_REFERENCE_SQL,
    "join_named_keys": operations.JOIN_NAMED_KEYS_REFERENCE_SQL,
    "join_aggregates": operations.JOIN_AGGREGATES_REFERENCE_SQL,
    "join_back_on_max": operations.JOIN_BACK_ON_MAX_REFERENCE_SQL,
    "count_by_key": operations.COUNT_BY_KEY_REFERENCE_SQL,
    "count_by_keys": operations.COUNT_BY_KEYS_REFERENCE_SQL,
    "sum_by_key": operations.SUM_BY_KEY_REFERENCE_SQL,
    "max_by_key": operations.MAX_BY_KEY_REFERENCE_SQL,
    "group_by_expression": operations.GROUP_BY_EXPRESSION_REFERENCE_SQL,
    "reaggregate_total": operations.REAGGREGATE_TOTAL_REFERENCE_SQL,
    "sort_ascending": operations.SORT_ASCENDING_REFERENCE_SQL,
    "sort_descending": operations.SORT_DESCENDING_REFERENCE_SQL,
    "sort_multi_key": operations.SORT_MULTI_KEY_REFERENCE_SQL,
    "parse_timestamp_text": operations.PARSE_TIMESTAMP_TEXT_REFERENCE_SQL,
    "extract_year": operations.EXTRACT_YEAR_REFERENCE_SQL,
    "format_year": operations.FORMAT_YEAR_REFERENCE_SQL,
    "format_date": operations.FORMAT_DATE_REFERENCE_SQL,
    "cast_string": operations.CAST_STRING_REFERENCE_SQL,
    "cast_integer": operations.CAST_INTEGER_REFERENCE_SQL,
    "true_divide": operations.TRUE_DIVIDE_REFERENCE_SQL,
    "add_columns": operations.ADD_COLUMNS_REFERENCE_SQL,
    "case_when": operations.CASE_WHEN_REFERENCE_SQL,
    "fill_nulls": operations.FILL_NULLS_REFERENCE_SQL,
}

# Results whose row order is part of the answer.
ORDERED = {"posts_per_year", "top_users_by_views", "top_badge_per_year",
           "top_badge_per_year_all_ties", "top_questions_by_comment_score",
           "top_posts_by_period_votes", "top_answerers_by_score", "top_locations_by_users",
           "posts_per_year_by_type", "top_k_posts_by_score", "yearly_forum_summary",
           "answer_rates_per_year", "accepted_answer_quality_per_year", "closed_questions_per_year",
           "sort_ascending", "sort_descending", "sort_multi_key"}


def in_order(rows) -> list[tuple]:
    return [tuple(normalise(v) for v in row) for row in rows]


@pytest.mark.parametrize("base", [SMALL, ODD], ids=["clean", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_job_matches_reference(spark, base, name):
    result = getattr(jobs, name)(spark, base)
    got = result.collect()
    expected = duck(base).execute(CHECKED[name]).fetchall()
    assert as_multiset(got) == as_multiset(expected)
    if name in ORDERED:
        assert in_order(got) == in_order(expected)


def test_medium_scale_headline_results(spark):
    con = duck(MEDIUM)
    for name in ("top_posts_by_period_votes", "top_questions_by_comment_score", "top_badge_per_year"):
        got = getattr(jobs, name)(spark, MEDIUM).collect()
        assert [tuple(r) for r in got] == [tuple(r) for r in con.execute(CHECKED[name]).fetchall()]


def test_result_columns_and_types(spark):
    frame = jobs.top_posts_by_period_votes(spark, SMALL)
    assert [(f.name, f.dataType.simpleString()) for f in frame.schema.fields] == [
        ("Title", "string"), ("Date", "string"), ("PostId", "bigint"),
        ("BeforeCOVIDVotes", "bigint"), ("DuringCOVIDVotes", "bigint"),
        ("AfterCOVIDVotes", "bigint"), ("Votes", "bigint")]
    frame = jobs.comment_count_check(spark, SMALL)
    assert [f.dataType.simpleString() for f in frame.schema.fields] == ["bigint", "int", "bigint", "bigint"]
    frame = jobs.top_tags_per_year(spark, SMALL)
    assert [f.dataType.simpleString() for f in frame.schema.fields] == ["int", "int", "string", "bigint"]
