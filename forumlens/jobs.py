"""Entry points: every job as a function of (spark, folder of stored tables).

Each function opens the forum tables stored as ``<base>/<table>.parquet`` and returns the
job's result as a lazy DataFrame.  Jobs that write tables of their own put them in a new
folder below the session's working folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from forumlens import __version__
from forumlens.plans import (analyses, approx, cleaning, equivalence, experts, graphs, model, operations, quality, reports,
                             sessions, tags, threads)
from forumlens.plans.sql_forms import run_sql
from forumlens.session import fresh_dir, work_dir
from forumlens.sources.sinks import files_fingerprint, write_table
from forumlens.sources.tables import Forum


def posts_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Posts of every type per calendar year, undated posts as one NULL year."""
    return analyses.posts_per_year(Forum(spark, base).posts)


def top_users_by_views(spark: SparkSession, base: str) -> DataFrame:
    """The ten users whose questions have the most views in total."""
    forum = Forum(spark, base)
    return analyses.top_users_by_views(forum.users, forum.posts)


def top_badge_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Each year's most awarded badge and its share of the year's awards."""
    return analyses.top_badge_per_year(Forum(spark, base).badges)


def top_badge_per_year_all_ties(spark: SparkSession, base: str) -> DataFrame:
    """Every badge tied for most awarded in its year, with its share."""
    return analyses.top_badge_per_year_all_ties(Forum(spark, base).badges)


def top_questions_by_comment_score(spark: SparkSession, base: str) -> DataFrame:
    """The ten questions with the highest comment score, with question and author details."""
    forum = Forum(spark, base)
    return analyses.top_questions_by_comment_score(forum.comments, forum.posts, forum.users)


def top_posts_by_period_votes(spark: SparkSession, base: str) -> DataFrame:
    """The twenty titled posts with most selected votes in 2019-2021, with counts per period."""
    forum = Forum(spark, base)
    return analyses.top_posts_by_period_votes(forum.posts, forum.votes)


def votes_by_period_per_post(spark: SparkSession, base: str) -> DataFrame:
    """Selected votes before, during and after 2019-2021 for every voted post."""
    return analyses.votes_by_period_per_post(Forum(spark, base).votes)


def question_views_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Question count and total question views of every user who asked."""
    forum = Forum(spark, base)
    return analyses.question_views_per_user(forum.users, forum.posts)


def comment_score_per_question(spark: SparkSession, base: str) -> DataFrame:
    """Comment rows and total comment score of every commented question with a known author."""
    forum = Forum(spark, base)
    return analyses.comment_score_per_question(forum.comments, forum.posts, forum.users)


def badge_share_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Each badge name's count and share of all awards in each year."""
    return analyses.badge_share_per_year(Forum(spark, base).badges)


def approx_distinct_commenters_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct commenting users per year."""
    return approx.approx_distinct_commenters_per_year(Forum(spark, base).comments)


def approx_view_quantiles_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of question views per year."""
    return approx.approx_view_quantiles_per_year(Forum(spark, base).posts)


def approx_heavy_voted_posts(spark: SparkSession, base: str) -> DataFrame:
    """Posts drawing a large share of all votes, with estimated counts, in one pass."""
    return approx.approx_heavy_voted_posts(Forum(spark, base).votes)


def approx_distinct_voted_posts_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct voted posts per calendar day."""
    return approx.approx_distinct_voted_posts_per_day(Forum(spark, base).votes)


def user_interaction_components(spark: SparkSession, base: str) -> DataFrame:
    """Communities of users linked by answering one another's questions."""
    return graphs.user_interaction_components(Forum(spark, base).posts)


def answerer_rank(spark: SparkSession, base: str) -> DataFrame:
    """Expertise rank of users: PageRank over who answers whose questions."""
    return graphs.answerer_rank(Forum(spark, base).posts)


def accepted_answer_model(spark: SparkSession, base: str) -> DataFrame:
    """Probability that each question gets an accepted answer, from a model of older questions."""
    forum = Forum(spark, base)
    return model.accepted_answer_model(forum.posts, forum.users, forum.comments)


def yearly_forum_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per year: posts, questions, answers, comments, votes, badges and new users."""
    f = Forum(spark, base)
    return reports.yearly_forum_summary(f.posts, f.comments, f.votes, f.badges, f.users)


def user_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per user: questions, answers, comments, badges and total question views."""
    f = Forum(spark, base)
    return reports.user_activity_summary(f.users, f.posts, f.comments, f.badges)


def comment_count_check(spark: SparkSession, base: str) -> DataFrame:
    """Posts whose stored comment counter disagrees with the comments present."""
    forum = Forum(spark, base)
    return quality.comment_count_check(forum.posts, forum.comments)


def answer_count_check(spark: SparkSession, base: str) -> DataFrame:
    """Questions whose stored answer counter disagrees with the answers present."""
    return quality.answer_count_check(Forum(spark, base).posts)


def orphan_reference_report(spark: SparkSession, base: str) -> DataFrame:
    """The orphan report; the orphan rows themselves go to a stored side table.

    The side table (Reference, RowId, Value) can be read as the session's view ``orphan_rows``.
    """
    tables = Forum(spark, base).tables()
    folder = fresh_dir(spark, "orphans")
    write_table(quality.orphan_values(tables), f"{folder}/values")
    orphans = spark.read.parquet(f"{folder}/values")
    write_table(quality.orphan_rows(tables, orphans), f"{folder}/rows")
    spark.read.parquet(f"{folder}/rows").createOrReplaceTempView("orphan_rows")
    return quality.orphan_reference_report(tables, orphans)


def repeated_rows_report(spark: SparkSession, base: str) -> DataFrame:
    """Repeated deliveries measured in each of the five tables."""
    return quality.repeated_rows_report(Forum(spark, base).tables())


def clean_votes_path(spark: SparkSession, base: str) -> str:
    """Where the clean votes of these very vote files are stored; new or changed files give a new path."""
    digest = files_fingerprint(spark, f"{base.rstrip('/')}/votes.parquet")
    return os.path.join(work_dir(spark), "clean-votes", f"v{__version__}-{digest}")


def dedup_votes(spark: SparkSession, base: str) -> DataFrame:
    """Votes with one row per Id, stored once per state of the input; a rerun writes nothing twice."""
    return quality.write_clean_votes(spark, Forum(spark, base).votes, clean_votes_path(spark, base))


def top_questions_by_views_per_year(spark: SparkSession, base: str) -> DataFrame:
    """The ten most viewed questions of each creation year."""
    return reports.top_questions_by_views_per_year(Forum(spark, base).posts)


def top_tags_per_year(spark: SparkSession, base: str) -> DataFrame:
    """The ten tags carried by most questions in each year."""
    return reports.top_tags_per_year(Forum(spark, base).posts)


def answer_rates_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Per year: questions, answered questions, accepted answers and their shares."""
    return reports.answer_rates_per_year(Forum(spark, base).posts)


def first_answer_delay(spark: SparkSession, base: str) -> DataFrame:
    """Each answered question's first answer and the seconds it took to arrive."""
    return reports.first_answer_delay(Forum(spark, base).posts)


def top_answerers_by_score(spark: SparkSession, base: str) -> DataFrame:
    """The ten users whose answers have the highest total score."""
    forum = Forum(spark, base)
    return reports.top_answerers_by_score(forum.posts, forum.users)


def top_locations_by_users(spark: SparkSession, base: str) -> DataFrame:
    """The twenty most common user locations, case and spacing variants merged."""
    return reports.top_locations_by_users(Forum(spark, base).users)


def posts_per_year_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Posts per year split into questions, answers and other types."""
    return reports.posts_per_year_by_type(Forum(spark, base).posts)


def analysis_equivalence_report(spark: SparkSession, base: str) -> DataFrame:
    """Whether the DataFrame and SQL forms of the headline analyses agree."""
    return equivalence.analysis_equivalence_report(Forum(spark, base).tables())


def top_k_posts_by_score(spark: SparkSession, base: str) -> DataFrame:
    """The hundred highest-scoring posts, ties broken by Id."""
    return reports.top_k_posts_by_score(Forum(spark, base).posts)


def vote_type_share_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Each vote type's count and share of all votes in each year."""
    return reports.vote_type_share_per_year(Forum(spark, base).votes)


def best_answer_per_question(spark: SparkSession, base: str) -> DataFrame:
    """The highest-scoring answer of every answered question."""
    return reports.best_answer_per_question(Forum(spark, base).posts)


def votes_with_period(spark: SparkSession, base: str) -> DataFrame:
    """Every vote labelled before, during or after 2019-2021."""
    return reports.votes_with_period(Forum(spark, base).votes)


def vote_type_counts_per_post(spark: SparkSession, base: str) -> DataFrame:
    """Per post: up, down, accept, favorite, other and total votes."""
    return reports.vote_type_counts_per_post(Forum(spark, base).votes)


def activity_union(spark: SparkSession, base: str) -> DataFrame:
    """Posts, comments and votes stacked into one activity table."""
    f = Forum(spark, base)
    return reports.activity_union(f.posts, f.comments, f.votes)


def latest_badges_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Every award holding its user's latest award date."""
    return reports.latest_badges_per_user(Forum(spark, base).badges)


def answers_with_question_and_author(spark: SparkSession, base: str) -> DataFrame:
    """Every answer with its question's title and its author's name and reputation."""
    forum = Forum(spark, base)
    return reports.answers_with_question_and_author(forum.posts, forum.users)


def comments_per_post(spark: SparkSession, base: str) -> DataFrame:
    """Per post: comment rows, distinct commenters and total score."""
    return reports.comments_per_post(Forum(spark, base).comments)


def badges_per_user_by_class(spark: SparkSession, base: str) -> DataFrame:
    """Per user: gold, silver, bronze and all awards."""
    return reports.badges_per_user_by_class(Forum(spark, base).badges)


def user_post_score_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per post owner: posts, total and best score, first and last post time."""
    return reports.user_post_score_stats(Forum(spark, base).posts)


def top_users_by_views_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Per year, the ten users whose questions drew the most views."""
    forum = Forum(spark, base)
    return reports.top_users_by_views_per_year(forum.users, forum.posts)


def first_award_per_badge(spark: SparkSession, base: str) -> DataFrame:
    """Per badge name: its first award, number of awards and holders."""
    return reports.first_award_per_badge(Forum(spark, base).badges)


def period_votes_by_post_type(spark: SparkSession, base: str) -> DataFrame:
    """Selected votes per period and type of the voted post."""
    forum = Forum(spark, base)
    return reports.period_votes_by_post_type(forum.votes, forum.posts)


def question_thread_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per question: answers, comments, votes, up votes and score over its thread."""
    f = Forum(spark, base)
    return reports.question_thread_summary(f.posts, f.comments, f.votes)


def accepted_answer_quality_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Per year: accepted answers and how many are also the top-scoring answer."""
    return reports.accepted_answer_quality_per_year(Forum(spark, base).posts)


def comment_reply_delay(spark: SparkSession, base: str) -> DataFrame:
    """Each commented post's first comment and the seconds it took to arrive."""
    forum = Forum(spark, base)
    return reports.comment_reply_delay(forum.posts, forum.comments)


def tag_growth_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Per year, the ten tags whose question count grew most over the year before."""
    return reports.tag_growth_per_year(Forum(spark, base).posts)


def closed_questions_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Per year: questions, closed questions, closed share and mean days to close."""
    return reports.closed_questions_per_year(Forum(spark, base).posts)


def vote_delay_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Per post year and vote type: votes, median and 90th percentile of days from post to vote."""
    forum = Forum(spark, base)
    return reports.vote_delay_per_year(forum.votes, forum.posts)


def user_retention_per_signup_year(spark: SparkSession, base: str) -> DataFrame:
    """Per sign-up year and later year: users who signed up and those still posting or commenting."""
    forum = Forum(spark, base)
    return reports.user_retention_per_signup_year(forum.users, forum.posts, forum.comments)


# Single-operation queries: one DataFrame operation each, over the whole tables.

def select_columns(spark: SparkSession, base: str) -> DataFrame:
    """Posts reduced to Id, PostTypeId, CreationDate and Title."""
    forum = Forum(spark, base)
    return operations.select_columns(forum.posts)

def rename_columns(spark: SparkSession, base: str) -> DataFrame:
    """Posts' Id and OwnerUserId renamed to PostId and UserId, with the view count."""
    forum = Forum(spark, base)
    return operations.rename_columns(forum.posts)

def derive_column(spark: SparkSession, base: str) -> DataFrame:
    """Posts with a computed title length and a constant source label."""
    forum = Forum(spark, base)
    return operations.derive_column(forum.posts)

def reorder_columns(spark: SparkSession, base: str) -> DataFrame:
    """Per-post period counts with the total moved first."""
    forum = Forum(spark, base)
    return operations.reorder_columns(forum.votes)

def select_star(spark: SparkSession, base: str) -> DataFrame:
    """Every column of the per-post period counts, expanded after the post's title."""
    forum = Forum(spark, base)
    return operations.select_star(forum.posts, forum.votes)

def filter_equals(spark: SparkSession, base: str) -> DataFrame:
    """Questions only: posts with PostTypeId = 1."""
    forum = Forum(spark, base)
    return operations.filter_equals(forum.posts)

def filter_in(spark: SparkSession, base: str) -> DataFrame:
    """Down, offensive and spam votes: VoteTypeId in (3, 4, 12)."""
    forum = Forum(spark, base)
    return operations.filter_in(forum.votes)

def filter_not_in(spark: SparkSession, base: str) -> DataFrame:
    """Posts whose Title is not in ('') -- which also drops NULL titles."""
    forum = Forum(spark, base)
    return operations.filter_not_in(forum.posts)

def filter_not_null(spark: SparkSession, base: str) -> DataFrame:
    """Posts with a title, empty or not."""
    forum = Forum(spark, base)
    return operations.filter_not_null(forum.posts)

def filter_greater(spark: SparkSession, base: str) -> DataFrame:
    """Posts with at least one selected vote during 2019-2021."""
    forum = Forum(spark, base)
    return operations.filter_greater(forum.votes)

def filter_and(spark: SparkSession, base: str) -> DataFrame:
    """Titled posts (neither NULL nor empty) that drew selected votes during 2019-2021."""
    forum = Forum(spark, base)
    return operations.filter_and(forum.posts, forum.votes)

def join_shared_key(spark: SparkSession, base: str) -> DataFrame:
    """Per-post period counts joined to posts on the shared column PostId, kept once."""
    forum = Forum(spark, base)
    return operations.join_shared_key(forum.posts, forum.votes)

def join_named_keys(spark: SparkSession, base: str) -> DataFrame:
    """Questions joined to their owners on OwnerUserId = Id, both keys kept."""
    forum = Forum(spark, base)
    return operations.join_named_keys(forum.posts, forum.users)

def join_aggregates(spark: SparkSession, base: str) -> DataFrame:
    """Award counts per (year, name) joined to the award totals per year."""
    forum = Forum(spark, base)
    return operations.join_aggregates(forum.badges)

def join_back_on_max(spark: SparkSession, base: str) -> DataFrame:
    """The (year, name) award counts equal to their year's maximum, found by joining back."""
    forum = Forum(spark, base)
    return operations.join_back_on_max(forum.badges)

def count_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Posts per owner, NULL owner as one group."""
    forum = Forum(spark, base)
    return operations.count_by_key(forum.posts)

def count_by_keys(spark: SparkSession, base: str) -> DataFrame:
    """Awards per (UserId, Class)."""
    forum = Forum(spark, base)
    return operations.count_by_keys(forum.badges)

def sum_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Total comment score per post, NULL scores skipped, NULL if all are NULL."""
    forum = Forum(spark, base)
    return operations.sum_by_key(forum.comments)

def max_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Highest question view count per owner."""
    forum = Forum(spark, base)
    return operations.max_by_key(forum.posts)

def group_by_expression(spark: SparkSession, base: str) -> DataFrame:
    """Votes per year of their date (four-digit text), NULL dates as one group."""
    forum = Forum(spark, base)
    return operations.group_by_expression(forum.votes)

def reaggregate_total(spark: SparkSession, base: str) -> DataFrame:
    """Selected votes counted per (post, period), then added up to a total per post."""
    forum = Forum(spark, base)
    return operations.reaggregate_total(forum.votes)

def sort_ascending(spark: SparkSession, base: str) -> DataFrame:
    """Award counts per (year, name) in ascending year order, NULL last."""
    forum = Forum(spark, base)
    return operations.sort_ascending(forum.badges)

def sort_descending(spark: SparkSession, base: str) -> DataFrame:
    """Questions by view count, highest first, NULL last, ties by Id."""
    forum = Forum(spark, base)
    return operations.sort_descending(forum.posts)

def sort_multi_key(spark: SparkSession, base: str) -> DataFrame:
    """Per-post period counts by during votes, then total, both descending, then PostId."""
    forum = Forum(spark, base)
    return operations.sort_multi_key(forum.votes)

def parse_timestamp_text(spark: SparkSession, base: str) -> DataFrame:
    """Post creation times written as ISO text and parsed back, zone-free."""
    forum = Forum(spark, base)
    return operations.parse_timestamp_text(forum.posts)

def extract_year(spark: SparkSession, base: str) -> DataFrame:
    """The calendar year of every post, as an integer."""
    forum = Forum(spark, base)
    return operations.extract_year(forum.posts)

def format_year(spark: SparkSession, base: str) -> DataFrame:
    """The calendar year of every post, as four-digit text."""
    forum = Forum(spark, base)
    return operations.format_year(forum.posts)

def format_date(spark: SparkSession, base: str) -> DataFrame:
    """The creation day of every post, as yyyy-MM-dd text."""
    forum = Forum(spark, base)
    return operations.format_date(forum.posts)

def cast_string(spark: SparkSession, base: str) -> DataFrame:
    """Post ids and scores as text."""
    forum = Forum(spark, base)
    return operations.cast_string(forum.posts)

def cast_integer(spark: SparkSession, base: str) -> DataFrame:
    """A third of each user's reputation, truncated toward zero to an integer."""
    forum = Forum(spark, base)
    return operations.cast_integer(forum.users)

def true_divide(spark: SparkSession, base: str) -> DataFrame:
    """Score per stored comment of every commented post, as a floating-point ratio."""
    forum = Forum(spark, base)
    return operations.true_divide(forum.posts)

def add_columns(spark: SparkSession, base: str) -> DataFrame:
    """The three period counts of each post added row by row."""
    forum = Forum(spark, base)
    return operations.add_columns(forum.votes)

def case_when(spark: SparkSession, base: str) -> DataFrame:
    """Every post labelled question, answer or other by its type."""
    forum = Forum(spark, base)
    return operations.case_when(forum.posts)

def fill_nulls(spark: SparkSession, base: str) -> DataFrame:
    """Questions with a missing view count read as 0."""
    forum = Forum(spark, base)
    return operations.fill_nulls(forum.posts)

def table_write(spark: SparkSession, base: str) -> DataFrame:
    """Posts stored as a new table, published whole, and read back; registered as ``stored_posts``."""
    target = fresh_dir(spark, "stored-posts")
    write_table(Forum(spark, base).posts, target)
    stored = spark.read.parquet(target)
    stored.createOrReplaceTempView("stored_posts")
    return stored


def sql_over_tables(spark: SparkSession, base: str) -> DataFrame:
    """Posts per year computed by Spark SQL text over the tables registered by name."""
    Forum(spark, base).register_views()
    return run_sql(spark, "posts_per_year")


def derived_table(spark: SparkSession, base: str) -> DataFrame:
    """The period-vote analysis as SQL built from derived tables over the registered views."""
    Forum(spark, base).register_views()
    return run_sql(spark, "top_posts_by_period_votes")


def tag_association_rules(spark: SparkSession, base: str) -> DataFrame:
    """Tags that imply another tag on the same question, with support, confidence and lift."""
    return tags.tag_association_rules(Forum(spark, base).posts)


def question_threads(spark: SparkSession, base: str) -> DataFrame:
    """Every question as one document with its answers and all comments, in reading order."""
    forum = Forum(spark, base)
    return threads.question_threads(forum.posts, forum.comments)


def clean_forum_tables(spark: SparkSession, base: str) -> DataFrame:
    """Rows kept, repeated and orphaned per table; the tables themselves go to the working folder."""
    return cleaning.clean_forum_tables(Forum(spark, base).tables(), fresh_dir(spark, "clean-forum"))


def user_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each user's posts and comments split into sessions by pauses of more than 24 hours."""
    forum = Forum(spark, base)
    return sessions.user_sessions(forum.posts, forum.comments)


def author_reputation_at_vote(spark: SparkSession, base: str) -> DataFrame:
    """Each vote with the badge that the post's author had earned last at that time."""
    forum = Forum(spark, base)
    return sessions.author_reputation_at_vote(forum.votes, forum.posts, forum.badges)


def answerer_triangles(spark: SparkSession, base: str) -> DataFrame:
    """Per user, the people they exchange answers with and how many of those do so among themselves."""
    return graphs.answerer_triangles(Forum(spark, base).posts)


def answerer_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Up to five users for every unanswered question who have answered best on its tags."""
    forum = Forum(spark, base)
    return experts.answerer_suggestions(forum.posts, forum.users)
