"""Forum reports beyond the headline analyses: activity per year and user, rankings per
year, per-post pivots, answer statistics and table stacking.

Every report aggregates the detail tables (votes, comments, answers) before it joins them,
so hot posts and prolific users are absorbed by map-side partial aggregation.  Rankings
per group use ``row_number() <= k`` windows, which Spark trims per task before the shuffle.
``*_REFERENCE_SQL`` states each result in DuckDB SQL over tables registered by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.dates import period_label, seconds_between, year_int, year_text
from forumlens.functions.text import location_key, tag_list
from forumlens.operators.aggregates import pivot_counts, share_of_group, union_by_name
from forumlens.operators.ranking import top_k, top_k_per_group

QUESTION, ANSWER = 1, 2


def _questions(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("PostTypeId") == QUESTION)


def _answers(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("PostTypeId") == ANSWER)


def yearly_forum_summary(posts: DataFrame, comments: DataFrame, votes: DataFrame,
                         badges: DataFrame, users: DataFrame) -> DataFrame:
    """Per year: posts, questions, answers, comments, votes, badges and new users.

    The five tables are stacked as narrow (year, source, type) rows and counted in one
    aggregation: one shuffle of partial counts for all of them.
    """
    def dated(frame: DataFrame, date: str, source: str, kind=None) -> DataFrame:
        return (frame.where(F.col(date).isNotNull())
                .select(year_int(date).alias("Year"), F.lit(source).alias("_src"),
                        (kind if kind is not None else F.lit(None).cast("int")).alias("_type")))

    rows = (dated(posts, "CreationDate", "posts", F.col("PostTypeId"))
            .unionByName(dated(comments, "CreationDate", "comments"))
            .unionByName(dated(votes, "CreationDate", "votes"))
            .unionByName(dated(badges, "Date", "badges"))
            .unionByName(dated(users, "CreationDate", "users")))
    src, kind = F.col("_src"), F.col("_type")
    return (pivot_counts(rows, ["Year"], {
        "Posts": src == "posts",
        "Questions": (src == "posts") & (kind == QUESTION),
        "Answers": (src == "posts") & (kind == ANSWER),
        "Comments": src == "comments",
        "Votes": src == "votes",
        "Badges": src == "badges",
        "NewUsers": src == "users",
    }).orderBy("Year"))


def user_activity_summary(users: DataFrame, posts: DataFrame, comments: DataFrame,
                          badges: DataFrame) -> DataFrame:
    """Per users row: questions, answers, comments, badges and total question views.

    The users rows and the activity rows of three tables are stacked by user id and reduced
    in one aggregation; groups without a users row are dropped.  No join is needed, and a
    user owning a large share of the activity is folded map-side.
    """
    activity = (users.select(F.col("Id").alias("_uid"), F.lit("users").alias("_src"), "DisplayName",
                             "Reputation")
                .unionByName(posts.where(F.col("OwnerUserId").isNotNull())
                             .select(F.col("OwnerUserId").alias("_uid"), F.lit("posts").alias("_src"),
                                     F.col("PostTypeId").alias("_type"), F.col("ViewCount").alias("_views")),
                             allowMissingColumns=True)
                .unionByName(comments.where(F.col("UserId").isNotNull())
                             .select(F.col("UserId").alias("_uid"), F.lit("comments").alias("_src")),
                             allowMissingColumns=True)
                .unionByName(badges.where(F.col("UserId").isNotNull())
                             .select(F.col("UserId").alias("_uid"), F.lit("badges").alias("_src")),
                             allowMissingColumns=True))
    is_user = F.col("_src") == "users"
    is_question = (F.col("_src") == "posts") & (F.col("_type") == QUESTION)
    per_user = activity.groupBy("_uid").agg(
        F.max(is_user).alias("_known"),
        F.max(F.when(is_user, F.col("DisplayName"))).alias("DisplayName"),
        F.max(F.when(is_user, F.col("Reputation"))).alias("Reputation"),
        F.count_if(is_question).alias("Questions"),
        F.count_if((F.col("_src") == "posts") & (F.col("_type") == ANSWER)).alias("Answers"),
        F.count_if(F.col("_src") == "comments").alias("Comments"),
        F.count_if(F.col("_src") == "badges").alias("Badges"),
        F.coalesce(F.sum(F.when(is_question, F.col("_views"))), F.lit(0)).cast("bigint").alias("QuestionViews"))
    return per_user.where("_known").select(
        F.col("_uid").alias("Id"), "DisplayName", "Reputation", "Questions", "Answers", "Comments",
        "Badges", "QuestionViews")


def top_questions_by_views_per_year(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed questions of each creation year, ranked 1..k."""
    questions = (_questions(posts)
                 .where(F.col("CreationDate").isNotNull() & F.col("ViewCount").isNotNull())
                 .select(year_int("CreationDate").alias("Year"), "Id", "Title", "ViewCount"))
    return (top_k_per_group(questions, ["Year"], [F.desc("ViewCount"), F.asc("Id")], k)
            .select("Year", "Rank", "Id", "Title", "ViewCount"))


def top_tags_per_year(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tags carried by most questions of each year (a tag counts once per question)."""
    tagged = (_questions(posts)
              .where(F.col("CreationDate").isNotNull() & F.col("Tags").isNotNull())
              .select(year_int("CreationDate").alias("Year"),
                      F.explode(tag_list("Tags")).alias("Tag")))
    counts = tagged.groupBy("Year", "Tag").agg(F.count(F.lit(1)).alias("Questions"))
    return (top_k_per_group(counts, ["Year"], [F.desc("Questions"), F.asc("Tag")], k)
            .select("Year", "Rank", "Tag", "Questions"))


def _threads(posts: DataFrame, question_filter, answer_filter) -> DataFrame:
    """Questions and answers keyed by question id: a question by its Id, an answer by ParentId."""
    is_question = (F.col("PostTypeId") == QUESTION) & question_filter
    is_answer = (F.col("PostTypeId") == ANSWER) & F.col("ParentId").isNotNull() & answer_filter
    return (posts.where(is_question | is_answer)
            .withColumn("_qid", F.when(is_question, F.col("Id")).otherwise(F.col("ParentId")))
            .withColumn("_question", is_question))


def tag_growth_per_year(posts: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the ``k`` tags whose question count grew most over the calendar year before.

    Questions with a date and tags count once per distinct tag.  Growth is this year's
    count minus the previous calendar year's (0 when the tag had no questions then); ties
    go to the smaller tag in binary order.  Counts per (tag, year) are joined to themselves
    shifted by a year, so only aggregated rows move.
    """
    tagged = (_questions(posts)
              .where(F.col("CreationDate").isNotNull() & F.col("Tags").isNotNull())
              .select(year_int("CreationDate").alias("Year"), F.explode(tag_list("Tags")).alias("Tag")))
    counts = tagged.groupBy("Year", "Tag").agg(F.count(F.lit(1)).alias("Questions"))
    before = counts.select((F.col("Year") + 1).alias("Year"), "Tag", F.col("Questions").alias("PreviousQuestions"))
    growth = (counts.join(before, ["Year", "Tag"], "left")
              .withColumn("PreviousQuestions", F.coalesce("PreviousQuestions", F.lit(0)).cast("bigint"))
              .withColumn("Growth", F.col("Questions") - F.col("PreviousQuestions")))
    return (top_k_per_group(growth, ["Year"], [F.desc("Growth"), F.asc("Tag")], k)
            .select("Year", "Rank", "Tag", "Questions", "PreviousQuestions", "Growth"))


def answer_rates_per_year(posts: DataFrame) -> DataFrame:
    """Per year: questions, those answered, those with an accepted answer, and the shares.

    One scan and one aggregation per question id settle whether each question was
    answered, without joining the answers to the questions.
    """
    threads = _threads(posts, F.col("CreationDate").isNotNull(), F.lit(True))
    per_question = (threads.groupBy("_qid")
                    .agg(F.max(F.when(F.col("_question"), year_int("CreationDate"))).alias("Year"),
                         F.max("_question").alias("_question"),
                         F.max(F.when(F.col("_question"), F.col("AcceptedAnswerId").isNotNull()))
                         .alias("_accepted"),
                         F.count_if(~F.col("_question")).alias("_answers"))
                    .where("_question"))
    return (per_question.groupBy("Year")
            .agg(F.count(F.lit(1)).alias("Questions"),
                 F.count_if(F.col("_answers") > 0).alias("Answered"),
                 F.count_if("_accepted").alias("Accepted"))
            .withColumn("AnsweredShare", F.col("Answered") / F.col("Questions"))
            .withColumn("AcceptedShare", F.col("Accepted") / F.col("Questions"))
            .orderBy("Year"))


def first_answer_delay(posts: DataFrame) -> DataFrame:
    """Per answered question: its earliest answer (ties to the smallest Id) and the delay.

    One scan and one aggregation per question id: the question's own date and the minimum
    (date, Id) of its answers, with no join.
    """
    dated = F.col("CreationDate").isNotNull()
    threads = _threads(posts, dated, dated)
    per_question = (threads.groupBy("_qid")
                    .agg(F.max(F.when(F.col("_question"), F.col("CreationDate"))).alias("_asked"),
                         F.max("_question").alias("_question"),
                         F.min(F.when(~F.col("_question"), F.struct("CreationDate", "Id"))).alias("_first"))
                    .where(F.col("_question") & F.col("_first").isNotNull()))
    return per_question.select(F.col("_qid").alias("QuestionId"), F.col("_first.Id").alias("FirstAnswerId"),
                               seconds_between("_asked", "_first.CreationDate").alias("DelaySeconds"))


def top_answerers_by_score(posts: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users whose answers have the highest total score."""
    per_owner = (_answers(posts).where(F.col("OwnerUserId").isNotNull())
                 .groupBy(F.col("OwnerUserId").alias("Id"))
                 .agg(F.count(F.lit(1)).alias("Answers"),
                      F.sum(F.col("Score").cast("bigint")).alias("TotalScore")))
    joined = users.select("Id", "DisplayName").join(per_owner, "Id")
    return top_k(joined.select("Id", "DisplayName", "Answers", "TotalScore"), k,
                 [F.desc_nulls_last("TotalScore"), F.asc("Id")])


def top_locations_by_users(users: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most common locations, case and surrounding white space merged."""
    keyed = (users.where(F.col("Location").isNotNull())
             .select(location_key("Location").alias("Location"), "Reputation")
             .where(F.col("Location") != ""))
    counts = keyed.groupBy("Location").agg(F.count(F.lit(1)).alias("Users"),
                                           F.sum("Reputation").alias("TotalReputation"))
    return top_k(counts, k, [F.desc("Users"), F.asc("Location")])


def posts_per_year_by_type(posts: DataFrame) -> DataFrame:
    """Posts per year split into questions, answers and other types, zero-filled."""
    kind = F.col("PostTypeId")
    return (pivot_counts(posts.select(year_text("CreationDate").alias("Year"), "PostTypeId"),
                         ["Year"], {"Questions": kind == QUESTION, "Answers": kind == ANSWER},
                         other="Other", total="Total")
            .orderBy(F.asc_nulls_first("Year")))


def top_k_posts_by_score(posts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest-scoring posts of any type; Id breaks ties, so the cut is total."""
    return top_k(posts.select("Id", "PostTypeId", "Score", "CreationDate"), k,
                 [F.desc("Score"), F.asc("Id")])


def vote_type_share_per_year(votes: DataFrame) -> DataFrame:
    """Each vote type's count and share of all votes of its year."""
    counts = (votes.where(F.col("CreationDate").isNotNull())
              .groupBy(year_int("CreationDate").alias("Year"), "VoteTypeId")
              .agg(F.count(F.lit(1)).alias("Votes")))
    return (share_of_group(counts, ["Year"], "Votes", total="YearVotes", share="Share")
            .select("Year", "VoteTypeId", "Votes", "YearVotes", "Share"))


def best_answer_per_question(posts: DataFrame) -> DataFrame:
    """Per answered question id: its highest-scoring answer (ties to the smallest Id)."""
    best = F.min(F.struct((-F.col("Score").cast("bigint")).alias("s"), F.col("Id").alias("id")))
    return (_answers(posts).where(F.col("ParentId").isNotNull())
            .groupBy("ParentId").agg(best.alias("_best"), F.count(F.lit(1)).alias("Answers"))
            .select(F.col("ParentId").alias("QuestionId"), F.col("_best.id").alias("AnswerId"),
                    (-F.col("_best.s")).cast("int").alias("AnswerScore"), "Answers"))


def votes_with_period(votes: DataFrame) -> DataFrame:
    """Every vote labelled 'before', 'during' or 'after' 2019-2021 by its own date."""
    return votes.select("Id", "PostId", "VoteTypeId", "CreationDate",
                        period_label("CreationDate").alias("Period"))


def vote_type_counts_per_post(votes: DataFrame) -> DataFrame:
    """Per post: up, down, accept and favorite votes, the rest and the total, zero-filled."""
    kind = F.col("VoteTypeId")
    return pivot_counts(votes, ["PostId"], {
        "UpVotes": kind == 2, "DownVotes": kind == 3, "Accepts": kind == 1, "Favorites": kind == 5,
    }, other="OtherVotes", total="Total")


def activity_union(posts: DataFrame, comments: DataFrame, votes: DataFrame) -> DataFrame:
    """Posts, comments and votes stacked by column name into one activity table."""
    stacked = union_by_name(
        posts.select(F.lit("post").alias("Kind"), "Id", F.col("Id").alias("PostId"),
                     F.col("OwnerUserId").alias("UserId"), "CreationDate",
                     F.col("Score").cast("bigint").alias("Score")),
        comments.select(F.lit("comment").alias("Kind"), "Id", "PostId", "UserId", "CreationDate",
                        "Score"),
        votes.select(F.lit("vote").alias("Kind"), "Id", "PostId", "UserId", "CreationDate"))
    return stacked.select("Kind", "Id", "PostId", "UserId", "CreationDate", "Score")


def latest_badges_per_user(badges: DataFrame) -> DataFrame:
    """Every award holding its user's latest award date, ties and repeated rows kept.

    The latest date per user is a partial aggregation; joining back on (user, date)
    spreads even a user with a third of all awards over many tasks.
    """
    dated = badges.where(F.col("Date").isNotNull()).select("Id", "UserId", "Name", "Date")
    latest = dated.groupBy(F.col("UserId").alias("_uid")).agg(F.max("Date").alias("_latest"))
    return (dated.join(latest, (dated.UserId == latest._uid) & (dated.Date == latest._latest))
            .select("Id", "UserId", "Name", "Date"))


def answers_with_question_and_author(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Every answer with its question's title and its author's name and reputation."""
    answers = (_answers(posts)
               .where(F.col("ParentId").isNotNull() & F.col("OwnerUserId").isNotNull())
               .select(F.col("Id").alias("AnswerId"), F.col("ParentId").alias("QuestionId"),
                       F.col("Score").alias("AnswerScore"), F.col("OwnerUserId").alias("AuthorId")))
    questions = _questions(posts).select(F.col("Id").alias("_qid"),
                                         F.col("Title").alias("QuestionTitle"))
    authors = users.select(F.col("Id").alias("_uid"), F.col("DisplayName").alias("AuthorName"),
                           F.col("Reputation").alias("AuthorReputation"))
    return (answers.join(questions, answers.QuestionId == questions._qid)
            .join(authors, answers.AuthorId == authors._uid)
            .select("AnswerId", "QuestionId", "QuestionTitle", "AnswerScore", "AuthorId",
                    "AuthorName", "AuthorReputation"))


def comments_per_post(comments: DataFrame) -> DataFrame:
    """Per commented post id: comment rows, distinct commenters and total score."""
    return comments.groupBy("PostId").agg(
        F.count(F.lit(1)).alias("Comments"), F.countDistinct("UserId").alias("Commenters"),
        F.sum("Score").alias("TotalScore"))


def badges_per_user_by_class(badges: DataFrame) -> DataFrame:
    """Per user: gold, silver and bronze awards and all awards, zero-filled."""
    kind = F.col("Class")
    return pivot_counts(badges, ["UserId"], {"Gold": kind == 1, "Silver": kind == 2,
                                             "Bronze": kind == 3}, total="Total")


def user_post_score_stats(posts: DataFrame) -> DataFrame:
    """Per post owner: posts, total and best score, first and last post time."""
    return (posts.where(F.col("OwnerUserId").isNotNull()).groupBy("OwnerUserId")
            .agg(F.count(F.lit(1)).alias("Posts"),
                 F.sum(F.col("Score").cast("bigint")).alias("TotalScore"),
                 F.max("Score").alias("MaxScore"), F.min("CreationDate").alias("FirstPost"),
                 F.max("CreationDate").alias("LastPost")))


def top_users_by_views_per_year(users: DataFrame, posts: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the ``k`` users whose questions created that year drew the most views."""
    per_year = (_questions(posts)
                .where(F.col("CreationDate").isNotNull() & F.col("OwnerUserId").isNotNull())
                .groupBy(year_int("CreationDate").alias("Year"), F.col("OwnerUserId").alias("Id"))
                .agg(F.sum("ViewCount").alias("TotalViews")))
    named = per_year.join(users.select("Id", "DisplayName"), "Id")
    return (top_k_per_group(named, ["Year"], [F.desc_nulls_last("TotalViews"), F.asc("Id")], k)
            .select("Year", "Rank", "Id", "DisplayName", "TotalViews"))


def first_award_per_badge(badges: DataFrame) -> DataFrame:
    """Per badge name: the first award (earliest date, then smallest Id), awards and holders."""
    named = badges.where(F.col("Name").isNotNull() & F.col("Date").isNotNull())
    return (named.groupBy("Name")
            .agg(F.min(F.struct("Date", "Id", "UserId")).alias("_first"),
                 F.count(F.lit(1)).alias("Awards"), F.countDistinct("UserId").alias("Holders"))
            .select("Name", F.col("_first.Id").alias("FirstId"),
                    F.col("_first.UserId").alias("FirstUserId"),
                    F.col("_first.Date").alias("FirstDate"), "Awards", "Holders"))


def period_votes_by_post_type(votes: DataFrame, posts: DataFrame,
                              vote_types: tuple[int, ...] = (3, 4, 12)) -> DataFrame:
    """Selected votes per period and type of the voted post, with distinct posts.

    Posts and selected votes are stacked by post id and reduced per post (the post's type
    and its votes per period, a hot post folding map-side); votes on absent posts fall
    away, and a second aggregation counts per (type, period).
    """
    stacked = (posts.select(F.col("Id").alias("PostId"), "PostTypeId", F.lit(True).alias("_post"))
               .unionByName(votes.where(F.col("VoteTypeId").isin(*vote_types))
                            .select("PostId", period_label("CreationDate").alias("Period"),
                                    F.lit(False).alias("_post")), allowMissingColumns=True))
    per_post = (stacked.groupBy("PostId")
                .agg(F.max(F.when(F.col("_post"), F.col("PostTypeId"))).alias("PostTypeId"),
                     F.max("_post").alias("_exists"),
                     *[F.count_if(F.col("Period") == p).alias(p) for p in ("before", "during", "after")])
                .where("_exists"))
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("Period"), F.col(p).alias("_n"))
                                  for p in ("before", "during", "after")]))
    return (per_post.select("PostTypeId", periods.alias("_p"))
            .where(F.col("_p._n") > 0)
            .groupBy("PostTypeId", F.col("_p.Period").alias("Period"))
            .agg(F.sum("_p._n").cast("bigint").alias("Votes"), F.count(F.lit(1)).alias("Posts")))


def question_thread_summary(posts: DataFrame, comments: DataFrame, votes: DataFrame) -> DataFrame:
    """Per question, totals over the thread of the question and its answers.

    Posts, comments and votes are stacked by post id and reduced per post (a hot post's
    votes fold map-side); each post carries its thread's question id (a question its own
    Id, an answer its ParentId), and a second aggregation adds up each thread.  Answers
    whose parent is not a question fall away with groups that hold no question row.
    """
    threads = _threads(posts, F.lit(True), F.lit(True)).select(
        F.col("Id").alias("PostId"), "_qid", "_question", "Score", F.lit("post").alias("_src"))
    stacked = (threads
               .unionByName(comments.select("PostId", F.lit("comment").alias("_src")),
                            allowMissingColumns=True)
               .unionByName(votes.select("PostId", "VoteTypeId", F.lit("vote").alias("_src")),
                            allowMissingColumns=True))
    is_post = F.col("_src") == "post"
    per_post = (stacked.groupBy("PostId").agg(
        F.max(F.when(is_post, F.col("_qid"))).alias("_qid"),
        F.max(F.when(is_post, F.col("_question"))).alias("_question"),
        F.max(F.when(is_post, F.col("Score"))).alias("Score"),
        F.count_if(F.col("_src") == "comment").alias("_comments"),
        F.count_if(F.col("_src") == "vote").alias("_votes"),
        F.count_if((F.col("_src") == "vote") & (F.col("VoteTypeId") == 2)).alias("_up"))
        .where(F.col("_qid").isNotNull()))
    return (per_post.groupBy(F.col("_qid").alias("QuestionId")).agg(
        F.max("_question").alias("_has_question"),
        F.count_if(~F.col("_question")).alias("Answers"),
        F.sum("_comments").cast("bigint").alias("Comments"),
        F.sum("_votes").cast("bigint").alias("Votes"),
        F.sum("_up").cast("bigint").alias("UpVotes"),
        F.sum(F.col("Score").cast("bigint")).alias("ThreadScore"))
        .where("_has_question").drop("_has_question"))


def accepted_answer_quality_per_year(posts: DataFrame) -> DataFrame:
    """Per question year: accepted answers present, and how many are also the top-scoring one.

    An accepted answer counts when it is an answer of the same question.  It is the best
    answer when no other answer of that question has a higher score (ties count as best).
    """
    answers = (_answers(posts).where(F.col("ParentId").isNotNull())
               .select(F.col("Id").alias("_aid"), F.col("ParentId").alias("_parent"), "Score"))
    best = answers.groupBy(F.col("_parent").alias("_qid")).agg(F.max("Score").alias("_best"))
    questions = (_questions(posts)
                 .where(F.col("CreationDate").isNotNull() & F.col("AcceptedAnswerId").isNotNull())
                 .select("Id", year_int("CreationDate").alias("Year"), "AcceptedAnswerId"))
    accepted = (questions.join(answers, (questions.AcceptedAnswerId == answers._aid)
                               & (questions.Id == answers._parent))
                .join(best, F.col("Id") == F.col("_qid")))
    return (accepted.groupBy("Year")
            .agg(F.count(F.lit(1)).alias("Accepted"),
                 F.count_if(F.col("Score") == F.col("_best")).alias("AcceptedIsBest"))
            .withColumn("BestShare", F.col("AcceptedIsBest") / F.col("Accepted"))
            .orderBy("Year"))


def comment_reply_delay(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per dated post with dated comments: its first comment (ties to the smallest Id) and the
    seconds from the post to that comment, negative when the comment is dated earlier.

    Posts and comments are stacked by post id and reduced in one aggregation, so a post
    with a huge comment thread is folded map-side and no join is needed.
    """
    stacked = (posts.where(F.col("CreationDate").isNotNull())
               .select(F.col("Id").alias("PostId"), F.col("CreationDate").alias("_posted"),
                       F.lit(None).cast("struct<CreationDate:timestamp_ntz,Id:bigint>").alias("_comment"))
               .unionByName(comments.where(F.col("CreationDate").isNotNull())
                            .select("PostId", F.lit(None).cast("timestamp_ntz").alias("_posted"),
                                    F.struct("CreationDate", "Id").alias("_comment"))))
    per_post = (stacked.groupBy("PostId")
                .agg(F.max("_posted").alias("_posted"), F.min("_comment").alias("_first"))
                .where(F.col("_posted").isNotNull() & F.col("_first").isNotNull()))
    return per_post.select("PostId", F.col("_first.Id").alias("FirstCommentId"),
                           seconds_between("_posted", "_first.CreationDate").alias("DelaySeconds"))


def closed_questions_per_year(posts: DataFrame) -> DataFrame:
    """Per question year: questions, closed questions, the closed share and mean days to close."""
    questions = _questions(posts).where(F.col("CreationDate").isNotNull())
    days = seconds_between("CreationDate", "ClosedDate") / F.lit(86_400.0)
    return (questions.groupBy(year_int("CreationDate").alias("Year"))
            .agg(F.count(F.lit(1)).alias("Questions"), F.count("ClosedDate").alias("Closed"),
                 F.avg(days).alias("MeanDaysToClose"))
            .select("Year", "Questions", "Closed", (F.col("Closed") / F.col("Questions")).alias("ClosedShare"),
                    "MeanDaysToClose")
            .orderBy("Year"))


def vote_delay_per_year(votes: DataFrame, posts: DataFrame) -> DataFrame:
    """Per year of the voted post and vote type: votes, median and 90th percentile of the
    calendar days from the post to its votes (negative when a vote is dated earlier).

    Votes are first counted per post, type and day, so a post drawing a large share of all
    votes joins as a few rows; the exact quantiles then weigh each delay by its count.
    Undated votes, undated posts and votes on absent posts drop out.
    """
    daily = (votes.where(F.col("CreationDate").isNotNull())
             .groupBy("PostId", "VoteTypeId", F.to_date("CreationDate").alias("_voted"))
             .agg(F.count(F.lit(1)).alias("_votes")))
    dated = posts.where(F.col("CreationDate").isNotNull()).select(
        F.col("Id").alias("PostId"), F.to_date("CreationDate").alias("_posted"))
    quantiles = F.percentile(F.datediff("_voted", "_posted"), F.array(F.lit(0.5), F.lit(0.9)), F.col("_votes"))
    return (daily.join(dated, "PostId")
            .groupBy(F.year("_posted").alias("Year"), "VoteTypeId")
            .agg(F.sum("_votes").alias("Votes"), quantiles.alias("_days"))
            .select("Year", "VoteTypeId", "Votes", F.col("_days")[0].alias("MedianDays"),
                    F.col("_days")[1].alias("P90Days")))


def user_retention_per_signup_year(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per sign-up year and later year with any activity: the users who signed up, how many of
    them posted or commented in the later year, and their share.

    Activity is reduced to one row per user and year before it meets the users.  Sign-up
    and activity years are paired from two lists of calendar years.
    """
    active = (posts.select(F.col("OwnerUserId").alias("UserId"), year_int("CreationDate").alias("ActiveYear"))
              .unionByName(comments.select("UserId", year_int("CreationDate").alias("ActiveYear")))
              .where(F.col("ActiveYear").isNotNull()).distinct())
    joined = users.where(F.col("CreationDate").isNotNull()).select(
        F.col("Id").alias("UserId"), year_int("CreationDate").alias("SignupYear"))
    sizes = joined.groupBy("SignupYear").agg(F.count(F.lit(1)).alias("Users"))
    years = active.select("ActiveYear").distinct()
    seen = (active.join(joined, "UserId").where(F.col("ActiveYear") > F.col("SignupYear"))
            .groupBy("SignupYear", "ActiveYear").agg(F.count(F.lit(1)).alias("_active")))
    pairs = sizes.join(F.broadcast(years), F.col("ActiveYear") > F.col("SignupYear"))
    count = F.coalesce("_active", F.lit(0))
    return (pairs.join(seen, ["SignupYear", "ActiveYear"], "left")
            .select("SignupYear", "ActiveYear", "Users", count.alias("Active"),
                    (count / F.col("Users")).alias("Share")))


VOTE_DELAY_PER_YEAR_REFERENCE_SQL = """
WITH d AS (SELECT CAST(year(p.CreationDate) AS INTEGER) AS Year, v.VoteTypeId,
                  date_diff('day', CAST(p.CreationDate AS DATE), CAST(v.CreationDate AS DATE)) AS Days
           FROM votes v JOIN posts p ON p.Id = v.PostId
           WHERE v.CreationDate IS NOT NULL AND p.CreationDate IS NOT NULL)
SELECT Year, VoteTypeId, COUNT(*) AS Votes, quantile_cont(CAST(Days AS DOUBLE), 0.5) AS MedianDays,
       quantile_cont(CAST(Days AS DOUBLE), 0.9) AS P90Days
FROM d GROUP BY 1, 2
"""

USER_RETENTION_PER_SIGNUP_YEAR_REFERENCE_SQL = """
WITH a AS (SELECT DISTINCT OwnerUserId AS UserId, year(CreationDate) AS y FROM posts WHERE CreationDate IS NOT NULL
           UNION SELECT DISTINCT UserId, year(CreationDate) FROM comments WHERE CreationDate IS NOT NULL),
s AS (SELECT year(CreationDate) AS y, COUNT(*) AS n FROM users WHERE CreationDate IS NOT NULL GROUP BY 1)
SELECT CAST(s.y AS INTEGER) AS SignupYear, CAST(t.y AS INTEGER) AS ActiveYear, s.n AS Users,
       COUNT(u.Id) AS Active, COUNT(u.Id) / s.n AS Share
FROM s JOIN (SELECT DISTINCT y FROM a) t ON t.y > s.y
LEFT JOIN a ON a.y = t.y
LEFT JOIN users u ON u.Id = a.UserId AND year(u.CreationDate) = s.y
GROUP BY s.y, t.y, s.n
"""

ACCEPTED_ANSWER_QUALITY_PER_YEAR_REFERENCE_SQL = """
WITH a AS (SELECT Id, ParentId, Score FROM posts WHERE PostTypeId = 2 AND ParentId IS NOT NULL),
b AS (SELECT ParentId, MAX(Score) AS Best FROM a GROUP BY ParentId)
SELECT CAST(year(q.CreationDate) AS INTEGER) AS Year, COUNT(*) AS Accepted,
       COUNT(*) FILTER (WHERE a.Score = b.Best) AS AcceptedIsBest,
       COUNT(*) FILTER (WHERE a.Score = b.Best) / COUNT(*) AS BestShare
FROM posts q JOIN a ON a.Id = q.AcceptedAnswerId AND a.ParentId = q.Id
JOIN b ON b.ParentId = q.Id
WHERE q.PostTypeId = 1 AND q.CreationDate IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

COMMENT_REPLY_DELAY_REFERENCE_SQL = """
WITH c AS (SELECT PostId, Id, CreationDate,
                  ROW_NUMBER() OVER (PARTITION BY PostId ORDER BY CreationDate, Id) AS rn
           FROM comments WHERE CreationDate IS NOT NULL)
SELECT p.Id AS PostId, c.Id AS FirstCommentId,
       (epoch_us(c.CreationDate) - epoch_us(p.CreationDate)) / 1000000.0 AS DelaySeconds
FROM posts p JOIN c ON c.PostId = p.Id AND c.rn = 1
WHERE p.CreationDate IS NOT NULL
"""

CLOSED_QUESTIONS_PER_YEAR_REFERENCE_SQL = """
SELECT CAST(year(CreationDate) AS INTEGER) AS Year, COUNT(*) AS Questions, COUNT(ClosedDate) AS Closed,
       COUNT(ClosedDate) / COUNT(*) AS ClosedShare,
       AVG((epoch_us(ClosedDate) - epoch_us(CreationDate)) / 1000000.0 / 86400.0) AS MeanDaysToClose
FROM posts WHERE PostTypeId = 1 AND CreationDate IS NOT NULL GROUP BY 1 ORDER BY 1
"""

YEARLY_FORUM_SUMMARY_REFERENCE_SQL = """
WITH r AS (
  SELECT CAST(year(CreationDate) AS INTEGER) AS Year, 'posts' AS src, PostTypeId AS t FROM posts WHERE CreationDate IS NOT NULL
  UNION ALL SELECT CAST(year(CreationDate) AS INTEGER), 'comments', NULL FROM comments WHERE CreationDate IS NOT NULL
  UNION ALL SELECT CAST(year(CreationDate) AS INTEGER), 'votes', NULL FROM votes WHERE CreationDate IS NOT NULL
  UNION ALL SELECT CAST(year(Date) AS INTEGER), 'badges', NULL FROM badges WHERE Date IS NOT NULL
  UNION ALL SELECT CAST(year(CreationDate) AS INTEGER), 'users', NULL FROM users WHERE CreationDate IS NOT NULL)
SELECT Year, COUNT(*) FILTER (WHERE src = 'posts') AS Posts,
       COUNT(*) FILTER (WHERE src = 'posts' AND t = 1) AS Questions,
       COUNT(*) FILTER (WHERE src = 'posts' AND t = 2) AS Answers,
       COUNT(*) FILTER (WHERE src = 'comments') AS Comments,
       COUNT(*) FILTER (WHERE src = 'votes') AS Votes,
       COUNT(*) FILTER (WHERE src = 'badges') AS Badges,
       COUNT(*) FILTER (WHERE src = 'users') AS NewUsers
FROM r GROUP BY Year ORDER BY Year
"""

USER_ACTIVITY_SUMMARY_REFERENCE_SQL = """
SELECT u.Id, u.DisplayName, u.Reputation,
  (SELECT COUNT(*) FROM posts p WHERE p.OwnerUserId = u.Id AND p.PostTypeId = 1) AS Questions,
  (SELECT COUNT(*) FROM posts p WHERE p.OwnerUserId = u.Id AND p.PostTypeId = 2) AS Answers,
  (SELECT COUNT(*) FROM comments c WHERE c.UserId = u.Id) AS Comments,
  (SELECT COUNT(*) FROM badges b WHERE b.UserId = u.Id) AS Badges,
  CAST(COALESCE((SELECT SUM(p.ViewCount) FROM posts p
                 WHERE p.OwnerUserId = u.Id AND p.PostTypeId = 1), 0) AS BIGINT) AS QuestionViews
FROM users u
"""

TOP_QUESTIONS_BY_VIEWS_PER_YEAR_REFERENCE_SQL = """
SELECT * FROM (
  SELECT CAST(year(CreationDate) AS INTEGER) AS Year,
         CAST(ROW_NUMBER() OVER (PARTITION BY year(CreationDate) ORDER BY ViewCount DESC, Id) AS INTEGER) AS Rank,
         Id, Title, ViewCount
  FROM posts WHERE PostTypeId = 1 AND CreationDate IS NOT NULL AND ViewCount IS NOT NULL)
WHERE Rank <= 10
"""

TOP_TAGS_PER_YEAR_REFERENCE_SQL = """
WITH t AS (SELECT DISTINCT Id, CAST(year(CreationDate) AS INTEGER) AS Year,
                  unnest(regexp_extract_all(Tags, '<([^<>]+)>', 1)) AS Tag
           FROM posts WHERE PostTypeId = 1 AND CreationDate IS NOT NULL AND Tags IS NOT NULL),
c AS (SELECT Year, Tag, COUNT(*) AS Questions FROM t GROUP BY Year, Tag)
SELECT * FROM (
  SELECT Year, CAST(ROW_NUMBER() OVER (PARTITION BY Year ORDER BY Questions DESC, Tag) AS INTEGER) AS Rank,
         Tag, Questions FROM c)
WHERE Rank <= 10
"""

TAG_GROWTH_PER_YEAR_REFERENCE_SQL = """
WITH t AS (SELECT DISTINCT Id, CAST(year(CreationDate) AS INTEGER) AS Year,
                  unnest(regexp_extract_all(Tags, '<([^<>]+)>', 1)) AS Tag
           FROM posts WHERE PostTypeId = 1 AND CreationDate IS NOT NULL AND Tags IS NOT NULL),
c AS (SELECT Year, Tag, COUNT(*) AS Questions FROM t GROUP BY Year, Tag),
g AS (SELECT c.Year, c.Tag, c.Questions, COALESCE(p.Questions, 0) AS PreviousQuestions,
             c.Questions - COALESCE(p.Questions, 0) AS Growth
      FROM c LEFT JOIN c p ON p.Tag = c.Tag AND p.Year = c.Year - 1)
SELECT * FROM (
  SELECT Year, CAST(ROW_NUMBER() OVER (PARTITION BY Year ORDER BY Growth DESC, Tag) AS INTEGER) AS Rank,
         Tag, Questions, PreviousQuestions, Growth FROM g)
WHERE Rank <= 10
"""

ANSWER_RATES_PER_YEAR_REFERENCE_SQL = """
SELECT CAST(year(q.CreationDate) AS INTEGER) AS Year, COUNT(*) AS Questions,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM posts a WHERE a.PostTypeId = 2 AND a.ParentId = q.Id)) AS Answered,
       COUNT(q.AcceptedAnswerId) AS Accepted,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM posts a WHERE a.PostTypeId = 2 AND a.ParentId = q.Id)) / COUNT(*) AS AnsweredShare,
       COUNT(q.AcceptedAnswerId) / COUNT(*) AS AcceptedShare
FROM posts q WHERE q.PostTypeId = 1 AND q.CreationDate IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

FIRST_ANSWER_DELAY_REFERENCE_SQL = """
WITH a AS (SELECT ParentId, Id, CreationDate,
                  ROW_NUMBER() OVER (PARTITION BY ParentId ORDER BY CreationDate, Id) AS rn
           FROM posts WHERE PostTypeId = 2 AND CreationDate IS NOT NULL AND ParentId IS NOT NULL)
SELECT q.Id AS QuestionId, a.Id AS FirstAnswerId,
       (epoch_us(a.CreationDate) - epoch_us(q.CreationDate)) / 1000000.0 AS DelaySeconds
FROM posts q JOIN a ON a.ParentId = q.Id AND a.rn = 1
WHERE q.PostTypeId = 1 AND q.CreationDate IS NOT NULL
"""

TOP_ANSWERERS_BY_SCORE_REFERENCE_SQL = """
SELECT u.Id, u.DisplayName, COUNT(*) AS Answers, CAST(SUM(p.Score) AS BIGINT) AS TotalScore
FROM users u JOIN posts p ON p.OwnerUserId = u.Id AND p.PostTypeId = 2
GROUP BY u.Id, u.DisplayName ORDER BY TotalScore DESC NULLS LAST, u.Id LIMIT 10
"""

TOP_LOCATIONS_BY_USERS_REFERENCE_SQL = """
WITH k AS (SELECT lower(regexp_replace(Location, '^\\s+|\\s+$', '', 'g')) AS Location, Reputation
           FROM users WHERE Location IS NOT NULL)
SELECT Location, COUNT(*) AS Users, CAST(SUM(Reputation) AS BIGINT) AS TotalReputation
FROM k WHERE Location <> '' GROUP BY Location ORDER BY Users DESC, Location LIMIT 20
"""

POSTS_PER_YEAR_BY_TYPE_REFERENCE_SQL = """
SELECT strftime(CreationDate, '%Y') AS Year,
       COUNT(*) FILTER (WHERE PostTypeId = 1) AS Questions,
       COUNT(*) FILTER (WHERE PostTypeId = 2) AS Answers,
       COUNT(*) FILTER (WHERE PostTypeId NOT IN (1, 2) OR PostTypeId IS NULL) AS Other,
       COUNT(*) AS Total
FROM posts GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

TOP_K_POSTS_BY_SCORE_REFERENCE_SQL = """
SELECT Id, PostTypeId, Score, CreationDate FROM posts ORDER BY Score DESC, Id LIMIT 100
"""

VOTE_TYPE_SHARE_PER_YEAR_REFERENCE_SQL = """
WITH c AS (SELECT CAST(year(CreationDate) AS INTEGER) AS Year, VoteTypeId, COUNT(*) AS Votes
           FROM votes WHERE CreationDate IS NOT NULL GROUP BY 1, 2)
SELECT Year, VoteTypeId, Votes, CAST(SUM(Votes) OVER (PARTITION BY Year) AS BIGINT) AS YearVotes,
       Votes / SUM(Votes) OVER (PARTITION BY Year) AS Share
FROM c
"""

BEST_ANSWER_PER_QUESTION_REFERENCE_SQL = """
SELECT QuestionId, AnswerId, AnswerScore, Answers FROM (
  SELECT ParentId AS QuestionId, Id AS AnswerId, Score AS AnswerScore,
         COUNT(*) OVER (PARTITION BY ParentId) AS Answers,
         ROW_NUMBER() OVER (PARTITION BY ParentId ORDER BY Score DESC, Id) AS rn
  FROM posts WHERE PostTypeId = 2 AND ParentId IS NOT NULL)
WHERE rn = 1
"""

VOTES_WITH_PERIOD_REFERENCE_SQL = """
SELECT Id, PostId, VoteTypeId, CreationDate,
       CASE WHEN year(CreationDate) BETWEEN 2019 AND 2021 THEN 'during'
            WHEN year(CreationDate) = 2022 THEN 'after' ELSE 'before' END AS Period
FROM votes
"""

VOTE_TYPE_COUNTS_PER_POST_REFERENCE_SQL = """
SELECT PostId, COUNT(*) FILTER (WHERE VoteTypeId = 2) AS UpVotes,
       COUNT(*) FILTER (WHERE VoteTypeId = 3) AS DownVotes,
       COUNT(*) FILTER (WHERE VoteTypeId = 1) AS Accepts,
       COUNT(*) FILTER (WHERE VoteTypeId = 5) AS Favorites,
       COUNT(*) FILTER (WHERE VoteTypeId NOT IN (1, 2, 3, 5) OR VoteTypeId IS NULL) AS OtherVotes,
       COUNT(*) AS Total
FROM votes GROUP BY PostId
"""

ACTIVITY_UNION_REFERENCE_SQL = """
SELECT 'post' AS Kind, Id, Id AS PostId, OwnerUserId AS UserId, CreationDate, CAST(Score AS BIGINT) AS Score FROM posts
UNION ALL SELECT 'comment', Id, PostId, UserId, CreationDate, Score FROM comments
UNION ALL SELECT 'vote', Id, PostId, UserId, CreationDate, CAST(NULL AS BIGINT) FROM votes
"""

LATEST_BADGES_PER_USER_REFERENCE_SQL = """
SELECT b.Id, b.UserId, b.Name, b.Date FROM badges b
JOIN (SELECT UserId, MAX(Date) AS Latest FROM badges WHERE Date IS NOT NULL GROUP BY UserId) m
  ON b.UserId = m.UserId AND b.Date = m.Latest
"""

ANSWERS_WITH_QUESTION_AND_AUTHOR_REFERENCE_SQL = """
SELECT a.Id AS AnswerId, a.ParentId AS QuestionId, q.Title AS QuestionTitle, a.Score AS AnswerScore,
       a.OwnerUserId AS AuthorId, u.DisplayName AS AuthorName, u.Reputation AS AuthorReputation
FROM posts a JOIN posts q ON q.Id = a.ParentId AND q.PostTypeId = 1
JOIN users u ON u.Id = a.OwnerUserId
WHERE a.PostTypeId = 2
"""

COMMENTS_PER_POST_REFERENCE_SQL = """
SELECT PostId, COUNT(*) AS Comments, COUNT(DISTINCT UserId) AS Commenters,
       CAST(SUM(Score) AS BIGINT) AS TotalScore
FROM comments GROUP BY PostId
"""

BADGES_PER_USER_BY_CLASS_REFERENCE_SQL = """
SELECT UserId, COUNT(*) FILTER (WHERE Class = 1) AS Gold, COUNT(*) FILTER (WHERE Class = 2) AS Silver,
       COUNT(*) FILTER (WHERE Class = 3) AS Bronze, COUNT(*) AS Total
FROM badges GROUP BY UserId
"""

USER_POST_SCORE_STATS_REFERENCE_SQL = """
SELECT OwnerUserId, COUNT(*) AS Posts, CAST(SUM(Score) AS BIGINT) AS TotalScore, MAX(Score) AS MaxScore,
       MIN(CreationDate) AS FirstPost, MAX(CreationDate) AS LastPost
FROM posts WHERE OwnerUserId IS NOT NULL GROUP BY OwnerUserId
"""

TOP_USERS_BY_VIEWS_PER_YEAR_REFERENCE_SQL = """
WITH t AS (SELECT CAST(year(p.CreationDate) AS INTEGER) AS Year, u.Id, u.DisplayName,
                  CAST(SUM(p.ViewCount) AS BIGINT) AS TotalViews
           FROM posts p JOIN users u ON u.Id = p.OwnerUserId
           WHERE p.PostTypeId = 1 AND p.CreationDate IS NOT NULL
           GROUP BY 1, 2, 3)
SELECT * FROM (
  SELECT Year, CAST(ROW_NUMBER() OVER (PARTITION BY Year ORDER BY TotalViews DESC NULLS LAST, Id) AS INTEGER) AS Rank,
         Id, DisplayName, TotalViews FROM t)
WHERE Rank <= 10
"""

FIRST_AWARD_PER_BADGE_REFERENCE_SQL = """
WITH n AS (SELECT * FROM badges WHERE Name IS NOT NULL AND Date IS NOT NULL),
f AS (SELECT Name, Id, UserId, Date, ROW_NUMBER() OVER (PARTITION BY Name ORDER BY Date, Id) AS rn FROM n)
SELECT f.Name, f.Id AS FirstId, f.UserId AS FirstUserId, f.Date AS FirstDate,
       (SELECT COUNT(*) FROM n WHERE n.Name = f.Name) AS Awards,
       (SELECT COUNT(DISTINCT n.UserId) FROM n WHERE n.Name = f.Name) AS Holders
FROM f WHERE rn = 1
"""

PERIOD_VOTES_BY_POST_TYPE_REFERENCE_SQL = """
WITH v AS (SELECT PostId,
                  CASE WHEN year(CreationDate) BETWEEN 2019 AND 2021 THEN 'during'
                       WHEN year(CreationDate) = 2022 THEN 'after' ELSE 'before' END AS Period
           FROM votes WHERE VoteTypeId IN (3, 4, 12))
SELECT p.PostTypeId, v.Period, COUNT(*) AS Votes, COUNT(DISTINCT v.PostId) AS Posts
FROM v JOIN posts p ON p.Id = v.PostId GROUP BY 1, 2
"""

QUESTION_THREAD_SUMMARY_REFERENCE_SQL = """
WITH q AS (SELECT Id, Score FROM posts WHERE PostTypeId = 1),
t AS (SELECT Id AS PostId, Id AS QuestionId, Score, 0 AS IsAnswer FROM q
      UNION ALL
      SELECT a.Id, a.ParentId, a.Score, 1 FROM posts a JOIN q ON q.Id = a.ParentId WHERE a.PostTypeId = 2),
c AS (SELECT PostId, COUNT(*) AS n FROM comments GROUP BY PostId),
v AS (SELECT PostId, COUNT(*) AS n, COUNT(*) FILTER (WHERE VoteTypeId = 2) AS up FROM votes GROUP BY PostId)
SELECT t.QuestionId, CAST(SUM(t.IsAnswer) AS BIGINT) AS Answers,
       CAST(COALESCE(SUM(c.n), 0) AS BIGINT) AS Comments, CAST(COALESCE(SUM(v.n), 0) AS BIGINT) AS Votes,
       CAST(COALESCE(SUM(v.up), 0) AS BIGINT) AS UpVotes, CAST(SUM(t.Score) AS BIGINT) AS ThreadScore
FROM t LEFT JOIN c ON c.PostId = t.PostId LEFT JOIN v ON v.PostId = t.PostId
GROUP BY t.QuestionId
"""
