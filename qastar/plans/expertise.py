"""Who knows what: answerers ranked within each tag, and experts for open questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qastar.operators.joins import broadcast_if_small
from qastar.operators.ranking import ranked

# An answer counts as accepted only if its question names it.
ANSWERER_TAG_EXPERTISE = """
SELECT tag, user_id, answers, accepted_share, mean_score,
  row_number() OVER (PARTITION BY tag ORDER BY answers DESC, accepted_share DESC, mean_score DESC NULLS LAST, user_id) AS tag_rank
FROM (SELECT p.tag, a.answerer_user_id AS user_id, count(*) AS answers,
        count_if(coalesce(a.answer_id = q.accepted_answer_id, false)) / count(*) AS accepted_share, avg(a.score) AS mean_score
      FROM answers_latest a JOIN questions_latest q ON a.question_id = q.question_id
      JOIN pairs p ON p.question_id = q.question_id
      WHERE a.answerer_user_id IS NOT NULL GROUP BY ALL)"""

OPEN_QUESTION_EXPERTS = f"""
WITH expertise AS ({ANSWERER_TAG_EXPERTISE}),
able AS (
  SELECT f.question_id, e.user_id, e.tag, e.tag_rank, e.answers,
    row_number() OVER (PARTITION BY f.question_id, e.user_id ORDER BY e.tag_rank, e.answers DESC, e.tag) AS nth
  FROM fact_questions f JOIN pairs p ON p.question_id = f.question_id JOIN expertise e ON e.tag = p.tag
  JOIN dim_users u ON u.user_id = e.user_id AND u.is_active_90d
  WHERE NOT f.has_answers AND e.user_id IS DISTINCT FROM f.asker_user_id),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY tag_rank, answers DESC, user_id) AS place
  FROM able WHERE nth = 1)
SELECT question_id, place, user_id, tag, tag_rank, answers FROM placed WHERE place <= 5"""


def answerer_tag_expertise(questions: DataFrame, answers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per tag and answerer: answers, accepted share, mean score, and the rank among all answerers of the tag."""
    given = answers.where("answerer_user_id is not null").select(
        "question_id", "answer_id", F.col("answerer_user_id").alias("user_id"), "score")
    accepted = F.coalesce(F.col("answer_id") == F.col("accepted_answer_id"), F.lit(False))
    judged = given.join(questions.select("question_id", "accepted_answer_id"), "question_id").select(
        "question_id", "user_id", "score", accepted.alias("accepted"))
    measured = judged.join(pairs.select("question_id", "tag"), "question_id").groupBy("tag", "user_id").agg(
        F.count(F.lit(1)).alias("answers"),
        (F.count_if("accepted") / F.count(F.lit(1))).alias("accepted_share"), F.avg("score").alias("mean_score"))
    best_first = [F.desc("answers"), F.desc("accepted_share"), F.desc_nulls_last("mean_score"), F.asc("user_id")]
    return ranked(measured, best_first, by=["tag"], name="tag_rank")


def open_question_experts(
    fact_questions: DataFrame, pairs: DataFrame, expertise: DataFrame, dim_users: DataFrame, k: int = 5
) -> DataFrame:
    """For every unanswered question the ``k`` active users who rank highest in one of its tags, never its asker.

    A user behind ``k`` others in a tag's list can't be among a question's best
    through that tag. So ``k`` active users of each tag are enough, and one more
    where the asker is among them.
    """
    in_tag = Window.partitionBy("tag").orderBy("tag_rank")
    active = expertise.join(dim_users.where("is_active_90d").select("user_id"), "user_id").withColumn(
        "nth", F.row_number().over(in_tag)).where(F.col("nth") <= k + 1)
    shortlist = active.groupBy("tag").agg(F.collect_list(F.struct("tag_rank", "answers", "user_id")).alias("list"))
    unanswered = fact_questions.where("not has_answers").select("question_id", "asker_user_id")
    listed = unanswered.join(pairs.select("question_id", "tag"), "question_id").join(broadcast_if_small(shortlist), "tag").select(
        "question_id", "asker_user_id", "tag", F.inline("list")).where("not (user_id <=> asker_user_id)")
    better = F.struct("tag_rank", (-F.col("answers")).alias("fewer"), "tag")
    candidates = listed.groupBy("question_id", "user_id").agg(F.min(better).alias("best")).select(
        "question_id", "user_id", "best.tag", "best.tag_rank", (-F.col("best.fewer")).alias("answers"))
    order = Window.partitionBy("question_id").orderBy("tag_rank", F.desc("answers"), "user_id")
    return candidates.withColumn("place", F.row_number().over(order).cast("long")).where(F.col("place") <= k).select(
        "question_id", "place", "user_id", "tag", "tag_rank", "answers")
