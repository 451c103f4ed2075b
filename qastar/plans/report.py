"""Semantic layer: the wide question report and its building blocks.

The report joins the question fact to six lookups that are each unique on
their join key, so the joins add no rows. The two calendar roles are read
from the fact directly: a key is non-NULL exactly when its date lies in the
calendar, and the calendar maps a key back to that same date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qastar.functions import date_key
from qastar.operators.dedup import first_by_key
from qastar.operators.joins import join_lookup
from qastar.session import fresh_work_path


def accepted_answer(fact_answers: DataFrame) -> DataFrame:
    """One accepted answer per question: the smallest accepted answer id."""
    accepted = fact_answers.where(F.col("is_accepted")).select("question_id", "answer_id", "answerer_user_id")
    return first_by_key(
        accepted,
        ["question_id"],
        [F.col("answer_id").asc(), F.col("answerer_user_id").asc_nulls_last()],
    )


def question_tag_rollup(bridge: DataFrame) -> DataFrame:
    """Each bridged question's distinct tags, sorted, joined with '|' and counted.

    Every bridge tag is a ``dim_tags`` tag, and catalog variants only repeat a
    tag, which the distinct set removes, so the tag dimension is not joined.
    """
    tags = F.sort_array(F.collect_set("tag"))
    rolled = bridge.groupBy("question_id").agg(tags.alias("tags_array"))
    return rolled.select(
        "question_id",
        F.col("tags_array").alias("tag_ids"),
        "tags_array",
        F.array_join("tags_array", "|").alias("tags_csv"),
        F.size("tags_array").cast("long").alias("tag_count"),
    )


def _asker(dim_users: DataFrame) -> DataFrame:
    return dim_users.select(
        F.col("user_id").alias("asker_user_id"),
        F.col("display_name").alias("asker_name"),
        F.col("reputation").alias("asker_reputation"),
        F.col("country_guess").alias("asker_country"),
    )


def _accepted_user(dim_users: DataFrame) -> DataFrame:
    return dim_users.select(
        F.col("user_id").alias("aa_answerer_user_id"),
        F.col("display_name").alias("accepted_user_name"),
        F.col("reputation").alias("accepted_user_reputation"),
    )


def _star(
    fact_questions: DataFrame,
    dim_questions: DataFrame,
    dim_users: DataFrame,
    accepted: DataFrame,
    rollup: DataFrame,
) -> DataFrame:
    """Fact rows with title, asker, accepted answer, its author and tags attached.

    The three lookups keyed by question_id are joined first so they share the
    fact's partitioning on question_id; the two user lookups follow. Many
    questions have no accepted answer, and a few users wrote a large share of
    them, so these lookups spread the rows of one user.
    """
    aa = accepted.select(
        "question_id",
        F.col("answer_id").alias("aa_answer_id"),
        F.col("answerer_user_id").alias("aa_answerer_user_id"),
    )
    tags = rollup.select("question_id", "tags_array", "tags_csv", "tag_count")
    titled = (
        fact_questions.join(dim_questions, "question_id", "left")
        .join(aa, "question_id", "left")
        .join(tags, "question_id", "left")
    )
    asked = join_lookup(titled, _asker(dim_users), "asker_user_id", "question_id")
    return join_lookup(asked, _accepted_user(dim_users), "aa_answerer_user_id", "question_id")


# Ids that the report counts and measures that it adds up, with the names of the results.
_REPORT_IDS = {
    "question_id": "distinct_count_of_question_id",
    "asker_user_id": "distinct_count_of_asker_user_id",
    "accepted_answer_id": "distinct_count_of_accepted_answer_id",
    "aa_answer_id": "distinct_count_of_answerer_id",
    "aa_answerer_user_id": "distinct_count_of_answerer_user_id",
}
_REPORT_SUMS = {
    "answer_count": "sum_of_answer_count",
    "view_count": "sum_of_view_count",
    "favorite_count": "sum_of_favorite_count",
}


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _summed_by_group(keyed: DataFrame, groups: list[str]) -> DataFrame:
    """The report's distinct counts and sums for each group of ``keyed`` rows.

    Counting five ids at once copies every row for each of them. Nearly all
    groups hold one value of each id, which its minimum and maximum tell, so
    only the rows of the other groups are counted that way.
    """
    sums = [F.sum(c).alias(name) for c, name in _REPORT_SUMS.items()]
    ends = [end(c).alias(f"__{end.__name__}_{c}") for c in _REPORT_IDS for end in (F.min, F.max)]
    grouped = keyed.groupBy(*groups).agg(*sums, *ends)
    differs = F.greatest(*[F.coalesce(F.col(f"__min_{c}") != F.col(f"__max_{c}"), F.lit(False)) for c in _REPORT_IDS])
    single = grouped.where(~differs).select(
        *groups, *_REPORT_SUMS.values(), *[F.col(f"__min_{c}").isNotNull().cast("long").alias(name) for c, name in _REPORT_IDS.items()])
    # Structs are equal if their fields are, nulls included.
    several = grouped.where(differs).select(F.struct(*groups).alias("__group"))
    counted = keyed.withColumn("__group", F.struct(*groups)).join(several, "__group", "left_semi").groupBy(*groups).agg(
        *sums, *[F.count_distinct(c).alias(name) for c, name in _REPORT_IDS.items()])
    return single.unionByName(counted)


def question_report(
    fact_questions: DataFrame,
    dim_questions: DataFrame,
    dim_users: DataFrame,
    accepted: DataFrame,
    rollup: DataFrame,
) -> DataFrame:
    """The wide report, grouped on all its descriptive columns.

    It neither outputs nor groups by question_id, so rows equal on all twenty
    group columns merge and their sums add, while versions that differ in any
    column stay apart.
    """
    star = _star(fact_questions, dim_questions, dim_users, accepted, rollup)
    creation_dt = F.when(F.col("creation_date_key").isNotNull(), F.col("creation_dt"))
    last_activity_dt = F.when(F.col("last_activity_date_key").isNotNull(), F.col("last_activity_dt"))
    keyed = _stored(star.select(
        *_REPORT_IDS, *_REPORT_SUMS, "title", "question_url", "asker_name", "asker_reputation", "asker_country",
        creation_dt.alias("creation_dt"), last_activity_dt.alias("last_activity_dt"),
        "score", "has_answers", "has_accepted_answer",
        "accepted_user_name", "accepted_user_reputation", "tags_array",
    ), "report-rows")
    # The other descriptive columns follow from these.
    groups = [c for c in keyed.columns if c not in {*_REPORT_IDS, *_REPORT_SUMS}]
    created = F.col("creation_dt")
    agg = _summed_by_group(keyed, groups).select(
        "*",
        F.trunc(created, "month").alias("creation_month"),
        date_key(created).alias("creation_date_key"),
        date_key(F.col("last_activity_dt")).alias("last_activity_date_key"),
        F.year(created).cast("long").alias("creation_year"),
        F.month(created).cast("long").alias("creation_month_num"),
        F.quarter(created).cast("long").alias("creation_quarter"),
        F.array_join("tags_array", "|").alias("tags_csv"),
    )
    return agg.select(
        "distinct_count_of_question_id", "title", "question_url", "distinct_count_of_asker_user_id",
        "asker_name", "asker_reputation", "asker_country", "creation_dt", "last_activity_dt",
        "creation_month", "creation_date_key", "last_activity_date_key", "creation_year",
        "creation_month_num", "creation_quarter", "sum_of_answer_count", "sum_of_view_count", "score",
        "sum_of_favorite_count", "has_answers", "has_accepted_answer",
        "distinct_count_of_accepted_answer_id", "distinct_count_of_answerer_id",
        "distinct_count_of_answerer_user_id", "accepted_user_name", "accepted_user_reputation",
        "tags_array", "tags_csv",
    )


def question_detail(
    fact_questions: DataFrame,
    dim_questions: DataFrame,
    dim_users: DataFrame,
    accepted: DataFrame,
    rollup: DataFrame,
) -> DataFrame:
    """The report at its documented grain: one row per fact row, real ids, no aggregation."""
    star = _star(fact_questions, dim_questions, dim_users, accepted, rollup)
    return star.select(
        "question_id", "title", "question_url", "asker_user_id", "asker_name", "asker_reputation",
        "asker_country", "creation_dt", "last_activity_dt", "creation_month", "answer_count",
        "view_count", "score", "favorite_count", "has_answers", "has_accepted_answer",
        "accepted_answer_id",
        F.col("aa_answerer_user_id").alias("accepted_user_id"),
        "accepted_user_name", "tags_array", "tags_csv", "tag_count",
    )
