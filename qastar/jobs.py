"""Ready-to-run jobs: each reads the raw tables under ``root`` and returns a DataFrame.

``root`` is a folder holding ``v_questions``, ``v_answers``, ``v_users`` and
``v_tags`` as Parquet. Jobs report as of the snapshot date of the delivered
tables (``SNAPSHOT_DATE``) unless told otherwise.

Two families of jobs differ in their inputs:

* model jobs follow the cleaning rules row for row (``dedupe=False``), so
  repeated deliveries stay, as the models define;
* analysis jobs read the published analysis layer, which holds the latest
  version of each question, answer and catalog tag, so each counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from qastar.options import SNAPSHOT_DATE, Options
from qastar.plans import analyses, analysis_layer, build, catalog, expertise, history, learning, quality
from qastar.plans.star import SILVER_MODELS, StarSchema
from qastar.session import prepare, work_path
from qastar.sources import tables
from qastar.sources.raw import RawTables


def star(spark: SparkSession, root: str, dedupe: bool, as_of: dt.date = SNAPSHOT_DATE) -> StarSchema:
    """The star schema over the raw tables under ``root``."""
    return StarSchema.from_parquet(prepare(spark), root, Options(as_of=as_of, dedupe=dedupe))


def models(spark: SparkSession, root: str, as_of: dt.date = SNAPSHOT_DATE) -> StarSchema:
    """Models exactly as the cleaning rules define them (repeats kept)."""
    return star(spark, root, dedupe=False, as_of=as_of)


def deduped(spark: SparkSession, root: str, as_of: dt.date = SNAPSHOT_DATE) -> StarSchema:
    """Models built from the latest version of each question, answer and tag, as the analysis layer publishes them."""
    return analysis_layer.analysis_star(prepare(spark), root, Options(as_of=as_of))


def _published(spark: SparkSession, df: DataFrame, layer: str, name: str) -> DataFrame:
    """``df`` written as a table of its layer in the shared folder, replacing any earlier run, and read back."""
    base = work_path(spark, "models")
    tables.publish(spark, df, base, layer, name, tables.build_signature(model=name))
    return tables.read_table(spark, base, layer, name)


# Models --------------------------------------------------------------------

def silver_questions(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).silver_questions


def silver_answers(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).silver_answers


def silver_users(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, models(spark, root).silver_users, "silver", "silver_users")


def silver_tags(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, models(spark, root).silver_tags, "silver", "silver_tags")


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).dim_date


def dim_questions(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).dim_questions


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).dim_users


def dim_tags(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).dim_tags


def bridge_question_tag(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, models(spark, root).bridge_question_tag, "gold", "bridge_question_tag")


def fact_questions(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, models(spark, root).fact_questions, "gold", "fact_questions")


def fact_answers(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, models(spark, root).fact_answers, "gold", "fact_answers")


def accepted_answer(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).accepted_answer


def question_tag_rollup(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).question_tag_rollup


def question_report(spark: SparkSession, root: str) -> DataFrame:
    report = _published(spark, models(spark, root).question_report, "semantic", "major_report")
    report.createOrReplaceTempView("major_report")
    return report


def questions_latest(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).questions_latest


def answers_latest(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).answers_latest


def tags_latest(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).tags_latest


def dim_users_history(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, history.dim_users_history(models(spark, root).silver_users), "gold", "dim_users_history")


def analysis_layer_build(spark: SparkSession, root: str) -> DataFrame:
    """Publish the tables that the analyses start from; one row per table accounts for every input row."""
    layer = analysis_layer.build_analysis_layer(prepare(spark), root, Options(as_of=SNAPSHOT_DATE), rebuild=True)
    return layer.read(spark, analysis_layer.ACCOUNTS)


# Analyses ------------------------------------------------------------------

def answerer_tag_expertise(spark: SparkSession, root: str) -> DataFrame:
    s = deduped(spark, root)
    return expertise.answerer_tag_expertise(s.questions_latest, s.answers_latest, s.question_tags)


def open_question_experts(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    s = deduped(spark, root)
    ranks = expertise.answerer_tag_expertise(s.questions_latest, s.answers_latest, s.question_tags)
    return expertise.open_question_experts(s.fact_questions, s.question_tags, ranks, s.dim_users, k)


def backlog_history_monthly(spark: SparkSession, root: str) -> DataFrame:
    s = deduped(spark, root)
    return history.backlog_history_monthly(s.questions_latest, s.answers_latest)


def tag_churn_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Tags in use, new and gone per month; the table ``tag_months`` keeps each tag's first and last month."""
    s = deduped(spark, root)
    used = history.tag_use_monthly(s.questions_latest, s.question_tags)
    return history.tag_churn_monthly(used, _published(spark, history.tag_months(used), "gold", "tag_months"))


def question_detail(spark: SparkSession, root: str) -> DataFrame:
    return deduped(spark, root).question_detail


def trending_unanswered_tags(
    spark: SparkSession, root: str, as_of: dt.date = SNAPSHOT_DATE, days: int = 90, k: int = 20
) -> DataFrame:
    s = deduped(spark, root, as_of)
    return analyses.trending_unanswered_tags(s.fact_questions, s.question_tags, as_of, days, k)


def unanswered_by_tag(spark: SparkSession, root: str) -> DataFrame:
    s = deduped(spark, root)
    return analyses.unanswered_by_tag(s.fact_questions, s.question_tags)


def tag_activity_monthly(spark: SparkSession, root: str) -> DataFrame:
    s = deduped(spark, root)
    return analyses.tag_activity_monthly(s.fact_questions, s.question_tags)


def tag_popularity(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    s = deduped(spark, root)
    return analyses.tag_popularity(s.question_tags, s.tags_latest, k)


def tag_hygiene(spark: SparkSession, root: str) -> DataFrame:
    s = deduped(spark, root)
    return analyses.tag_hygiene(s.dim_tags, s.question_tags)


def answer_trend_monthly(spark: SparkSession, root: str) -> DataFrame:
    return analyses.answer_trend_monthly(deduped(spark, root).fact_answers)


def accepted_vs_other(spark: SparkSession, root: str) -> DataFrame:
    return analyses.accepted_vs_other(deduped(spark, root).fact_answers)


def question_kpis_monthly(spark: SparkSession, root: str) -> DataFrame:
    return analyses.question_kpis_monthly(deduped(spark, root).question_detail)


def question_kpis_by_segment(spark: SparkSession, root: str, by: str = "asker_country") -> DataFrame:
    return analyses.question_kpis_by_segment(deduped(spark, root).question_detail, by)


def asker_cohorts(spark: SparkSession, root: str) -> DataFrame:
    s = deduped(spark, root)
    return analyses.asker_cohorts(s.fact_questions, s.dim_users)


def time_to_first_answer(spark: SparkSession, root: str) -> DataFrame:
    s = deduped(spark, root)
    return analyses.time_to_first_answer(s.questions_latest, s.answers_latest)


def tag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return analyses.tag_cooccurrence(deduped(spark, root).question_tags)


def top_answerers_by_tag(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    s = deduped(spark, root)
    return analyses.top_answerers_by_tag(s.answers_latest, s.question_tags, k)


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    s = deduped(spark, root)
    return analyses.user_activity_summary(s.dim_users, s.questions_latest, s.answers_latest, s.fact_answers)


def unanswered_backlog_aging(spark: SparkSession, root: str, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    return analyses.unanswered_backlog_aging(deduped(spark, root, as_of).fact_questions, as_of)


def activity_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    s = deduped(spark, root)
    return analyses.activity_by_weekday(s.fact_questions, s.dim_date)


def self_answered_questions(spark: SparkSession, root: str) -> DataFrame:
    s = deduped(spark, root)
    return analyses.self_answered_questions(s.questions_latest, s.answers_latest)


def acceptance_mismatch(spark: SparkSession, root: str) -> DataFrame:
    s = deduped(spark, root)
    return analyses.acceptance_mismatch(s.answers_latest, s.questions_latest)


def tag_growth_yearly(spark: SparkSession, root: str) -> DataFrame:
    s = deduped(spark, root)
    return analyses.tag_growth_yearly(s.fact_questions, s.question_tags)


def question_versions(spark: SparkSession, root: str) -> DataFrame:
    return analyses.question_versions(models(spark, root).silver_questions)


def tag_catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    s = models(spark, root)
    return analyses.tag_catalog_coverage(s.question_tags, s.silver_tags)


def answerer_concentration(spark: SparkSession, root: str) -> DataFrame:
    return analyses.answerer_concentration(deduped(spark, root).answers_latest)


def approx_distinct_askers_by_tag(spark: SparkSession, root: str) -> DataFrame:
    s = deduped(spark, root)
    return analyses.approx_distinct_askers_by_tag(s.fact_questions, s.question_tags)


def approx_answer_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    s = deduped(spark, root)
    first = analyses.time_to_first_answer(s.questions_latest, s.answers_latest)
    return analyses.approx_answer_delay_quantiles(analyses.tag_answer_delays(s.question_tags, first))


def tag_time_to_answer(spark: SparkSession, root: str) -> DataFrame:
    s = deduped(spark, root)
    first = analyses.time_to_first_answer(s.questions_latest, s.answers_latest)
    return analyses.tag_time_to_answer(analyses.tag_answer_delays(s.question_tags, first))


def answer_latency_by_hour(spark: SparkSession, root: str) -> DataFrame:
    s = deduped(spark, root)
    first = analyses.time_to_first_answer(s.questions_latest, s.answers_latest)
    return analyses.answer_latency_by_hour(s.questions_latest, first)


def near_duplicate_titles(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    return analyses.near_duplicate_titles(deduped(spark, root).questions_latest, threshold)


def tag_communities(spark: SparkSession, root: str, min_questions: int = 25) -> DataFrame:
    pairs = deduped(spark, root).question_tags
    return analyses.tag_communities(analyses.tag_cooccurrence(pairs), pairs, min_questions)


def answerer_rank(spark: SparkSession, root: str) -> DataFrame:
    s = deduped(spark, root)
    return analyses.answerer_rank(s.questions_latest, s.answers_latest)


# Questions created before this day train the learned jobs; later ones are scored.
TRAIN_BEFORE = dt.date(2021, 1, 1)


def answerability_model(spark: SparkSession, root: str) -> DataFrame:
    s = deduped(spark, root)
    return learning.answerability_model(
        s.fact_questions, s.questions_latest, s.question_tags, s.dim_users,
        TRAIN_BEFORE, TRAIN_BEFORE, dt.date(2022, 6, 30),
    )


def tag_suggestion(spark: SparkSession, root: str) -> DataFrame:
    s = deduped(spark, root)
    return learning.tag_suggestion(s.questions_latest, s.question_tags, TRAIN_BEFORE)


def approx_heavy_tags(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    pairs = deduped(spark, root).question_tags
    return analyses.heavy_tags(pairs, pairs.count(), min_share)


# Data quality ---------------------------------------------------------------

def model_frames(spark: SparkSession, root: str, materialize: bool = False) -> dict[str, DataFrame]:
    """Every checked model by name, built as the cleaning rules define them.

    With ``materialize`` each model is computed once and checkpointed to the
    shared folder, Silver first and the rest from the checkpointed Silver
    rows, so neither the rules nor later models recompute it.
    """
    s = models(spark, root)
    if materialize:
        s.checkpoint_silver()
    frames = {name: getattr(s, name) for name in quality.MODEL_NAMES}
    if materialize:
        frames = {name: df if name in SILVER_MODELS else df.checkpoint(eager=True) for name, df in frames.items()}
    return frames


def dq_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.not_null(model_frames(spark, root))


def dq_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.unique(model_frames(spark, root))


def dq_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    return quality.unique_combination(model_frames(spark, root))


def dq_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.accepted_values(model_frames(spark, root))


def dq_relationships(spark: SparkSession, root: str) -> DataFrame:
    return quality.relationships(model_frames(spark, root))


def dq_expression(spark: SparkSession, root: str) -> DataFrame:
    return quality.expression(model_frames(spark, root))


def dq_suite(spark: SparkSession, root: str, materialize: bool = True) -> DataFrame:
    return quality.suite(model_frames(spark, root, materialize))


def dq_question_detail(spark: SparkSession, root: str) -> DataFrame:
    s = deduped(spark, root)
    return quality.question_detail_checks(s.question_detail, s.fact_questions, s.dim_users)


def raw_validation(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Problem counts per raw table; rows without a key are written to a quarantine folder."""
    raw = RawTables.from_parquet(prepare(spark), root)
    build.quarantine_null_keys(raw, quarantine or work_path(spark, "quarantine"))
    return build.raw_problem_counts(raw)


# Publishing -----------------------------------------------------------------

def star_schema_build(
    spark: SparkSession, root: str, target: str | None = None, as_of: dt.date = SNAPSHOT_DATE
) -> DataFrame:
    """Build and publish every model under ``target`` (default: the shared folder)."""
    raw = RawTables.from_parquet(prepare(spark), root)
    return build.build_star_schema(
        spark, raw, target or work_path(spark, "warehouse"), Options(as_of=as_of), source=root
    )


def model_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Publish every model as a named table of its layer's schema; one row per column says how many NULLs it has."""
    s = models(spark, root)
    frames = {name: getattr(s, name) for name in (*build.SILVER, *build.GOLD, *build.SEMANTIC)}
    return catalog.publish_catalog(spark, frames, work_path(spark, "catalog"))
