"""All models of the star schema, defined once over four raw tables.

``StarSchema`` defines every model lazily and at most once, so a model used by
several others is the same plan object in each, and Spark can reuse its
shuffles within one query. Nothing runs until an action is called on a
model (checking the small tag catalog's size before broadcasting it is the
only exception).

With ``Options(dedupe=True)`` the Gold models are built from the latest
version of each question, answer and catalog tag; otherwise every delivered
row flows through, as the cleaning rules state.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from qastar.options import Options
from qastar.plans import gold, latest, report, silver
from qastar.sources.raw import RawTables


SILVER_MODELS = ("silver_questions", "silver_answers", "silver_users", "silver_tags")


class StarSchema:
    """Lazy definitions of every model built from the four raw tables."""

    def __init__(self, spark: SparkSession, raw: RawTables, options: Options) -> None:
        self.spark = spark
        self.raw = raw
        self.options = options

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str, options: Options) -> "StarSchema":
        return cls(spark, RawTables.from_parquet(spark, root), options)

    def checkpoint_silver(self) -> "StarSchema":
        """Compute the Silver models once, checkpointed to the shared folder.

        Models defined afterwards read the checkpointed Silver rows instead of
        cleaning the raw tables again. Call before using any other model.
        """
        for name in SILVER_MODELS:
            self.__dict__[name] = getattr(self, name).checkpoint(eager=True)
        return self

    def reading(self, **models: DataFrame) -> "StarSchema":
        """Take the named models from these tables. Call before using any other model."""
        self.__dict__.update(models)
        return self

    # Silver
    @functools.cached_property
    def silver_questions(self) -> DataFrame:
        return silver.silver_questions(self.raw.questions, self.options.question_url_prefix)

    @functools.cached_property
    def silver_answers(self) -> DataFrame:
        return silver.silver_answers(self.raw.answers, self.options.answer_url_prefix)

    @functools.cached_property
    def silver_users(self) -> DataFrame:
        return silver.silver_users(self.raw.users)

    @functools.cached_property
    def silver_tags(self) -> DataFrame:
        return silver.silver_tags(self.raw.tags)

    # One row per key
    @functools.cached_property
    def questions_latest(self) -> DataFrame:
        return latest.questions_latest(self.silver_questions)

    @functools.cached_property
    def answers_latest(self) -> DataFrame:
        return latest.answers_latest(self.silver_answers)

    @functools.cached_property
    def tags_latest(self) -> DataFrame:
        return latest.tags_latest(self.silver_tags)

    # Inputs of Gold: every row, or the latest version of each key
    @property
    def questions(self) -> DataFrame:
        return self.questions_latest if self.options.dedupe else self.silver_questions

    @property
    def answers(self) -> DataFrame:
        return self.answers_latest if self.options.dedupe else self.silver_answers

    @property
    def catalog(self) -> DataFrame:
        return self.tags_latest if self.options.dedupe else self.silver_tags

    # Gold
    @functools.cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.spark, self.options.calendar_start, self.options.as_of)

    @functools.cached_property
    def dim_questions(self) -> DataFrame:
        return gold.dim_questions(self.questions)

    @functools.cached_property
    def dim_users(self) -> DataFrame:
        return gold.dim_users(self.silver_users, self.options.as_of, self.options.active_days)

    @functools.cached_property
    def dim_tags(self) -> DataFrame:
        return gold.dim_tags(self.questions, self.catalog)

    @functools.cached_property
    def question_tags(self) -> DataFrame:
        """Distinct (question_id, tag) pairs: the bridge without catalog repeats."""
        return gold.question_tag_pairs(self.questions)

    @functools.cached_property
    def bridge_question_tag(self) -> DataFrame:
        return gold.bridge_question_tag(self.question_tags, self.catalog)

    @functools.cached_property
    def fact_questions(self) -> DataFrame:
        o = self.options
        return gold.fact_questions(self.questions, self.answers, o.calendar_start, o.as_of)

    @functools.cached_property
    def fact_answers(self) -> DataFrame:
        o = self.options
        return gold.fact_answers(self.answers, self.questions, o.calendar_start, o.as_of)

    # Semantic
    @functools.cached_property
    def accepted_answer(self) -> DataFrame:
        return report.accepted_answer(self.fact_answers)

    @functools.cached_property
    def question_tag_rollup(self) -> DataFrame:
        return report.question_tag_rollup(self.bridge_question_tag)

    @functools.cached_property
    def question_report(self) -> DataFrame:
        return report.question_report(
            self.fact_questions, self.dim_questions, self.dim_users,
            self.accepted_answer, self.question_tag_rollup,
        )

    @functools.cached_property
    def question_detail(self) -> DataFrame:
        return report.question_detail(
            self.fact_questions, self.dim_questions, self.dim_users,
            self.accepted_answer, self.question_tag_rollup,
        )
