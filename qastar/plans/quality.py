"""The declared data-quality rules of every model, and the jobs that run them.

Rules are plain data (``NOT_NULL``, ``UNIQUE``, ...), so a team can add a rule
without writing a job. Each job takes a mapping from model name to DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qastar.operators import quality as q

# Columns that must never be NULL, per model.
NOT_NULL: dict[str, list[str]] = {
    "silver_questions": ["question_id", "tags_array", "question_url", "creation_dt", "is_answered"],
    "silver_answers": ["answer_id", "question_id", "creation_dt", "comment_count", "answer_url", "is_accepted"],
    "silver_users": ["user_id", "reputation", "join_dt"],
    "silver_tags": ["tag", "tag_count_raw"],
    "dim_questions": ["question_id", "title", "question_url"],
    "dim_tags": ["tags_id", "tag", "tag_count_raw", "has_illegal_chars", "is_zero_count"],
    "bridge_question_tag": ["question_id", "tag"],
    "fact_questions": [
        "question_id", "creation_dt", "creation_month", "creation_date_key", "answer_count",
        "view_count", "score", "favorite_count", "has_answers", "has_accepted_answer",
    ],
    "fact_answers": [
        "answer_id", "question_id", "creation_dt", "creation_month", "creation_date_key", "score",
        "comment_count", "is_accepted",
    ],
    "dim_date": ["date_key", "date", "year", "quarter", "month", "day", "iso_week", "dow", "is_weekend"],
}

# Columns whose non-NULL values must be unique, as (model, column).
UNIQUE: list[tuple[str, str]] = [
    ("silver_questions", "question_id"),
    ("silver_answers", "answer_id"),
    ("silver_users", "user_id"),
    ("silver_tags", "tag"),
    ("dim_date", "date_key"),
    ("dim_date", "date"),
    ("dim_questions", "question_id"),
    ("dim_users", "user_id"),
    ("dim_tags", "tags_id"),
    ("dim_tags", "tag"),
    ("fact_questions", "question_id"),
    ("fact_answers", "answer_id"),
]

# Column combinations that must be unique, as (model, columns).
UNIQUE_COMBINATION: list[tuple[str, list[str]]] = [
    ("bridge_question_tag", ["question_id", "tag"]),
]

_BOOLEAN = [True, False]

# Accepted value sets, as (model, column, values); NULL always passes.
ACCEPTED_VALUES: list[tuple[str, str, list]] = [
    ("dim_date", "quarter", [1, 2, 3, 4]),
    ("dim_date", "month", list(range(1, 13))),
    ("dim_date", "dow", list(range(1, 8))),
    ("dim_date", "is_weekend", _BOOLEAN),
    ("silver_questions", "is_answered", _BOOLEAN),
    ("silver_answers", "is_accepted", _BOOLEAN),
    ("dim_tags", "has_illegal_chars", _BOOLEAN),
    ("dim_tags", "is_zero_count", _BOOLEAN),
    ("fact_questions", "has_answers", _BOOLEAN),
    ("fact_questions", "has_accepted_answer", _BOOLEAN),
    ("fact_answers", "is_accepted", _BOOLEAN),
]

# References, as (child model, child column, parent model, parent column).
RELATIONSHIPS: list[tuple[str, str, str, str]] = [
    ("fact_answers", "question_id", "silver_questions", "question_id"),
    ("bridge_question_tag", "question_id", "silver_questions", "question_id"),
    ("bridge_question_tag", "tag", "dim_tags", "tag"),
    ("fact_questions", "creation_date_key", "dim_date", "date_key"),
    ("fact_questions", "last_activity_date_key", "dim_date", "date_key"),
    ("fact_answers", "creation_date_key", "dim_date", "date_key"),
    ("fact_questions", "asker_user_id", "dim_users", "user_id"),
]

# Row rules as SQL predicates, per model; a NULL result passes.
EXPRESSIONS: dict[str, list[str]] = {
    "silver_questions": ["answer_count >= 0", "comment_count >= 0", "favorite_count >= 0", "view_count >= 0"],
    "silver_answers": ["comment_count >= 0"],
    "silver_users": ["reputation >= 0"],
    "silver_tags": ["tag_count_raw >= 0"],
    "dim_tags": ["tag_count_raw >= 0"],
    "dim_date": ["year >= 2010", "day between 1 and 31", "iso_week between 1 and 53"],
    "fact_questions": [
        "answer_count >= 0", "view_count >= 0", "favorite_count >= 0",
        "not has_accepted_answer or answer_count > 0",
    ],
    "fact_answers": ["comment_count >= 0"],
}

MODEL_NAMES = sorted(
    set(NOT_NULL) | {m for m, _ in UNIQUE} | {m for m, _ in UNIQUE_COMBINATION}
    | {m for m, _, _ in ACCEPTED_VALUES} | {r[0] for r in RELATIONSHIPS} | {r[2] for r in RELATIONSHIPS}
    | set(EXPRESSIONS)
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def not_null(models: Mapping[str, DataFrame]) -> DataFrame:
    """(model, column, failures) for every declared not-null column."""
    return _union([q.null_counts(models[m], m, cols) for m, cols in NOT_NULL.items()])


def unique(models: Mapping[str, DataFrame]) -> DataFrame:
    """(model, column, value, n) for every repeated value of a declared unique column."""
    return _union([q.duplicate_values(models[m], m, c) for m, c in UNIQUE])


def unique_combination(models: Mapping[str, DataFrame]) -> DataFrame:
    """(question_id, tag, n) for repeated pairs in the question-tag bridge."""
    model, cols = UNIQUE_COMBINATION[0]
    return q.duplicate_combinations(models[model], cols)


def accepted_values(models: Mapping[str, DataFrame]) -> DataFrame:
    """(model, column, value, n) for values outside their accepted set."""
    return _union([q.unexpected_values(models[m], m, c, v) for m, c, v in ACCEPTED_VALUES])


def relationships(models: Mapping[str, DataFrame]) -> DataFrame:
    """(child, parent, value, n) for child keys with no parent row."""
    return _union([
        q.orphan_values(models[cm], f"{cm}.{cc}", cc, models[pm], f"{pm}.{pc}", pc)
        for cm, cc, pm, pc in RELATIONSHIPS
    ])


def expression(models: Mapping[str, DataFrame]) -> DataFrame:
    """(model, rule, failures) for every declared row rule."""
    return _union([q.expression_failures(models[m], m, rules) for m, rules in EXPRESSIONS.items()])


def suite(models: Mapping[str, DataFrame]) -> DataFrame:
    """Every declared rule with its failure count, in one table: (model, check, column, failures).

    Row rules count violating rows; key rules count distinct offending
    values. Every rule appears, passing ones with zero.
    """
    def offending(df: DataFrame, model: str, check: str, column: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(model).alias("model"), F.lit(check).alias("check"),
            F.lit(column).alias("column"), "failures",
        )

    parts = [
        not_null(models).select("model", F.lit("not_null").alias("check"), "column", "failures"),
        expression(models).select(
            "model", F.lit("expression").alias("check"), F.col("rule").alias("column"), "failures"
        ),
    ]
    for m, c in UNIQUE:
        parts.append(offending(q.duplicate_values(models[m], m, c), m, "unique", c))
    for m, cols in UNIQUE_COMBINATION:
        parts.append(offending(q.duplicate_combinations(models[m], cols), m, "unique_combination", ",".join(cols)))
    for m, c, v in ACCEPTED_VALUES:
        parts.append(offending(q.unexpected_values(models[m], m, c, v), m, "accepted_values", c))
    for cm, cc, pm, pc in RELATIONSHIPS:
        orphans = q.orphan_values(models[cm], cm, cc, models[pm], pm, pc)
        parts.append(offending(orphans, cm, "relationships", cc))
    return _union(parts)


# The report at question level has one row per fact row, and every checked column comes from it.
DQ_QUESTION_DETAIL = """
SELECT unnest(['not_null', 'not_null', 'not_null', 'not_null', 'not_null', 'not_null',
    'unique', 'relationships', 'relationships', 'accepted_values', 'accepted_values', 'expression']) AS check,
  unnest(['question_id', 'creation_month', 'answer_count', 'view_count', 'has_answers', 'has_accepted_answer',
    'question_id', 'question_id', 'asker_user_id', 'has_answers', 'has_accepted_answer', 'answer_count >= 0']) AS column,
  unnest([count_if(question_id IS NULL), count_if(creation_month IS NULL), count_if(answer_count IS NULL),
    count_if(view_count IS NULL), count_if(has_answers IS NULL), count_if(has_accepted_answer IS NULL),
    (SELECT count(*) FROM (SELECT question_id FROM fact_questions WHERE question_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)),
    count(DISTINCT question_id) FILTER (question_id NOT IN (SELECT question_id FROM fact_questions WHERE question_id IS NOT NULL)),
    count(DISTINCT asker_user_id) FILTER (asker_user_id NOT IN (SELECT user_id FROM dim_users WHERE user_id IS NOT NULL)),
    0, 0, count_if(answer_count < 0)]) AS failures
FROM fact_questions"""


def question_detail_checks(detail: DataFrame, fact_questions: DataFrame, dim_users: DataFrame) -> DataFrame:
    """(check, column, failures) of every rule for the report at question level, zero failures included.

    Failures are rows for missing values and row rules, and distinct offending
    values for the rest.
    """
    def values(check: str, column: str, offending: DataFrame) -> DataFrame:
        return offending.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(check).alias("check"), F.lit(column).alias("column"), "failures")

    required = ["question_id", "creation_month", "answer_count", "view_count", "has_answers", "has_accepted_answer"]
    return _union([
        q.null_counts(detail, "question_detail", required).select(F.lit("not_null").alias("check"), "column", "failures"),
        values("unique", "question_id", q.duplicate_values(detail, "question_detail", "question_id")),
        values("relationships", "question_id", q.orphan_values(
            detail, "question_detail", "question_id", fact_questions, "fact_questions", "question_id")),
        values("relationships", "asker_user_id", q.orphan_values(
            detail, "question_detail", "asker_user_id", dim_users, "dim_users", "user_id")),
        *[values("accepted_values", c, q.unexpected_values(detail, "question_detail", c, [True, False]))
          for c in ("has_answers", "has_accepted_answer")],
        q.expression_failures(detail, "question_detail", ["answer_count >= 0"]).select(
            F.lit("expression").alias("check"), F.col("rule").alias("column"), "failures"),
    ])
