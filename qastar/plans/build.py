"""Building and publishing every model, layer by layer, and validating raw input.

``build_star_schema`` writes the four Silver tables, then builds Gold from the
written Silver tables and the report from the written Gold tables. Reading
each layer back cuts the lineage between layers, so a lost executor costs at
most the current layer, and a restarted build resumes after the last table
it finished.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qastar.functions import is_integer_text, is_timestamp_text
from qastar.options import Options
from qastar.plans import gold, report, silver
from qastar.sources import tables
from qastar.sources.raw import RAW_TABLES, RawTables, table_path

SILVER = ("silver_questions", "silver_answers", "silver_users", "silver_tags")
GOLD = (
    "dim_date", "dim_questions", "dim_users", "dim_tags",
    "bridge_question_tag", "fact_questions", "fact_answers",
)
# The report model and the name it is published under.
SEMANTIC = {"question_report": "major_report"}


def build_star_schema(
    spark: SparkSession,
    raw: RawTables,
    base: str,
    options: Options,
    source: str = "",
) -> DataFrame:
    """Write every model under ``base`` and return (model, rows) in build order.

    The build signature holds ``source``, the options and the state of the raw
    tables' files. A restart reuses only tables with the same signature, so
    changed input is built anew from the first layer on.
    """
    fingerprint = tables.files_fingerprint(spark, *(table_path(source, t) for t in RAW_TABLES)) if source else ""
    signature = tables.build_signature(source=source, files=fingerprint, **options.__dict__)
    counts: list[tuple[str, int]] = []

    def step(layer: str, name: str, make, table: str | None = None) -> DataFrame:
        table = table or name
        rows = tables.completed_rows(spark, base, layer, table, signature)
        if rows is None:
            rows = tables.publish(spark, make(), base, layer, table, signature)
        counts.append((name, rows))
        return tables.read_table(spark, base, layer, table)

    o = options
    sq = step("silver", "silver_questions", lambda: silver.silver_questions(raw.questions, o.question_url_prefix))
    sa = step("silver", "silver_answers", lambda: silver.silver_answers(raw.answers, o.answer_url_prefix))
    su = step("silver", "silver_users", lambda: silver.silver_users(raw.users))
    st = step("silver", "silver_tags", lambda: silver.silver_tags(raw.tags))

    step("gold", "dim_date", lambda: gold.dim_date(spark, o.calendar_start, o.as_of))
    dq = step("gold", "dim_questions", lambda: gold.dim_questions(sq))
    du = step("gold", "dim_users", lambda: gold.dim_users(su, o.as_of, o.active_days))
    step("gold", "dim_tags", lambda: gold.dim_tags(sq, st))
    br = step("gold", "bridge_question_tag",
              lambda: gold.bridge_question_tag(gold.question_tag_pairs(sq), st))
    fq = step("gold", "fact_questions", lambda: gold.fact_questions(sq, sa, o.calendar_start, o.as_of))
    fa = step("gold", "fact_answers", lambda: gold.fact_answers(sa, sq, o.calendar_start, o.as_of))

    for model, alias in SEMANTIC.items():
        report_df = step(
            "semantic", model,
            lambda: report.question_report(
                fq, dq, du, report.accepted_answer(fa), report.question_tag_rollup(br)
            ),
            table=alias,
        )
        report_df.createOrReplaceTempView(alias)
    return tables.counts_frame(spark, counts)


# Raw-table problems checked before cleaning: (table, problem).
RAW_PROBLEMS = [
    *[(t, "null_key") for t in RAW_TABLES],
    *[(t, "exact_repeat") for t in RAW_TABLES],
    ("v_questions", "bad_integer_text"),
    ("v_users", "bad_integer_text"),
    ("v_tags", "bad_integer_text"),
    ("v_answers", "bad_time_text"),
    ("v_questions", "negative_counter"),
    ("v_answers", "negative_counter"),
]

# The text column checked for integer or time text, per table.
_INTEGER_TEXT_COLUMN = {"v_questions": "answer_count", "v_users": "reputation", "v_tags": "tag_count"}
_TIME_TEXT_COLUMN = {"v_answers": "last_edit_date"}
_COUNTER_COLUMN = {"v_questions": "comment_count", "v_answers": "comment_count"}


def _row_problems(table: str, df: DataFrame) -> dict[str, F.Column]:
    checks = {"null_key": F.count_if(F.col(df.columns[0]).isNull())}
    if table in _INTEGER_TEXT_COLUMN:
        c = F.col(_INTEGER_TEXT_COLUMN[table])
        checks["bad_integer_text"] = F.count_if(c.isNotNull() & ~is_integer_text(c.cast("string")))
    if table in _TIME_TEXT_COLUMN:
        c = F.col(_TIME_TEXT_COLUMN[table])
        checks["bad_time_text"] = F.count_if(c.isNotNull() & ~is_timestamp_text(c))
    if table in _COUNTER_COLUMN:
        checks["negative_counter"] = F.count_if(F.col(_COUNTER_COLUMN[table]) < 0)
    return checks


def raw_problem_counts(raw: RawTables) -> DataFrame:
    """(table, problem, rows) for every raw-table problem, zero included.

    Row problems of a table are counted in one pass; exact repeats need one
    aggregation over all columns (rows beyond the first of each group).
    """
    frames = dict(zip(RAW_TABLES, (raw.questions, raw.answers, raw.users, raw.tags)))
    parts = []
    for table, df in frames.items():
        checks = _row_problems(table, df)
        agg = df.agg(*[c.alias(name) for name, c in checks.items()])
        stacked = ", ".join(f"'{name}', {name}" for name in checks)
        parts.append(agg.select(F.lit(table).alias("table"),
                                F.expr(f"stack({len(checks)}, {stacked}) as (problem, rows)")))
        repeats = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")).agg(
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("rows")
        )
        parts.append(repeats.select(F.lit(table).alias("table"), F.lit("exact_repeat").alias("problem"), "rows"))
    return reduce(DataFrame.unionByName, parts).select("table", "problem", F.col("rows").cast("long"))


def quarantine_null_keys(raw: RawTables, base: str) -> dict[str, str]:
    """Write the rows of each raw table whose key is NULL to ``base/<table>``, replacing earlier runs."""
    frames = dict(zip(RAW_TABLES, (raw.questions, raw.answers, raw.users, raw.tags)))
    written = {}
    for table, df in frames.items():
        path = f"{base.rstrip('/')}/{table}"
        df.where(F.col(df.columns[0]).isNull()).write.mode("overwrite").parquet(path)
        written[table] = path
    return written
