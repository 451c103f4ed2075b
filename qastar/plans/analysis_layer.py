"""The published tables that the analyses start from.

Cleaning and deduplicating the raw tables reads and shuffles every column. It
is done once for each state of the input; the analyses then read only the
columns they need from the published tables. All tables of a state are
switched to together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qastar.functions import normalize_key
from qastar.options import Options
from qastar.plans import gold
from qastar.plans.star import StarSchema
from qastar.session import work_path
from qastar.sources.raw import table_path
from qastar.sources.tables import Generation, Published, build_signature, files_fingerprint, newest

TABLES = ("questions_latest", "answers_latest", "tags_latest", "question_tags")
_SOURCES = ("v_questions", "v_answers", "v_tags")
ACCOUNTS = "accounts"

ANALYSIS_LAYER = """
WITH counted AS (
  SELECT 'questions_latest' AS "table", (SELECT count(*) FROM v_questions) AS input_rows,
    (SELECT count_if(question_id IS NULL) FROM v_questions) AS without_key, (SELECT count(*) FROM questions_latest) AS rows
  UNION ALL SELECT 'answers_latest', (SELECT count(*) FROM v_answers), (SELECT count_if(answer_id IS NULL) FROM v_answers),
    (SELECT count(*) FROM answers_latest)
  UNION ALL SELECT 'tags_latest', (SELECT count(*) FROM v_tags),
    (SELECT count(*) FROM v_tags) - (SELECT count_if(tag <> '') FROM silver_tags), (SELECT count(*) FROM tags_latest)
  UNION ALL SELECT 'question_tags', (SELECT coalesce(sum(len(tags_array)), 0)::BIGINT FROM questions_latest),
    (SELECT coalesce(sum(len(list_filter(tags_array, lambda t: t = ''))), 0)::BIGINT FROM questions_latest), (SELECT count(*) FROM pairs))
SELECT "table", input_rows, without_key, input_rows - without_key - rows AS replaced, rows FROM counted"""


def _account(table: str, rows: DataFrame, has_key: Column, published: DataFrame) -> DataFrame:
    """How the ``rows`` that went into ``table`` add up: without a key, replaced by another row, or published."""
    counts = rows.agg(F.count(F.lit(1)).alias("input_rows"), F.count_if(has_key).alias("with_key"))
    return counts.crossJoin(published.agg(F.count(F.lit(1)).alias("rows"))).select(
        F.lit(table).alias("table"), "input_rows", (F.col("input_rows") - F.col("with_key")).alias("without_key"),
        (F.col("with_key") - F.col("rows")).alias("replaced"), "rows")


def build_analysis_layer(spark: SparkSession, root: str, options: Options, rebuild: bool = False) -> Published:
    """Publish the deduplicated questions, answers, catalog and question tags of the raw tables under ``root``.

    What is published is kept if the raw files have not changed since, unless
    ``rebuild`` is set. The table ``accounts`` accounts for every input row.
    """
    folder = work_path(spark, "analysis", str(spark.range(1).select(F.md5(F.lit(root.rstrip("/")))).first()[0]))
    signature = build_signature(
        files=files_fingerprint(spark, *(table_path(root, name) for name in _SOURCES)),
        question_url_prefix=options.question_url_prefix, answer_url_prefix=options.answer_url_prefix)
    found = newest(spark, folder)
    if found and found.signature == signature and not rebuild:
        return found
    star = StarSchema.from_parquet(spark, root, options)
    generation = Generation(spark, folder)
    questions = generation.write("questions_latest", star.questions_latest)
    answers = generation.write("answers_latest", star.answers_latest)
    catalog = generation.write("tags_latest", star.tags_latest)
    pairs = generation.write("question_tags", gold.question_tag_pairs(questions))
    pieces = questions.select(F.explode("tags_array").alias("tag"))
    generation.write(ACCOUNTS, reduce(DataFrame.unionByName, [
        _account("questions_latest", star.raw.questions, F.col("question_id").isNotNull(), questions),
        _account("answers_latest", star.raw.answers, F.col("answer_id").isNotNull(), answers),
        _account("tags_latest", star.raw.tags, normalize_key(F.col("tag")) != "", catalog),
        _account("question_tags", pieces, F.col("tag") != "", pairs),
    ]))
    return generation.finish(signature)


def analysis_star(spark: SparkSession, root: str, options: Options) -> StarSchema:
    """The star schema over the published deduplicated tables, which are brought up to date first."""
    layer = build_analysis_layer(spark, root, options)
    star = StarSchema.from_parquet(spark, root, options.with_dedupe())
    return star.reading(**{name: layer.read(spark, name) for name in TABLES})
