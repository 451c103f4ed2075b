"""Analyses over the star schema: which topics are trending, unanswered, slow or busy.

Every function takes models (DataFrames) and returns a lazy DataFrame. They
expect the one-row-per-key models that ``StarSchema`` builds with
``Options(dedupe=True)``: a question counts once, and ``pairs`` are the
distinct (question_id, tag) pairs of the bridge.

Per-tag aggregates are computed with partial (map-side) aggregation, so the
most popular tag, which may sit on a third of all questions, reaches the
final reducer as one partial row per map task rather than as raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qastar.functions import day_of_week, days_between, hours_between, utc_date, word_tokens
from qastar.operators.dedup import first_by_key
from qastar.operators.graph import connected_components, pagerank
from qastar.operators.quantiles import exact_median_by_group
from qastar.operators.similarity import jaccard_pairs


def _share(part: F.Column, whole: F.Column) -> F.Column:
    """part / whole as a double; NULL when whole is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def _ranked_top(df: DataFrame, order: list[F.Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``, numbered 1..k in a ``rank`` column.

    The limit runs as a per-partition top-k followed by a merge of at most k
    rows per partition, so only the k winners are numbered in one place.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def _tagged_questions(pairs: DataFrame, fact_questions: DataFrame, *cols: str) -> DataFrame:
    """Bridge pairs joined to the fact columns they need, on question_id."""
    return pairs.select("question_id", "tag").join(
        fact_questions.select("question_id", *cols), "question_id"
    )


def unanswered_by_tag(fact_questions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per tag: questions, unanswered questions, their share and their views."""
    rows = _tagged_questions(pairs, fact_questions, "has_answers", "view_count")
    unanswered = ~F.col("has_answers")
    agg = rows.groupBy("tag").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count_if(unanswered).alias("unanswered"),
        F.coalesce(F.sum(F.when(unanswered, F.col("view_count"))), F.lit(0)).cast("long").alias("unanswered_views"),
    )
    return agg.select(
        "tag",
        "questions",
        "unanswered",
        _share(F.col("unanswered"), F.col("questions")).alias("unanswered_share"),
        "unanswered_views",
    )


def trending_unanswered_tags(
    fact_questions: DataFrame,
    pairs: DataFrame,
    as_of: dt.date,
    days: int = 90,
    k: int = 20,
) -> DataFrame:
    """Tags gaining the most unanswered questions.

    ``recent`` counts a tag's unanswered questions created 0 to days-1 days
    before ``as_of`` and ``prior`` those created days to 2*days-1 days before.
    Tags with recent questions are ranked by growth (recent - prior), then
    recent, then name, and the first ``k`` are returned.
    """
    age = days_between(F.col("creation_dt"), F.lit(as_of))
    window = (
        fact_questions.where(~F.col("has_answers") & F.col("creation_dt").isNotNull())
        .select("question_id", age.alias("age"))
        .where((F.col("age") >= 0) & (F.col("age") < 2 * days))
    )
    counts = (
        pairs.select("question_id", "tag")
        .join(window, "question_id")
        .groupBy("tag")
        .agg(
            F.count_if(F.col("age") < days).alias("recent"),
            F.count_if(F.col("age") >= days).alias("prior"),
        )
        .where(F.col("recent") > 0)
        .withColumn("growth", F.col("recent") - F.col("prior"))
    )
    order = [F.col("growth").desc(), F.col("recent").desc(), F.col("tag").asc()]
    return _ranked_top(counts, order, k).select("rank", "tag", "recent", "prior", "growth")


def tag_activity_monthly(fact_questions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per tag and creation month: questions, answers, views and score."""
    rows = _tagged_questions(pairs, fact_questions, "creation_month", "answer_count", "view_count", "score")
    return rows.groupBy("tag", "creation_month").agg(
        F.count(F.lit(1)).alias("questions"),
        F.sum("answer_count").cast("long").alias("answers"),
        F.sum("view_count").cast("long").alias("views"),
        F.sum("score").cast("long").alias("score"),
    )


def tag_question_counts(pairs: DataFrame) -> DataFrame:
    """Distinct questions per tag."""
    return pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("questions"))


def tag_popularity(pairs: DataFrame, catalog: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` tags by questions observed, beside the catalog's own usage count.

    The catalog must hold one row per tag (``tags_latest``). Its count is
    joined to the k winners only.
    """
    order = [F.col("questions").desc(), F.col("tag").asc()]
    top = _ranked_top(tag_question_counts(pairs), order, k)
    counts = catalog.select("tag", F.col("tag_count_raw").alias("catalog_count"))
    return (
        top.join(counts, "tag", "left")
        .select("rank", "tag", "questions", "catalog_count")
    )


def tag_hygiene(dim_tags: DataFrame, pairs: DataFrame) -> DataFrame:
    """Tags with illegal characters or a zero or missing catalog count, and their question counts."""
    flagged = dim_tags.where(F.col("has_illegal_chars") | F.col("is_zero_count")).select(
        "tag", "has_illegal_chars", "is_zero_count"
    )
    return flagged.join(tag_question_counts(pairs), "tag", "left").select(
        "tag",
        "has_illegal_chars",
        "is_zero_count",
        F.coalesce(F.col("questions"), F.lit(0)).alias("questions"),
    )


def answer_trend_monthly(fact_answers: DataFrame) -> DataFrame:
    """Per answer creation month: answers, distinct answerers, mean score and total comments."""
    return fact_answers.groupBy("creation_month").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count_distinct("answerer_user_id").alias("answerers"),
        F.avg("score").alias("mean_score"),
        F.sum("comment_count").cast("long").alias("comments"),
    )


def accepted_vs_other(fact_answers: DataFrame) -> DataFrame:
    """Accepted against other answers: count, mean score and mean comments."""
    return fact_answers.groupBy("is_accepted").agg(
        F.count(F.lit(1)).alias("answers"),
        F.avg("score").alias("mean_score"),
        F.avg("comment_count").alias("mean_comments"),
    )


def question_kpis(question_detail: DataFrame, by: str) -> DataFrame:
    """Questions, views and the answered, accepted and tagged shares per value of ``by``."""
    n = F.count(F.lit(1))
    agg = question_detail.groupBy(by).agg(
        n.alias("questions"),
        F.sum("view_count").cast("long").alias("views"),
        F.count_if(F.col("has_answers")).alias("__answered"),
        F.count_if(F.col("has_accepted_answer")).alias("__accepted"),
        F.count_if(F.coalesce(F.col("tag_count"), F.lit(0)) > 0).alias("__tagged"),
    )
    return agg.select(
        by,
        "questions",
        "views",
        _share(F.col("__answered"), F.col("questions")).alias("answered_share"),
        _share(F.col("__accepted"), F.col("questions")).alias("accepted_share"),
        _share(F.col("__tagged"), F.col("questions")).alias("tagged_share"),
    )


def question_kpis_monthly(question_detail: DataFrame) -> DataFrame:
    """Per creation month: questions, views, and the answered, accepted and tagged shares."""
    return question_kpis(question_detail, "creation_month")


def question_kpis_by_segment(question_detail: DataFrame, by: str = "asker_country") -> DataFrame:
    """The monthly question measures, sliced by any question attribute instead of month."""
    return question_kpis(question_detail, by)


def asker_cohorts(fact_questions: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Distinct askers and questions by the year askers joined and the years since."""
    asked = fact_questions.where(F.col("asker_user_id").isNotNull()).select("asker_user_id", "creation_dt")
    users = dim_users.select(F.col("user_id").alias("asker_user_id"), "join_dt")
    rows = asked.join(users, "asker_user_id", "left").select(
        "asker_user_id",
        F.year("join_dt").cast("long").alias("join_year"),
        (F.year("creation_dt") - F.year("join_dt")).cast("long").alias("years_since"),
    )
    return rows.groupBy("join_year", "years_since").agg(
        F.count_distinct("asker_user_id").alias("askers"),
        F.count(F.lit(1)).alias("questions"),
    )


def time_to_first_answer(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Per answered question: the first answer's time and the hours it took."""
    first = (
        answers.where(F.col("creation_ts").isNotNull())
        .groupBy("question_id")
        .agg(F.min("creation_ts").alias("first_answer_ts"))
    )
    return questions.select("question_id", "creation_ts").join(first, "question_id").select(
        "question_id",
        "creation_ts",
        "first_answer_ts",
        hours_between(F.col("creation_ts"), F.col("first_answer_ts")).alias("hours_to_first_answer"),
    )


def tag_answer_delays(pairs: DataFrame, first_answers: DataFrame) -> DataFrame:
    """(tag, hours_to_first_answer) for every bridged question with a known delay."""
    hours = first_answers.where(F.col("hours_to_first_answer").isNotNull()).select(
        "question_id", "hours_to_first_answer"
    )
    return pairs.select("question_id", "tag").join(hours, "question_id")


def tag_cooccurrence(pairs: DataFrame) -> DataFrame:
    """Questions carrying each unordered pair of different tags, tag_a < tag_b.

    ``pairs`` must be distinct. The self join on question_id emits one row per
    tag pair of a question (a question carries a handful of tags), and the
    pair counts are combined map-side before the shuffle on (tag_a, tag_b).
    """
    a = pairs.select("question_id", F.col("tag").alias("tag_a"))
    b = pairs.select("question_id", F.col("tag").alias("tag_b"))
    return (
        a.join(b, "question_id")
        .where(F.col("tag_a") < F.col("tag_b"))
        .groupBy("tag_a", "tag_b")
        .agg(F.count(F.lit(1)).alias("questions"))
    )


def top_answerers_by_tag(answers: DataFrame, pairs: DataFrame, k: int = 5) -> DataFrame:
    """Per tag, the ``k`` users who answered most questions carrying it."""
    answered = answers.where(F.col("answerer_user_id").isNotNull()).select("question_id", "answerer_user_id")
    counts = (
        answered.join(pairs.select("question_id", "tag"), "question_id")
        .groupBy("tag", "answerer_user_id")
        .agg(F.count(F.lit(1)).alias("answers"))
    )
    w = Window.partitionBy("tag").orderBy(F.col("answers").desc(), F.col("answerer_user_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= k)
        .select("tag", "rank", "answerer_user_id", "answers")
    )


def user_activity_summary(
    dim_users: DataFrame,
    questions: DataFrame,
    answers: DataFrame,
    fact_answers: DataFrame,
) -> DataFrame:
    """Per known user: questions asked, answers given, accepted answers and total answer score."""
    asked = (
        questions.where(F.col("asker_user_id").isNotNull())
        .groupBy(F.col("asker_user_id").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("questions"))
    )
    answered = (
        answers.where(F.col("answerer_user_id").isNotNull())
        .groupBy(F.col("answerer_user_id").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("answers"), F.sum("score").alias("answer_score"))
    )
    accepted = (
        fact_answers.where(F.col("is_accepted") & F.col("answerer_user_id").isNotNull())
        .groupBy(F.col("answerer_user_id").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("accepted"))
    )
    zero = F.lit(0)
    return (
        dim_users.select("user_id")
        .join(asked, "user_id", "left")
        .join(answered, "user_id", "left")
        .join(accepted, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("questions", zero).cast("long").alias("questions"),
            F.coalesce("answers", zero).cast("long").alias("answers"),
            F.coalesce("accepted", zero).cast("long").alias("accepted"),
            F.coalesce("answer_score", zero).cast("long").alias("answer_score"),
        )
    )


# Age buckets of the unanswered backlog: (label, first day, last day or None).
BACKLOG_BUCKETS = [
    ("0-6", 0, 6),
    ("7-29", 7, 29),
    ("30-89", 30, 89),
    ("90-364", 90, 364),
    ("365+", 365, None),
]


def unanswered_backlog_aging(fact_questions: DataFrame, as_of: dt.date) -> DataFrame:
    """Age profile of the unanswered backlog at ``as_of``; future-dated questions get 'future'."""
    age = days_between(F.col("creation_dt"), F.lit(as_of))
    bucket = F.when(age < 0, F.lit("future"))
    for label, lo, hi in BACKLOG_BUCKETS:
        bucket = bucket.when(age <= hi, F.lit(label)) if hi is not None else bucket.otherwise(F.lit(label))
    backlog = fact_questions.where(~F.col("has_answers") & F.col("creation_dt").isNotNull())
    return backlog.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("questions"),
        F.coalesce(F.sum("view_count"), F.lit(0)).cast("long").alias("views"),
        F.count_if(F.col("has_accepted_answer")).alias("accepted_without_answers"),
    )


def activity_by_weekday(fact_questions: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Questions per weekday (Sunday = 1) with the unanswered share, through the calendar.

    The calendar holds one row per day between two dates, so its size is
    bounded and it is broadcast.
    """
    calendar = F.broadcast(dim_date.select(F.col("date_key").alias("creation_date_key"), "dow", "is_weekend"))
    rows = fact_questions.select("creation_date_key", "has_answers").join(calendar, "creation_date_key")
    agg = rows.groupBy("dow", "is_weekend").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count_if(~F.col("has_answers")).alias("__unanswered"),
    )
    return agg.select(
        "dow", "is_weekend", "questions",
        _share(F.col("__unanswered"), F.col("questions")).alias("unanswered_share"),
    )


def self_answered_questions(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Questions answered by their own asker, and whether such an answer was accepted."""
    q = questions.where(F.col("asker_user_id").isNotNull()).select(
        "question_id", "asker_user_id", "accepted_answer_id"
    )
    a = answers.where(F.col("answerer_user_id").isNotNull()).select(
        "question_id", F.col("answerer_user_id").alias("asker_user_id"), "answer_id"
    )
    own = q.join(a, ["question_id", "asker_user_id"])
    return own.groupBy("question_id", "asker_user_id").agg(
        F.count(F.lit(1)).alias("own_answers"),
        F.coalesce(F.max(F.col("answer_id") == F.col("accepted_answer_id")), F.lit(False)).alias("own_accepted"),
    )


def acceptance_mismatch(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Answers whose own accepted flag is missing or disagrees with their question's record."""
    q = questions.select("question_id", "accepted_answer_id", F.lit(True).alias("__has_question"))
    rows = answers.select("answer_id", "question_id", "is_accepted").join(q, "question_id", "left")
    recorded = F.coalesce(F.col("answer_id") == F.col("accepted_answer_id"), F.lit(False))
    return (
        rows.select(
            "answer_id",
            "question_id",
            "is_accepted",
            recorded.alias("recorded"),
            F.col("__has_question").isNotNull().alias("has_question"),
        )
        .where(F.col("is_accepted").isNull() | (F.col("is_accepted") != F.col("recorded")))
    )


def tag_growth_yearly(fact_questions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per tag and creation year: questions and growth over the tag's previous year."""
    rows = _tagged_questions(pairs, fact_questions.where(F.col("creation_dt").isNotNull()), "creation_dt")
    yearly = rows.groupBy("tag", F.year("creation_dt").cast("long").alias("year")).agg(
        F.count(F.lit(1)).alias("questions")
    )
    # The row before is the tag's last year with questions, which may lie further back.
    before = F.lag(F.struct("year", "questions")).over(Window.partitionBy("tag").orderBy("year"))
    previous = F.when(F.col("before.year") == F.col("year") - 1, F.col("before.questions"))
    compared = yearly.withColumn("before", before).withColumn("prev_questions", F.coalesce(previous, F.lit(0)).cast("long"))
    return compared.select(
        "tag",
        "year",
        "questions",
        "prev_questions",
        (F.col("questions") - F.col("prev_questions")).alias("growth"),
        _share(F.col("questions"), F.col("prev_questions")).alias("growth_ratio"),
    )


def question_versions(silver_questions: DataFrame) -> DataFrame:
    """Questions delivered more than once, and how their versions differ.

    Ids with a single row are removed by a semi join before the distinct
    counts, so the expensive part runs on the few repeated ids only.
    """
    q = silver_questions.drop("raw_record")
    repeated = q.groupBy("question_id").count().where(F.col("count") > 1).select("question_id")
    versions = q.join(repeated, "question_id", "left_semi")
    return versions.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*q.columns)).alias("distinct_rows"),
        F.count_distinct("title").alias("titles"),
        F.count_distinct("tags_array").alias("tag_sets"),
        F.min("last_activity_ts").alias("first_activity_ts"),
        F.max("last_activity_ts").alias("last_activity_ts"),
        F.count_distinct("is_answered").alias("answered_flags"),
    )


def tag_catalog_coverage(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Tags used on questions against the tag catalog: missing, unused and multiply listed."""
    used = tag_question_counts(pairs)
    listed = catalog.where(F.col("tag") != "").groupBy("tag").agg(
        F.count(F.lit(1)).alias("catalog_rows"),
        F.max("tag_count_raw").alias("catalog_count"),
    )
    both = used.join(listed, "tag", "full")
    questions = F.coalesce(F.col("questions"), F.lit(0))
    rows = F.coalesce(F.col("catalog_rows"), F.lit(0))
    status = (
        F.when((questions > 0) & (rows == 0), "missing")
        .when(questions == 0, "unused")
        .when(rows > 1, "duplicated")
        .otherwise("ok")
    )
    return both.select(
        "tag",
        questions.cast("long").alias("questions"),
        rows.cast("long").alias("catalog_rows"),
        "catalog_count",
        status.alias("status"),
    )


def answerer_concentration(answers: DataFrame) -> DataFrame:
    """Per answer creation year: answers, distinct answerers, and the busiest answerer's share."""
    dated = answers.where(F.col("creation_dt").isNotNull()).select(
        F.year("creation_dt").cast("long").alias("year"), "answerer_user_id"
    )
    per_user = (
        dated.where(F.col("answerer_user_id").isNotNull())
        .groupBy("year", "answerer_user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = first_by_key(per_user, ["year"], [F.col("n").desc(), F.col("answerer_user_id").asc()])
    totals = per_user.groupBy("year").agg(F.count(F.lit(1)).alias("answerers"))
    yearly = dated.groupBy("year").agg(F.count(F.lit(1)).alias("answers"))
    return (
        yearly.join(totals, "year", "left")
        .join(top, "year", "left")
        .select(
            "year",
            "answers",
            F.coalesce(F.col("answerers"), F.lit(0)).cast("long").alias("answerers"),
            F.col("answerer_user_id").alias("top_answerer"),
            _share(F.col("n"), F.col("answers")).alias("top_share"),
        )
    )


def approx_distinct_askers_by_tag(
    fact_questions: DataFrame, pairs: DataFrame, relative_sd: float = 0.01
) -> DataFrame:
    """Per tag: a HyperLogLog++ estimate of distinct askers, and the exact question count."""
    rows = _tagged_questions(pairs, fact_questions, "asker_user_id")
    return rows.groupBy("tag").agg(
        F.approx_count_distinct("asker_user_id", relative_sd).alias("askers"),
        F.count(F.lit(1)).alias("questions"),
    )


def approx_answer_delay_quantiles(
    delays: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Per tag: approximate 50th, 90th and 99th percentiles of hours to first answer.

    Uses Spark's mergeable quantile sketch; rank error is at most n/accuracy,
    and a tag with fewer values than ``accuracy`` is answered exactly.
    """
    q = F.percentile_approx("hours_to_first_answer", [0.5, 0.9, 0.99], accuracy)
    agg = delays.groupBy("tag").agg(F.count(F.lit(1)).alias("answered"), q.alias("__q"))
    return agg.select(
        "tag",
        "answered",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"),
    )


def heavy_tags(pairs: DataFrame, total_pairs: int, min_share: float = 0.01) -> DataFrame:
    """Tags on at least ``min_share`` of all question-tag pairs, with their share.

    Counting per tag is exact and cheap (map-side partial counts); only the
    scalar total is needed beside it.
    """
    counts = tag_question_counts(pairs)
    return counts.where(F.col("questions") >= F.lit(min_share * total_pairs)).select(
        "tag", (F.col("questions") / F.lit(float(total_pairs))).alias("share")
    )


def tag_time_to_answer(delays: DataFrame) -> DataFrame:
    """Per tag: answered questions, the exact median hours to first answer, and the share within a day.

    The median is exact and distributed (see ``exact_median_by_group``), so
    the most popular tag's delays are never gathered into one task.
    """
    within = F.count_if(F.col("hours_to_first_answer") <= 24).alias("__within")
    med = exact_median_by_group(
        delays, "tag", "hours_to_first_answer", extra_aggs={"__within": within}
    )
    return med.select(
        "tag",
        F.col("n").alias("answered"),
        F.col("median").alias("median_hours"),
        _share(F.col("__within"), F.col("n")).alias("within_24h_share"),
    )


def answer_latency_by_hour(questions: DataFrame, first_answers: DataFrame) -> DataFrame:
    """Per UTC weekday (Sunday = 1) and hour a question was asked: questions, answered
    questions, the exact median hours to first answer and the share answered within a day.

    Shows when questions wait longest, to plan who answers at what time.
    """
    asked = questions.where(F.col("creation_ts").isNotNull()).select(
        "question_id",
        day_of_week(utc_date(F.col("creation_ts"))).alias("weekday"),
        F.pmod(F.floor(F.unix_micros("creation_ts") / F.lit(3_600_000_000)), F.lit(24)).cast("long").alias("hour"),
    )
    hours = first_answers.select("question_id", "hours_to_first_answer")
    slots = asked.join(hours, "question_id", "left")
    counts = slots.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("questions"))
    within = F.count_if(F.col("hours_to_first_answer") <= 24).alias("__within")
    med = exact_median_by_group(
        slots, ["weekday", "hour"], "hours_to_first_answer", extra_aggs={"__within": within}
    )
    return counts.join(med, ["weekday", "hour"], "left").select(
        "weekday",
        "hour",
        "questions",
        F.coalesce(F.col("n"), F.lit(0)).alias("answered"),
        F.col("median").alias("median_hours"),
        _share(F.col("__within"), F.col("n")).alias("within_24h_share"),
    )


def near_duplicate_titles(questions: DataFrame, threshold: float = 0.8, min_tokens: int = 3) -> DataFrame:
    """Pairs of different questions whose title word sets have Jaccard index >= threshold.

    Titles with fewer than ``min_tokens`` distinct words are skipped. The
    join is exact (prefix filtering plus verification), so no pair is missed.
    """
    titled = questions.where(F.col("title").isNotNull()).select(
        "question_id", word_tokens(F.col("title")).alias("tokens")
    ).where(F.size("tokens") >= min_tokens)
    pairs = jaccard_pairs(titled, "question_id", "tokens", threshold)
    return pairs.select(
        F.col("id_a").alias("question_id_a"), F.col("id_b").alias("question_id_b"), "similarity"
    )


def tag_communities(cooccurrence: DataFrame, pairs: DataFrame, min_questions: int = 25) -> DataFrame:
    """Connected components of tags linked by at least ``min_questions`` shared questions.

    Every bridge tag is a node; a community is named by its smallest tag.
    """
    edges = cooccurrence.where(F.col("questions") >= min_questions).select(
        F.col("tag_a").alias("src"), F.col("tag_b").alias("dst")
    )
    nodes = pairs.select(F.col("tag").alias("node")).distinct()
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("tag"), F.col("component").alias("community"), "size"
    )


def answerer_rank(questions: DataFrame, answers: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank over asker -> answerer edges, weighted by the number of answers."""
    askers = questions.where(F.col("asker_user_id").isNotNull()).select("question_id", "asker_user_id")
    answered = answers.where(F.col("answerer_user_id").isNotNull()).select("question_id", "answerer_user_id")
    edges = (
        answered.join(askers, "question_id")
        .where(F.col("asker_user_id") != F.col("answerer_user_id"))
        .groupBy(F.col("asker_user_id").alias("src"), F.col("answerer_user_id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    ranks = pagerank(edges, damping=damping, relative_tolerance=1e-5)
    return ranks.select(F.col("node").alias("user_id"), "rank")
