"""Sentiment aggregations by tracked keyword, hashtag and discovered subject."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.frames import with_column_evaluated_once
from moodwire.functions.labels import COUNT_COLUMNS, sentiment_counts
from moodwire.functions.times import hour_start
from moodwire.functions.tokens import tokenize
from moodwire.operators.joins import join_lookup
from moodwire.operators.running import POSITION, running_totals
from moodwire.workspace import materialized


def keyword_mentions(posts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return one row per post and distinct `keyword` whose tokens appear consecutively in it.

    Posts are joined to keywords on the keyword's first token, so the cost depends on the number of
    candidate matches rather than the total number of keywords.
    """
    lookup = keywords.select(
        F.array_join(tokenize(F.col("keyword")), " ").alias("keyword")
    )
    lookup = lookup.distinct().withColumn("token", F.substring_index("keyword", " ", 1))
    tokenized = with_column_evaluated_once(posts, "tokens", tokenize(F.col("text")))
    tokenized = tokenized.withColumn(
        "wording", _pad_with_spaces(F.array_join("tokens", " "))
    )
    candidates = tokenized.withColumn("token", F.explode(F.array_distinct("tokens")))
    is_full_match = F.col("wording").contains(_pad_with_spaces(F.col("keyword")))
    mentions = join_lookup(candidates, lookup, "token").filter(is_full_match)
    return mentions.select(*posts.columns, "keyword")


def keyword_sentiment(posts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return hourly sentiment counts for the posts that mention each keyword."""
    mentions = keyword_mentions(posts.filter(F.col("event_time").isNotNull()), keywords)
    return mentions.groupBy("keyword", hour_start("event_time")).agg(
        *sentiment_counts()
    )


def detect_negative_spikes(
    hourly_counts: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return the `keyword_sentiment` hours with a negative share significantly above baseline.

    Each hour's negative share is tested against that of all earlier hours for the keyword.
    `z_score` is the square root of the likelihood-ratio statistic, and `p_value` is the tail bound
    exp(-z^2 / 2), which is conservative for small samples. The Benjamini-Hochberg procedure keeps
    the expected share of false alerts, across all keywords and hours, below `false_discovery_rate`.
    """
    history = Window.partitionBy("keyword").orderBy("hour_start")
    history = history.rowsBetween(Window.unboundedPreceding, -1)
    n_posts = F.col("n_posts")
    n_negative = F.col("n_negative")
    past_posts = F.sum(n_posts).over(history)
    past_negative = F.sum(n_negative).over(history)
    share = n_negative / n_posts
    baseline_share = past_negative / past_posts
    unpooled_ll = _log_likelihood(n_negative, n_posts) + _log_likelihood(
        past_negative, past_posts
    )
    llr = F.abs(
        unpooled_ll - _log_likelihood(n_negative + past_negative, n_posts + past_posts)
    )
    scored = hourly_counts.select(
        "keyword",
        "hour_start",
        n_posts,
        share.alias("negative_share"),
        baseline_share.alias("usual_share"),
        F.sqrt(2 * llr).alias("z_score"),
        F.when(share > baseline_share, F.exp(-llr)).otherwise(1.0).alias("p_value"),
    )
    scored = materialized(scored.dropna(subset="usual_share"))
    ranks = running_totals(scored, [], F.col("p_value"), {"n": F.count("*")})
    critical_value = false_discovery_rate * F.col("n_so_far") / F.col("n_in_all")
    (p_value_cutoff,) = (
        ranks.filter(F.col(POSITION) <= critical_value).agg(F.max(POSITION)).first()
    )
    return scored.filter(F.col("p_value") <= F.lit(p_value_cutoff))


def hashtag_sentiment(posts: DataFrame) -> DataFrame:
    """Return sentiment counts and the first and last event time for each lowercased hashtag.

    A post is counted once per distinct hashtag.
    """
    tags = F.array_distinct(F.transform("hashtags", lambda tag: F.lower(tag)))
    tagged = posts.filter(F.size("hashtags") > 0).withColumn("hashtag", F.explode(tags))
    return (
        tagged.filter(F.col("hashtag") != "")
        .groupBy("hashtag")
        .agg(
            *sentiment_counts(),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )


def subject_sentiment(posts: DataFrame, subject_terms: DataFrame) -> DataFrame:
    """Return sentiment counts and rank-ordered `top_terms` for each `subject` that has posts."""
    ranked = F.sort_array(F.collect_list(F.struct("term_rank", "term")))
    descriptions = subject_terms.groupBy("subject").agg(
        ranked["term"].alias("top_terms")
    )
    counts = posts.groupBy("subject").agg(*sentiment_counts())
    top_terms = F.coalesce("top_terms", F.array()).alias("top_terms")
    return counts.join(descriptions, "subject", "left").select(
        "subject", top_terms, *COUNT_COLUMNS
    )


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the Bernoulli log-likelihood at the maximum-likelihood success rate."""
    return sum(
        F.when(n > 0, n * F.log(n / trials)).otherwise(0.0)
        for n in (successes, trials - successes)
    )


def _pad_with_spaces(text: Column) -> Column:
    return F.concat(F.lit(" "), text, F.lit(" "))
