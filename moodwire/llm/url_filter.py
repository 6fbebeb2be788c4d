"""URL filtering with explicit allow/block rules, falling back to a classifier.

The classifier is a logistic regression on hashed character n-grams of the host and path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm.expressions import ascii_lower, find_matches, text_or_empty
from moodwire.operators.joins import join_skewed
from moodwire.workspace import materialized

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"


@dataclass(frozen=True)
class UrlModel:
    """A fitted model. If training lacked either class, `regression` is None and scores are `prior`."""

    prior: float
    regression: LogisticRegressionModel | None = None


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lower-cased host after the first `://` up to `/`, `?` or `#`; empty if none."""
    return ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def fit_url_model(
    labelled: DataFrame, n_features: int = 2**16, penalty: float = 0.002
) -> UrlModel:
    """Fit a model on `url` and `label` (0: allow, 1: block), ignoring rows with any other label."""
    urls = _split_urls(labelled.filter(F.col("label").isin(0, 1)), "label")
    n_rows, n_blocked = urls.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    prior = n_blocked / (n_rows + 1)
    if not 0 < n_blocked < n_rows:
        return UrlModel(prior)
    # Disable standardisation so an n-gram seen once cannot outweigh one common in blocked URLs.
    regression = LogisticRegression(regParam=penalty, standardization=False)
    examples = materialized(_with_features(urls, n_features).hint("rebalance"))
    return UrlModel(prior, regression.fit(examples))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: DataFrame | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, model `score`, matched `rule` and `verdict`.

    `rules` has columns `host`, `path` and `verdict`. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. Its name is the host plus the path, as in
    `example.org/en/`. The longest name takes precedence, with ties going to the blocking rule. A
    null path matches all paths; rules without a host or verdict are ignored. If no rule matches,
    the URL is blocked when its score is at least `threshold`.

    A null URL, or one without `://`, has an empty host and path. Long URLs are not truncated. There
    is one output row per input row, including null or duplicate ids. Other columns are ignored, and
    empty input produces empty output.
    """
    urls = _split_urls(pages, "page_id")
    if model.regression is None:
        scored = urls.withColumn("score", F.lit(model.prior))
    else:
        scored = model.regression.transform(
            _with_features(urls, model.regression.numFeatures)
        )
        scored = scored.withColumn("score", vector_to_array(F.col("probability"))[1])
    scored = scored.select(*urls.columns, "score")
    best_rule = F.lit(None).cast("STRUCT<verdict: STRING, name: STRING>")
    if rules is not None:
        scored, best_rule = _join_rules(scored, rules)
    model_verdict = F.when(F.col("score") >= threshold, BLOCK).otherwise(ALLOW)
    return scored.select(*urls.columns, "score", best_rule.alias("best")).select(
        *urls.columns,
        "score",
        F.col("best.name").alias("rule"),
        F.coalesce("best.verdict", model_verdict).alias("verdict"),
    )


def _split_urls(df: DataFrame, keep_col: str) -> DataFrame:
    url = text_or_empty("url")
    return df.select(
        keep_col, extract_host(url).alias("host"), extract_path(url).alias("path")
    )


def _with_features(df: DataFrame, n_features: int) -> DataFrame:
    def extract_ngrams(column: str) -> Column:
        # Normalise separators so a word yields the same boundary n-grams in any position.
        words = F.regexp_replace(
            F.concat(F.lit("."), F.lower(column), F.lit(".")), "[-_./+]++", "."
        )
        ngrams = F.concat(
            *(find_matches(words, f"(?s)(?=(.{{{n}}}))", 1) for n in NGRAM_LENGTHS)
        )
        return F.transform(ngrams, lambda ngram: F.concat(F.lit(column[0]), ngram))

    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=n_features, binary=True
    )
    ngrams_df = df.withColumn(
        "grams", F.concat(extract_ngrams("host"), extract_ngrams("path"))
    )
    return hashing_tf.transform(ngrams_df).drop("grams")


def _join_rules(urls: DataFrame, rules: DataFrame) -> tuple[DataFrame, Column]:
    """Join URLs to rules by domain, and return the result with an expression for the best match.

    Uses one left join per distinct domain depth in the rules, so URL rows never fan out.
    """
    domain = ascii_lower(F.col("host"))
    prefix = text_or_empty("path")
    name = F.concat(domain, prefix)
    rule = F.struct(
        F.length(name), "verdict", name.alias("name"), prefix.alias("prefix")
    )
    rules_by_domain = materialized(
        rules.filter(domain.isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(domain.alias("domain"))
        .agg(F.collect_set(rule).alias("rules"))
        .withColumn("depth", F.size(F.split("domain", r"\.")))
    )
    candidates = [F.array().cast(rules_by_domain.schema["rules"].dataType)]
    for (depth,) in rules_by_domain.select("depth").distinct().collect():
        join_key = f"domain_{depth}"
        rules_col = f"rules_{depth}"
        depth_rules = (
            rules_by_domain.filter(F.col("depth") == depth)
            .select("domain", "rules")
            .toDF(join_key, rules_col)
        )
        host_suffix = F.substring_index("host", ".", -depth)
        urls = join_skewed(urls, depth_rules, join_key, "left", by=host_suffix)
        candidates.append(F.coalesce(rules_col, candidates[0]))
    matches = F.filter(
        F.concat(*candidates), lambda rule: F.col("path").startswith(rule["prefix"])
    )
    return urls, F.array_max(matches)
