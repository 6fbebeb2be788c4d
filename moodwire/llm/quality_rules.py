"""Heuristic quality rules as a short-circuit cascade, using only DataFrame functions.

A document is dropped if any rule rejects it, so rule order affects cost but not which documents are
kept. Each rule is profiled on a sample for run time and rejection rate. The rule with the most
rejections per unit cost runs first, and later rules evaluate only the remaining documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.frames import with_column_evaluated_once
from moodwire.functions.hashing import BUCKETS, fast_bucket
from moodwire.llm import text_measures as measure
from moodwire.llm.expressions import let, text_or_empty

SAMPLE_ROWS = 2_000


@dataclass(frozen=True, eq=False)
class Rule:
    """A named rule whose `rejects` predicate is true for a low-quality document.

    Evaluation cost is profiled unless `cost` specifies it in nanoseconds per document. Explicit
    costs make the rule order deterministic.
    """

    name: str
    rejects: Column
    cost: Column | None = None


class Step(NamedTuple):
    """A rule's mean cost and rejection rate over the sampled documents that reach it."""

    rule: Rule
    cost: float
    selectivity: float


def is_too_short(n_words: Column) -> Column:
    return n_words < 20


def is_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    return 100 * n_repeat_words > 30 * n_words


def standard_measures() -> dict[str, Column]:
    """Return the reporting metrics: the `word_counts` struct, `n_symbols` and `n_dup_lines`."""
    measure_fns = measure.word_counts, measure.n_symbols, measure.n_dup_lines
    return {fn.__name__: fn(text_or_empty()) for fn in measure_fns}


def standard_rules(is_measured: bool = False) -> list[Rule]:
    """Return the default rules for prose in any language with whitespace-delimited words.

    If `is_measured` is set, rules reuse the `standard_measures` columns to avoid recomputing them.
    """
    text = text_or_empty()
    n_chars = F.length(text).cast("long")
    n_bytes = F.octet_length(text).cast("long")
    if is_measured:
        counts = F.col("word_counts")
        n_symbols = F.col("n_symbols")
        n_words = counts["n_words"]
        n_repeat_words = counts["n_repeat_words"]
        word_length = F.try_divide(counts["word_chars"], n_words)
    else:
        n_words = measure.n_words(text)
        n_repeat_words = measure.n_repeat_words(text)
        word_length = measure.mean_word_length(text)
        n_symbols = measure.n_symbols(text)
    return [
        Rule("too_short", is_too_short(n_words)),
        Rule("repeated_passages", is_repetitive(n_repeat_words, n_words)),
        Rule("word_length", ~word_length.between(2, 15)),
        Rule("symbols", 100 * n_symbols > 4 * n_chars),
        Rule(
            "capitals",
            100 * measure.count_chars_in_class(text, r"\p{Lu}") > 40 * n_chars,
        ),
        Rule(
            "digits", 100 * measure.count_chars_in_class(text, "[0-9]") > 40 * n_chars
        ),
        Rule(
            "repeated_lines",
            100 * measure.count_duplicate_line_chars(text) > 30 * n_chars,
        ),
        Rule("filler", text.rlike("[Ll]orem [Ii]psum")),
    ]


def sample_documents(docs: DataFrame, n_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Sample approximately `n_rows` documents by hashing `doc_id`."""
    return docs.filter(
        fast_bucket(F.col("doc_id")) < n_rows / max(docs.count(), 1) * BUCKETS
    )


def plan_cascade(sample: DataFrame, rules: Sequence[Rule]) -> list[Step]:
    """Greedily order the rules by rejections per unit cost on a sample of documents.

    Rules overlap, so each is chosen using only the sampled documents that pass the earlier rules.
    The input order is preserved for ties or an empty sample.
    """
    profile_df = sample.select(
        *(_profile_rule(rule).alias(f"trial_{i}") for i, rule in enumerate(rules))
    )
    reject_flags = F.array(*(f"{name}.rejects" for name in profile_df.columns)).alias(
        "verdicts"
    )
    costs = F.array(*(F.sum(f"{name}.cost") for name in profile_df.columns)).alias(
        "costs"
    )
    groups = (
        profile_df.groupBy(reject_flags).agg(F.count("*").alias("n"), costs).collect()
    )

    def estimate_step(rule_idx: int) -> Step:
        n_docs = max(sum(group.n for group in groups), 1)
        cost = sum(group.costs[rule_idx] or 0 for group in groups)
        n_rejected = sum(group.n for group in groups if group.verdicts[rule_idx])
        return Step(rules[rule_idx], cost / n_docs, n_rejected / n_docs)

    cascade, remaining = [], list(range(len(rules)))
    while remaining:
        steps = {i: estimate_step(i) for i in remaining}
        best_idx = max(
            steps, key=lambda i: steps[i].selectivity / max(steps[i].cost, 1e-9)
        )
        cascade.append(steps[best_idx])
        remaining.remove(best_idx)
        groups = [group for group in groups if not group.verdicts[best_idx]]
    return cascade


def first_rejection(cascade: Sequence[Step]) -> Column:
    """Return the name of the first rule to reject a document, or null. Later rules are skipped."""
    rejections = (F.when(step.rule.rejects, step.rule.name) for step in cascade)
    return F.coalesce(*rejections, F.lit(None).cast("string"))


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] | None = None,
    measures: Mapping[str, Column] | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return `doc_id`, the named `measures`, `rejected_by` and `kept` for each row.

    `measures` are computed once per document, and rules may reference them by name. A rule that
    evaluates to null does not reject. `rules` defaults to `standard_rules`. If several rules reject
    a document, `rejected_by` depends on the profiled timings; `kept` is deterministic.

    Null text is treated as empty and fails as too short; long text is not truncated. Each row is
    evaluated independently, even with a null or duplicate id. Other columns are ignored. Empty
    input returns an empty result.
    """

    def with_measures(df: DataFrame) -> DataFrame:
        for name, value in (measures or {}).items():
            df = with_column_evaluated_once(df, name, value)
        return df

    texts = docs.select("doc_id", "text")
    rules = standard_rules() if rules is None else rules
    cascade = plan_cascade(with_measures(sample_documents(texts, sample_rows)), rules)
    evaluated_df = with_column_evaluated_once(
        with_measures(texts), "rejected_by", first_rejection(cascade)
    )
    return evaluated_df.drop("text").withColumn("kept", F.col("rejected_by").isNull())


def drop_rejected(
    docs: DataFrame, rules: Sequence[Rule] | None = None, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Filter to the rows that `apply_quality_rules` marks as kept, preserving all columns."""
    rules = standard_rules() if rules is None else rules
    cascade = plan_cascade(sample_documents(docs, sample_rows), rules)
    return docs.filter(first_rejection(cascade).isNull())


def _profile_rule(rule: Rule) -> Column:
    """Return a struct with the rule's `rejects` result and evaluation `cost` for a document.

    The nested `let` calls ensure the clock is read before and after the rule is evaluated.
    """

    def build_result(start: Column, rejects: Column) -> Column:
        cost = _nano_time() - start if rule.cost is None else rule.cost
        return F.struct(rejects.alias("rejects"), cost.cast("double").alias("cost"))

    return let(
        _nano_time(),
        lambda start: let(rule.rejects, lambda rejects: build_result(start, rejects)),
    )


def _nano_time() -> Column:
    return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
