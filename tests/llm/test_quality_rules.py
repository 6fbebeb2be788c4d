"""Tests for the quality rule cascade, with counts checked against a pure-Python reference."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from moodwire.llm import queries
from moodwire.llm.quality_rules import (
    Rule,
    Step,
    drop_rejected,
    first_rejection,
    apply_quality_rules,
    plan_cascade,
    standard_rules,
)
from moodwire.sources.tables import write_table
from tests.llm import corpus
from tests.rows import assert_same, collect_rows, table_rows


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols, n_duplicate_lines = len(re.findall("[#*$%&|<>]", text)), len(
        lines
    ) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_counts_match_reference_for_edge_cases_and_repetitive_texts(
    spark, tmp_path, capsys
):
    rng, fragments = random.Random(2), [
        "a ",
        "a ",
        "a ",
        "b ",
        "a\n",
        " \n",
        "#|\r\n",
        "😀\u00a0 ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(400)]
    rows = [
        *enumerate(texts),
        *corpus.make_edge_case_rows(),
        (-1, corpus.make_text(1, 30_000) * 2),
    ]
    write_table(corpus.make_dataframe(spark, rows), str(tmp_path), "documents")
    report_df = queries.quality_rule_report(spark, str(tmp_path))
    report_rows = collect_rows(report_df)
    assert_same(
        [tuple(row.values())[:7] for row in report_rows],
        [(n, *counts(t)) for n, t in rows],
    )
    assert not any(row["kept"] and row["base_failed"] for row in report_rows)
    report_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_each_standard_rule_rejects_a_violating_text(spark):
    words = corpus.words(1, 80)
    texts_by_rule = {
        "too_short": "a few words",
        "repeated_passages": " ".join(words + words[:40]),
        "symbols": " | ".join(words),
        "capitals": " ".join(words).upper(),
        "digits": " ".join(str(10**5 + n) for n in range(80)),
        "repeated_lines": "".join(
            f"{w}{n}\nAccept our cookies\n" for n, w in enumerate(words)
        ),
        "filler": "Lorem ipsum " + " ".join(words),
        "word_length": " ".join(word * 9 for word in words),
        None: " ".join(words),
    }
    result_df = apply_quality_rules(
        corpus.make_dataframe(spark, list(enumerate(texts_by_rule.values())))
    )
    assert_same(
        result_df, [(n, rule, rule is None) for n, rule in enumerate(texts_by_rule)]
    )


def test_rules_are_ordered_by_rejections_per_cost_on_remaining_rows(spark):
    doc_id = F.col("doc_id")
    rules = [
        Rule("costly", doc_id >= 10, F.lit(1_000)),
        Rule("overlapping", doc_id < 40, F.lit(1)),
        Rule("rare", doc_id >= 95, F.lit(1)),
        Rule("broad", doc_id < 50, F.lit(1)),
    ]
    cascade = plan_cascade(
        corpus.make_dataframe(spark, [(n, "") for n in range(100)]), rules
    )
    assert [(step.rule.name, step.selectivity) for step in cascade] == [
        ("broad", 0.5),
        ("rare", 0.1),
        ("costly", 1.0),
        ("overlapping", 0.0),
    ]


def test_rule_costs_are_estimated_from_sample(spark):
    rules = [
        rule
        for rule in standard_rules()
        if rule.name in ("repeated_passages", "filler")
    ]
    rows = [(n, f"Lorem ipsum {corpus.make_text(n, 4_000)} " * 2) for n in range(90)]
    first, second = plan_cascade(corpus.make_dataframe(spark, rows), rules)
    assert (first.rule.name, first.selectivity) == ("filler", 1.0) and first.cost > 0
    assert second.rule is rules[0]


def test_empty_rule_list_keeps_all_rows(spark):
    assert_same(
        apply_quality_rules(corpus.make_dataframe(spark, [(1, None)]), []),
        [(1, None, True)],
    )


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [
        Rule("first", F.col("id") >= 0, F.lit(1)),
        Rule("trap", 1 / F.col("id") > 0, F.lit(1)),
    ]
    result_df = spark.range(2).select(
        first_rejection([Step(rule, 1, 1) for rule in rules])
    )
    assert_same(result_df, [["first"]] * 2)


def test_edge_case_rows_and_empty_input(spark):
    actual = corpus.assert_columns_preserved(
        drop_rejected(corpus.make_dataframe(spark, corpus.make_edge_case_rows()))
    )
    assert_same(
        actual, [row for row in corpus.make_edge_case_rows() if not counts(row[1])[-1]]
    )
    assert apply_quality_rules(corpus.make_dataframe(spark, [])).isEmpty()


def test_rule_results_agree_with_quality_labels(spark, small_dir):
    report_rows = collect_rows(queries.quality_rule_report(spark, small_dir))
    rows_by_id = {row["doc_id"]: row for row in report_rows}
    labels = table_rows(small_dir, "labels")
    labelled_rows = [(rows_by_id[row["doc_id"]], row["quality"]) for row in labels]
    matches = [
        row["kept"] == label for row, label in labelled_rows if not row["base_failed"]
    ]
    assert sum(matches) >= 0.97 * len(matches)
