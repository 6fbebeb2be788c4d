"""Tests that check query schemas and compare results with pure-Python reference implementations."""

import json
import math
import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate, combinations
from statistics import mean, variance

import pytest
from pyspark.sql.types import StructType

from moodwire.frames import create_small_dataframe
from moodwire.plans import dashboard, evaluation, intake, streams
from moodwire.sources.feed import parse_feed
from moodwire.sources.wire import parse_wire
from tests import awkward, plain
from tests.rows import assert_same, collect_rows, table_rows

COUNTS_SCHEMA = "n_posts BIGINT, n_negative BIGINT, n_neutral BIGINT, n_positive BIGINT"
TASKS = {
    "positive_vs_neutral": ([4], [2]),
    "neutral_vs_negative": ([2], [0]),
    "positive_vs_rest": ([4], [0, 2]),
    "rest_vs_negative": ([2, 4], [0]),
}


def assert_schema_and_rows(result_df, schema, expected):
    assert result_df.schema.simpleString() == StructType.fromDDL(schema).simpleString()
    assert expected
    assert_same(result_df, expected)


@pytest.fixture
def posts(awkward_dir):
    return table_rows(awkward_dir, "session_posts")


@pytest.fixture
def timed(posts):
    return [post for post in posts if post["event_time"]]


def read_scores_by_model(data_dir):
    def is_labelled_and_scored(row):
        return row["label"] in (0, 2, 4) and row["probability"] is not None

    scores_by_model = plain.group_by(
        table_rows(data_dir, "holdout_scores"), lambda row: row["model_name"]
    )
    return {
        name: [
            row
            for row in filter(is_labelled_and_scored, rows)
            if 0 <= row["probability"] <= 1
        ]
        for name, rows in scores_by_model.items()
    }


def area(rows, pos_labels, neg_labels):
    scored = [
        (r["label"] in pos_labels, r["probability"])
        for r in rows
        if r["label"] in pos_labels + neg_labels
    ]
    n_positive = sum(is_positive for is_positive, _ in scored)
    return n_positive, len(scored) - n_positive, plain.auc(scored)


@pytest.mark.parametrize("parse", [parse_feed, parse_wire])
def test_malformed_line_detection_matches_strict_json_parser(spark, parse):
    # Fuzz the parser with randomly corrupted copies of valid messages.
    rng = random.Random(0)
    fragments = [*'{}[],:"\\ 1', "", ',"x":1', "null", "NaN", '{"seal":0}]']
    nested = {
        "entities": awkward.make_hashtag_entities("a"),
        "place": awkward.place("Point", [[[1, 2]]]),
    }
    valid_lines = [
        awkward.make_feed_line(),
        awkward.make_feed_line(hashtags=["a"], lon=1.5, **nested),
    ]

    def corrupt_line(line):
        offset = rng.choice(
            [0, len(line), rng.randrange(len(line)), rng.randrange(len(line))]
        )
        return (
            line[:offset]
            + rng.choice([*fragments, json.dumps(nested)])
            + line[offset + rng.randrange(2) :]
        )

    corrupted = [corrupt_line(rng.choice(valid_lines)) for _ in range(2_000)]
    lines_df = create_small_dataframe(
        spark,
        [[line] for line in [*corrupted, *map(corrupt_line, corrupted)]],
        "line STRING",
    )
    parsed_rows = parse(lines_df).select("line", "reason").collect()
    for line, reason in parsed_rows:
        assert (reason == "malformed") == (plain.parse_json_object(line) is None), line


def test_parse_wire_lines(spark, data_dir):
    schema = """line_id BIGINT, created_at STRING, text STRING, hashtags ARRAY<STRING>,
        place_name STRING, lon DOUBLE, lat DOUBLE, event_time TIMESTAMP"""
    columns = StructType.fromDDL(schema).names
    expected = [
        [post[column] for column in columns] for post in plain.wire_messages(data_dir)
    ]
    assert_schema_and_rows(intake.parse_wire_lines(spark, data_dir), schema, expected)


def test_intake_counts(spark, data_dir):
    def get_received_hour(line):
        return line["received_at"].replace(minute=0, second=0, microsecond=0)

    expected = []
    for hour_start, lines in plain.group_by(
        plain.feed_lines(data_dir), get_received_hour
    ).items():
        counts, valid_lines = Counter(x["fate"] for x in lines), [
            x for x in lines if x["fate"] == "kept"
        ]
        n_quarantined = (
            counts["malformed"] + counts["no_created_at"] + counts["no_text"]
        )
        attribute_counts = sum(x["is_extended"] for x in valid_lines), sum(
            bool(x["place_name"]) for x in valid_lines
        )
        status_counts = (
            counts["blank"],
            n_quarantined,
            counts["other_language"],
            len(valid_lines),
        )
        expected.append((hour_start, counts.total(), *status_counts, *attribute_counts))
    names = "lines blank quarantined other_language kept extended placed".split()
    schema = ", ".join(
        ["hour_start TIMESTAMP", *(f"n_{name} BIGINT" for name in names)]
    )
    assert_schema_and_rows(intake.feed_intake_counts(spark, data_dir), schema, expected)


def test_batch_diagnostics(spark, awkward_dir):
    def get_batch_end(line):
        return line["received_at"].replace(second=0, microsecond=0) + timedelta(
            minutes=1
        )

    batches = plain.group_by(plain.wire_messages(awkward_dir), get_batch_end)
    expected = []
    for batch_id, batch_end in enumerate(
        sorted(set(map(get_batch_end, table_rows(awkward_dir, "wire_lines"))))
    ):
        batch_posts = batches.get(batch_end, [])
        min_event_time = plain.to_epoch_seconds(plain.get_time_range(batch_posts)[0])
        latency = min_event_time and plain.to_epoch_seconds(batch_end) - min_event_time
        expected.append(
            (batch_id, batch_end, len(batch_posts), min_event_time, latency)
        )
    schema = (
        "batch_id BIGINT, written_at TIMESTAMP, n_posts BIGINT, created_at_unix BIGINT"
    )
    assert_schema_and_rows(
        intake.batch_diagnostics(spark, awkward_dir),
        f"{schema}, latency BIGINT",
        expected,
    )


def test_live_activity(spark, awkward_dir):
    counts_by_minute = Counter(
        filter(None, map(plain.minute, plain.wire_messages(awkward_dir)))
    )
    minute_starts, post_counts = zip(*sorted(counts_by_minute.items()))
    schema = "minute_start TIMESTAMP, n_posts BIGINT, total_posts BIGINT"
    expected = list(zip(minute_starts, post_counts, accumulate(post_counts)))
    assert_schema_and_rows(
        streams.stream_activity(spark, awkward_dir), schema, expected
    )


def test_auc_ranking_and_per_task_auc(spark, data_dir):
    scores_by_model = read_scores_by_model(data_dir)
    binary_aucs = [
        (name, *area(rows, [4], [0])) for name, rows in scores_by_model.items()
    ]
    binary_aucs.sort(key=lambda row: (row[3] is None, -(row[3] or 0), row[0]))
    assert_schema_and_rows(
        evaluation.model_auc_ranking(spark, data_dir),
        "model_name STRING, n_positive BIGINT, n_negative BIGINT, auc DOUBLE, auc_rank INT",
        [(*row, rank) for rank, row in enumerate(binary_aucs, 1)],
    )
    assert_schema_and_rows(
        evaluation.auc_against_neutral(spark, data_dir),
        "model_name STRING, task STRING, n_upper BIGINT, n_lower BIGINT, auc DOUBLE",
        [
            (name, task, *area(scores_by_model[name], *TASKS[task]))
            for name in scores_by_model
            for task in TASKS
        ],
    )


@pytest.mark.parametrize(
    "folder, baseline", [("small_dir", "unigram"), ("awkward_dir", "tied")]
)
def test_auc_gain_over_baseline(spark, request, folder, baseline):
    data_dir = request.getfixturevalue(folder)
    max_scores = {
        name: {
            (row["post_id"], row["label"]): row["probability"]
            for row in sorted(rows, key=lambda row: row["probability"])
            if row["post_id"] is not None
        }
        for name, rows in read_scores_by_model(data_dir).items()
    }

    def compare_aucs(scores, baseline_scores):
        positives, negatives = (
            [key for key in scores if key in baseline_scores and key[1] == label]
            for label in (4, 0)
        )
        if not positives or not negatives:
            return len(positives), len(negatives), None, None, None, None
        concordance_matrices = [
            [[(p[a] > p[b]) + (p[a] == p[b]) / 2 for b in negatives] for a in positives]
            for p in (scores, baseline_scores)
        ]
        aucs = [
            sum(map(sum, matrix)) / (len(positives) * len(negatives))
            for matrix in concordance_matrices
        ]
        gains = [[a - b for a, b in zip(*rows)] for rows in zip(*concordance_matrices)]
        delong_components = [
            [sum(row) / len(row) for row in matrix] for matrix in (gains, zip(*gains))
        ]
        has_enough_samples = min(len(positives), len(negatives)) > 1
        std_error = (
            math.sqrt(
                sum(variance(values) / len(values) for values in delong_components)
            )
            if has_enough_samples
            else None
        )
        return len(positives), len(negatives), *aucs, aucs[0] - aucs[1], std_error

    assert_schema_and_rows(
        evaluation.model_gain_over_baseline(spark, data_dir, baseline),
        """model_name STRING, n_positive BIGINT, n_negative BIGINT, auc DOUBLE, baseline_auc DOUBLE,
        gain DOUBLE, std_error DOUBLE""",
        [
            (name, *compare_aucs(scores, max_scores[baseline]))
            for name, scores in max_scores.items()
            if name != baseline
        ],
    )


def test_confusion_matrix_and_threshold_sweep(spark, awkward_dir):
    def build_confusion_matrix(rows, low, high):
        predictions = (
            sum(row["probability"] > threshold / 100 for threshold in (low, high))
            for row in rows
        )
        counts = Counter(zip((row["label"] // 2 for row in rows), predictions))
        return [
            [counts[actual, predicted] for predicted in range(3)] for actual in range(3)
        ]

    def compute_metrics(matrix):
        true_positives = [matrix[n][n] for n in range(3)]
        denominators = [
            sum(row) + sum(column) for row, column in zip(matrix, zip(*matrix))
        ]
        macro_f1 = mean(
            2 * tp / denom if denom else 0.0
            for tp, denom in zip(true_positives, denominators)
        )
        return (
            sum(true_positives),
            2 * sum(true_positives) / sum(denominators),
            macro_f1,
        )

    scores_by_model = {
        name: rows for name, rows in read_scores_by_model(awkward_dir).items() if rows
    }
    assert_schema_and_rows(
        evaluation.confusion_matrix(spark, awkward_dir),
        """model_name STRING, true_label INT, as_negative BIGINT, as_neutral BIGINT,
        as_positive BIGINT, n_posts BIGINT""",
        [
            (name, label, *row, sum(row))
            for name in scores_by_model
            for label, row in enumerate(
                build_confusion_matrix(scores_by_model[name], 33, 66)
            )
        ],
    )
    sweeps = [
        [
            (
                name,
                *thresholds,
                *compute_metrics(build_confusion_matrix(rows, *thresholds)),
            )
            for thresholds in combinations(range(1, 100), 2)
        ]
        for name, rows in scores_by_model.items()
    ]
    schema = """model_name STRING, low_pct INT, high_pct INT, n_correct BIGINT, accuracy DOUBLE,
        macro_f1 DOUBLE"""
    assert_schema_and_rows(
        evaluation.threshold_sweep(spark, awkward_dir), schema, sum(sweeps, [])
    )
    best_rows = [max(sweep, key=lambda row: round(row[-1], 12)) for sweep in sweeps]
    assert_schema_and_rows(
        evaluation.best_thresholds(spark, awkward_dir), schema, best_rows
    )


def test_sentiment_time_series(spark, awkward_dir, timed):
    valid_posts = [post for post in timed if post["label"] in (0, 1, 2)]
    totals = Counter()
    expected = []
    minute_counts = plain.count_sentiments_by(
        valid_posts, lambda post: (post["session_id"], plain.minute(post))
    )
    for session_id, minute, n_posts, *label_counts in sorted(minute_counts):
        for label, n in enumerate(label_counts):
            totals[session_id, label] += n
            expected.append(
                (
                    session_id,
                    minute,
                    label,
                    n,
                    100 * n / n_posts,
                    totals[session_id, label],
                )
            )
    schema = """session_id STRING, minute_start TIMESTAMP, label INT, n_posts BIGINT,
        percent_of_minute DOUBLE, total_posts BIGINT"""
    assert_schema_and_rows(
        dashboard.sentiment_river(spark, awkward_dir), schema, expected
    )


def test_sentiment_time_series_by_view(spark, awkward_dir, timed):
    expected = [
        (view["view_id"], *row[:3], *(100 * n / row[2] for n in row[3:]))
        for view in table_rows(awkward_dir, "dashboard_views")
        for row in plain.count_sentiments_by(
            (post for post in timed if plain.passes(view, post)),
            lambda post: (post["session_id"], plain.minute(post)),
        )
    ]
    schema = """view_id BIGINT, session_id STRING, minute_start TIMESTAMP, n_posts BIGINT,
        percent_negative DOUBLE, percent_neutral DOUBLE, percent_positive DOUBLE"""
    assert_schema_and_rows(dashboard.view_river(spark, awkward_dir), schema, expected)


def test_geo_grid(spark, awkward_dir, posts):
    expected = [
        (
            *cell,
            *plain.counts(cell_posts),
            len({post["place_name"] for post in cell_posts} - {None}),
        )
        for cell, cell_posts in plain.group_by(
            filter(plain.cell, posts), plain.cell
        ).items()
    ]
    schema = f"cell_lon INT, cell_lat INT, {COUNTS_SCHEMA}, n_places BIGINT"
    assert_schema_and_rows(dashboard.geo_grid(spark, awkward_dir), schema, expected)


def test_keyword_and_hashtag_sentiment(spark, awkward_dir, posts, timed):
    mentions = [
        {**p, "word": w}
        for p in timed
        for w in plain.find_mentioned_keywords(awkward_dir, p["text"])
    ]
    assert_schema_and_rows(
        dashboard.keyword_sentiment(spark, awkward_dir),
        f"keyword STRING, hour_start TIMESTAMP, {COUNTS_SCHEMA}",
        plain.count_sentiments_by(
            mentions, lambda post: (post["word"], plain.hour(post))
        ),
    )
    exploded_posts = [
        {**post, "tag": tag}
        for post in posts
        for tag in {tag.lower() for tag in post["hashtags"] or [] if tag}
    ]
    posts_by_tag = plain.group_by(exploded_posts, lambda post: post["tag"])
    assert_schema_and_rows(
        dashboard.hashtag_sentiment(spark, awkward_dir),
        f"hashtag STRING, {COUNTS_SCHEMA}, first_seen TIMESTAMP, last_seen TIMESTAMP",
        [
            (tag, *plain.counts(tag_posts), *plain.get_time_range(tag_posts))
            for tag, tag_posts in posts_by_tag.items()
        ],
    )


def test_session_overview(spark, awkward_dir, posts):
    posts_by_session = plain.group_by(posts, lambda post: post["session_id"])
    # (distinct batches, replayed batches, logged posts), hand-counted from the edge-case batch log.
    batch_stats = {"20240309-220000": (3, 2, 14), "20240101-000000": (1, 0, 0)}
    overview = collect_rows(dashboard.session_overview(spark, awkward_dir))
    overview_by_session = {row.pop("session_id"): row for row in overview}
    assert overview_by_session.keys() == posts_by_session.keys() | batch_stats.keys()
    for session_id, row in overview_by_session.items():
        session_posts, stats, started_at = (
            posts_by_session.get(session_id, []),
            batch_stats.get(session_id, (0, 0, 0)),
            row.pop("started_at"),
        )
        n_stored = sum(post["text"] is not None for post in session_posts)
        assert (started_at and f"{started_at:%Y%m%d-%H%M%S}") == (
            session_id if session_id in batch_stats else None
        )
        assert list(row.values()) == [
            n_stored,
            *plain.get_time_range(session_posts),
            *stats,
            stats[2] - n_stored,
        ]
