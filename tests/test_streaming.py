"""Check that streaming results match a full recomputation, regardless of batching or restarts."""

import math
import re
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from statistics import mean

import pytest
from pyspark.errors import StreamingQueryException

from moodwire.frames import create_small_dataframe
from moodwire.jobs import streams as jobs
from moodwire.jobs.training import discover_subjects
from moodwire.models.store import label_posts
from moodwire.plans import streams
from moodwire.plans.inputs import load_saved_model
from moodwire.sources import files
from moodwire.sources.lines import kafka_lines, kafka_options, stream_lines
from moodwire.sources.sessions import BATCHES, QUARANTINE, SessionStore
from moodwire.sources.tables import read_table, table_path
from moodwire.sources.wire import parse_wire_messages
from moodwire.streaming import live_table, reports
from moodwire.streaming.closed_minutes import _is_closed, read_open_minutes
from moodwire.streaming.live_table import LiveTable, read_live_table
from moodwire.streaming.running import append_to_table, await_queries
from moodwire.streaming.scoring import ScoringSession, score_lines
from tests import awkward, plain
from tests.plain import to_epoch_seconds
from tests.rows import assert_same, collect_rows, table_rows

GRACE_PERIOD = timedelta(seconds=600)


def read_timestamped_messages(data_dir):
    return [
        message for message in plain.wire_messages(data_dir) if message["event_time"]
    ]


def is_timely(message):
    event_time = message["event_time"]
    return (
        event_time is not None
        and event_time <= message["received_at"] <= event_time + GRACE_PERIOD
    )


def closed_minutes(data_dir):
    on_time = list(filter(is_timely, plain.wire_messages(data_dir)))
    cutoff = (
        max(message["event_time"] for message in on_time)
        - GRACE_PERIOD
        - timedelta(minutes=1)
    )
    closed = [message for message in on_time if plain.minute(message) <= cutoff]
    return plain.count_sentiments_by(closed, lambda message: (plain.minute(message),))


def count_by_hour_and_place(posts):
    def key(post):
        return plain.hour(post), post["place_name"]

    latest_times = {
        key(post): post["event_time"]
        for post in sorted(posts, key=lambda p: p["event_time"])
    }
    return [
        (*row, latest_times[row[:2]]) for row in plain.count_sentiments_by(posts, key)
    ]


def deliver_in_batches(input_dir, table, n_batches):
    """Write a table's edge-case lines in arrival order, yielding cumulative IDs after each batch."""
    lines = sorted(awkward.TABLES[table], key=lambda line: line[1])
    batch_size = math.ceil(len(lines) / n_batches)
    for i in range(n_batches):
        awkward.write_table(
            f"{input_dir}/{i}.parquet", table, lines[i * batch_size :][:batch_size]
        )
        yield {line[0] for line in lines[: (i + 1) * batch_size]}


def test_scored_session(spark, data_dir):
    fields = "line_id created_at text hashtags place_name lon lat label".split()
    expected = [
        (
            *map(message.get, fields),
            to_epoch_seconds(message["event_time"]),
            message["event_time"],
        )
        for message in plain.wire_messages(data_dir)
    ]
    assert_same(streams.stream_score_session(spark, data_dir), expected)


def test_restart(spark, data_dir):
    ((n_posts, *label_counts),) = plain.count_sentiments_by(
        plain.wire_messages(data_dir), lambda message: ()
    )
    earliest = min(
        to_epoch_seconds(message["event_time"])
        for message in read_timestamped_messages(data_dir)
    )
    expected = [(n_posts, n_posts, *label_counts, n_posts, earliest, 0)]
    assert_same(streams.stream_score_restart(spark, data_dir), expected)


def test_written_but_uncommitted_batch_is_replayed(spark, awkward_dir, tmp_path):
    input_dir = str(tmp_path / "inbox.parquet")
    batch_ids = []
    list(deliver_in_batches(input_dir, "wire_lines", 3))
    scored = score_lines(
        stream_lines(spark, input_dir, per_batch=1),
        load_saved_model(spark, awkward_dir),
    )
    store = SessionStore(spark, str(tmp_path / "sessions"))

    def crash_once(batch_id):
        batch_ids.append(batch_id)
        if batch_ids == [0, 1]:
            raise OSError("made-up crash")

    session = ScoringSession(scored, store)
    with pytest.raises(StreamingQueryException):
        await_queries(session.start(after_batch=crash_once))
    await_queries(
        ScoringSession(scored, store, session.session_id).start(after_batch=crash_once)
    )

    assert batch_ids == [0, 1, 1, 2]
    assert store.session_ids() == [session.session_id]
    assert re.fullmatch(r"\d{8}-\d{6}", session.session_id)
    posts = collect_rows(session.read())
    batch_log = collect_rows(session.read(BATCHES))
    assert len(posts) == len(plain.wire_messages(awkward_dir)) and len(batch_log) == 3
    for entry in batch_log:
        times = [
            post["created_at_unix"]
            for post in posts
            if post["batch_id"] == entry["batch_id"]
        ]
        assert entry["n_posts"] == len(times)
        assert entry["created_at_unix"] == min(filter(None, times))
        assert (
            entry["latency"]
            == to_epoch_seconds(entry["written_at"]) - entry["created_at_unix"]
        )
    stored_ids = {post["line_id"] for post in posts}
    lines = awkward.TABLES["wire_lines"]
    rejected = [
        (n, line)
        for n, _, line in lines
        if n not in stored_ids and (line or "").strip()
    ]
    assert_same(session.read(QUARANTINE).select("line_id", "line"), rejected)


def test_feed_to_sentiment(spark, data_dir):
    posts = [post for post in plain.read_feed_messages(data_dir) if post["event_time"]]
    expected = plain.count_sentiments_by(posts, lambda post: (plain.minute(post),))
    assert_same(streams.feed_to_sentiment(spark, data_dir), expected)


@pytest.mark.parametrize("attenuation", [0, 3])
def test_attenuation_samples_by_line_id(spark, data_dir, attenuation):
    expected = [
        (message["line_id"], message["event_time"], message["label"])
        for message in plain.wire_messages(data_dir)
        if plain.bucket(message["line_id"]) < 2 ** (32 - attenuation)
    ]
    assert_same(streams.stream_attenuated(spark, data_dir, attenuation), expected)


def test_rate_limit(spark, data_dir):
    rows = collect_rows(streams.stream_rate_limited(spark, data_dir))
    expected = [
        (message["line_id"], message["label"])
        for message in plain.wire_messages(data_dir)
    ]
    assert_same([(row["line_id"], row["label"]) for row in rows], expected)
    limit = math.ceil(len(table_rows(data_dir, "wire_lines")) / 4)
    assert max(Counter(row["batch_id"] for row in rows).values()) <= limit


def test_max_lines_is_enforced_for_large_files_and_across_restarts(
    spark, awkward_dir, tmp_path
):
    input_dir = tmp_path / "inbox"
    model = table_path(awkward_dir, "model_terms")
    input_dir.mkdir()
    options = {
        "sessions": str(tmp_path / "sessions"),
        "session_id": "limited",
        "raw_feed": True,
    }
    for name, n_lines in {"first": 25, "second": 7}.items():
        (input_dir / name).write_text(f"{awkward.make_feed_line()}\n" * n_lines)
        posts = collect_rows(
            jobs.score_stream(spark, str(input_dir), model, max_lines=10, **options)
        )
    assert len({post["line_id"] for post in posts}) == 32
    assert sorted(Counter(post["batch_id"] for post in posts).values()) == [
        5,
        7,
        10,
        10,
    ]
    with pytest.raises(ValueError, match="at least one line"):
        jobs.score_stream(spark, str(input_dir), model, max_lines=0, **options)


def test_queue_stream_feeds_scorer_and_stops_when_scorer_fails(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def crash(session, batch, batch_id):
        raise OSError(f"made-up crash at {batch.count()} lines")

    monkeypatch.setattr(ScoringSession, "_store_batch", crash)
    feed = tmp_path / "feed.json"
    model = table_path(awkward_dir, "model_terms")
    feed.write_text(f"{awkward.make_feed_line()}\n" * 20)
    options = {"raw_feed": True, "max_lines": 10, "interval": "1 second"}
    with pytest.raises(StreamingQueryException, match="at 10 lines"):
        jobs.score_stream(
            spark, str(feed), model, str(tmp_path / "sessions"), **options
        )
    assert not spark.streams.active


def test_city_monitor(spark, data_dir):
    cities = {
        plain.normalize_text(row["line"]) for row in table_rows(data_dir, "city_names")
    } - {""}
    posts = [
        {**post, "city": plain.normalize_text((post["place_name"] or "").split(",")[0])}
        for post in read_timestamped_messages(data_dir)
    ]
    monitored = [post for post in posts if post["city"] in cities]
    expected = plain.count_sentiments_by(
        monitored, lambda post: (post["city"], plain.minute(post))
    )
    assert_same(streams.stream_city_monitor(spark, data_dir), expected)


def test_sentiment_percentages_by_view_and_minute(spark, data_dir):
    matching_posts = [
        {**post, "view_id": view["view_id"]}
        for post in read_timestamped_messages(data_dir)
        for view in table_rows(data_dir, "dashboard_views")
        if plain.passes(view, post)
    ]
    counts = plain.count_sentiments_by(
        matching_posts, lambda post: (post["view_id"], plain.minute(post))
    )
    expected = [(*row[:3], *(100 * n / row[2] for n in row[3:])) for row in counts]
    assert_same(streams.stream_view_river(spark, data_dir), expected)


def test_report_upsert(spark, data_dir):
    expected = count_by_hour_and_place(read_timestamped_messages(data_dir))
    assert_same(streams.stream_report_upsert(spark, data_dir), expected)


def test_live_table_is_correct_after_restarts_and_replays(spark, awkward_dir, tmp_path):
    input_dir = str(tmp_path / "inbox.parquet")
    model = load_saved_model(spark, awkward_dir)
    posts = read_timestamped_messages(awkward_dir)
    for line_ids in deliver_in_batches(input_dir, "wire_lines", 3):
        stream = label_posts(parse_wire_messages(stream_lines(spark, input_dir)), model)
        table = LiveTable(reports.geo_tags(), stream, str(tmp_path))
        await_queries(table.start())
        expected = count_by_hour_and_place(
            [post for post in posts if post["line_id"] in line_ids]
        )
        assert_same(spark.sql("SELECT * FROM live_geo_tags"), expected)
    replay_df = label_posts(
        parse_wire_messages(read_table(spark, awkward_dir, "wire_lines")), model
    )
    for batch_id in (2, 0):
        table.merge(replay_df, batch_id)
        assert_same(table.read(), count_by_hour_and_place(posts))


def test_crash_during_live_table_commit_loses_no_data(
    spark, awkward_dir, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "inbox.parquet")
    model = load_saved_model(spark, awkward_dir)
    batches = deliver_in_batches(input_dir, "wire_lines", 2)
    next(batches)
    stream = label_posts(parse_wire_messages(stream_lines(spark, input_dir)), model)
    table = LiveTable(reports.geo_tags(), stream, str(tmp_path))
    await_queries(table.start())
    snapshot_df = table.read()
    snapshot_rows = collect_rows(snapshot_df)

    next(batches)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(files, "publish_text")
        await_queries(table.start())
    assert_same(read_live_table(spark, str(tmp_path), "live_geo_tags"), snapshot_rows)
    await_queries(table.start())
    assert_same(
        table.read(), count_by_hour_and_place(read_timestamped_messages(awkward_dir))
    )
    assert_same(snapshot_df.select("*"), snapshot_rows)


def test_live_table_rewrites_only_affected_hours_and_deletes_old_versions(
    spark, tmp_path, monkeypatch
):
    def make_posts(*hours):
        return create_small_dataframe(
            spark, [[awkward.at(3_600 * n)] for n in hours], "event_time TIMESTAMP"
        )

    monkeypatch.setattr(live_table, "RETAINED_VERSIONS", 1)
    table = LiveTable(
        replace(reports.activity(), name="tidy"), make_posts(), str(tmp_path)
    )
    for batch_id, hours in enumerate([(0, 1), (1,), (), (1,)]):
        table.merge(make_posts(*hours), batch_id)
    assert_same(table.read().select("n_posts", "total_posts"), [(1, 1), (3, 4)])
    first, last = sorted((tmp_path / "tidy/rows").iterdir())
    assert [spark.read.parquet(str(folder)).count() for folder in (first, last)] == [
        2,
        1,
    ]


def test_live_map(spark, data_dir):
    geotagged = filter(plain.cell, plain.wire_messages(data_dir))
    markers = plain.group_by(
        geotagged, lambda post: (*plain.cell(post), post["place_name"])
    )
    expected = [
        (*key, *(mean(post[axis] for post in posts) for axis in ("lon", "lat")))
        + (*plain.counts(posts), plain.get_time_range(posts)[1])
        for key, posts in markers.items()
    ]
    assert_same(streams.stream_live_map(spark, data_dir), expected)


def get_expected_reply_queue(data_dir):
    queue = {}
    for post in sorted(
        plain.read_feed_messages(data_dir), key=lambda post: -post["line_id"]
    ):
        details = [post[name] for name in ("user_name", "event_time", "text")]
        for keyword in plain.find_mentioned_keywords(data_dir, post["text"]):
            if post["post_id"] is not None and post["label"] == 0:
                queue[keyword, post["post_id"]] = (
                    *details,
                    plain.score(data_dir, post["text"])[1],
                )
    return [(*key, *details) for key, details in queue.items()]


def test_reply_queue(spark, data_dir):
    assert get_expected_reply_queue(data_dir)
    assert_same(
        streams.stream_reply_queue(spark, data_dir), get_expected_reply_queue(data_dir)
    )


def test_raw_feed_stream_updates_all_live_tables_across_restart(
    spark, awkward_dir, tmp_path
):
    names = "model_terms", "stop_words", "dashboard_views", "session_posts"
    model, stop_words, views, posts_path = (
        table_path(awkward_dir, name) for name in names
    )
    input_dir, output, subjects = (
        str(tmp_path / name) for name in ("inbox.parquet", "live", "lda")
    )
    discover_subjects(spark, posts_path, subjects, stop_words, n_subjects=2, n_passes=2)
    for _ in deliver_in_batches(input_dir, "feed_lines", 2):
        options = {"views": views, "subjects": subjects, "raw_feed": True}
        jobs.keep_reports_live(spark, input_dir, model, output, stop_words, **options)
    assert_same(spark.table("live_reply_queue"), get_expected_reply_queue(awkward_dir))
    n_timestamped = sum(
        post["event_time"] is not None for post in plain.read_feed_messages(awkward_dir)
    )
    for name, n_posts in {
        "activity": n_timestamped,
        "subjects": n_timestamped,
        "map": 4,
    }.items():
        assert_same(spark.sql(f"SELECT sum(n_posts) FROM live_{name}"), [[n_posts]])


def test_live_dashboard(spark, data_dir):
    posts = plain.read_feed_messages(data_dir)
    by_city = plain.group_by(
        posts, lambda p: plain.normalize_text((p["place_name"] or "").split(",")[0])
    )
    cities = {
        plain.normalize_text(row["line"]) for row in table_rows(data_dir, "city_names")
    } - {""}
    views = table_rows(data_dir, "dashboard_views")
    panels = {
        "total": {"all": posts},
        "minute": plain.group_by(
            posts, lambda p: p["event_time"] and f"{p['event_time']:%F %R}"
        ),
        "geo_tag": plain.group_by(posts, lambda post: post["place_name"]),
        "city": {city: by_city.get(city, []) for city in cities},
        "view": {
            str(v["view_id"]): [p for p in posts if plain.passes(v, p)] for v in views
        },
    }
    expected = [
        (panel, item, *plain.counts(item_posts))
        for panel, items in panels.items()
        for item, item_posts in items.items()
        if item is not None
    ]
    assert_same(streams.live_dashboard(spark, data_dir), expected)
    latencies = spark.sql("SELECT count(*), max(posts_so_far) FROM live_latency")
    assert_same(latencies, [(3, len(posts))])
    sample = spark.table("live_sample_1").collect()
    assert [row.sample_no for row in sample] == list(range(1, 21))
    eligible = Counter(("-0+"[post["label"]], post["text"]) for post in posts)
    assert Counter((row.symbol, row.text) for row in sample) <= eligible


def test_closed_minutes(spark, data_dir):
    assert_same(
        streams.stream_closed_minutes(spark, data_dir), closed_minutes(data_dir)
    )


def test_closed_minutes_are_append_only(spark, awkward_dir, tmp_path):
    input_dir = str(tmp_path / "inbox.parquet")
    published = [[]]
    model, stop_words = (
        table_path(awkward_dir, name) for name in ("model_terms", "stop_words")
    )
    for _ in deliver_in_batches(input_dir, "wire_lines", 4):
        minutes = collect_rows(
            jobs.publish_closed_minutes(
                spark, input_dir, model, str(tmp_path), stop_words
            )
        )
        assert all(row in minutes for row in published[-1])
        published.append(minutes)
    assert 0 < len(published[-2]) < len(published[-1])
    assert_same(published[-1], closed_minutes(awkward_dir))
    rejected_ids = [
        [row["line_id"]]
        for row in plain.wire_messages(awkward_dir)
        if not is_timely(row)
    ]
    assert_same(
        spark.read.parquet(table_path(tmp_path, "untimely")).select("line_id"),
        rejected_ids,
    )


def test_out_of_order_files_lose_no_messages(spark, awkward_dir, tmp_path):
    input_dir = str(tmp_path / "inbox.parquet")
    output = str(tmp_path)
    for part in range(3):
        lines = awkward.TABLES["wire_lines"][part::3]
        awkward.write_table(f"{input_dir}/{part}.parquet", "wire_lines", lines)
    model = table_path(awkward_dir, "model_terms")
    closed_df = jobs.publish_closed_minutes(
        spark, input_dir, model, output, per_batch=1
    )
    minutes = collect_rows(closed_df) + collect_rows(
        read_open_minutes(spark, output, batch_id=2)
    )
    reject_reasons = [
        row.reason
        for row in spark.read.parquet(table_path(output, "untimely")).collect()
    ]
    assert "overtaken" in reject_reasons and len(
        {row["minute_start"] for row in minutes}
    ) == len(minutes)
    n_counted = sum(row["n_posts"] for row in minutes)
    assert n_counted + len(reject_reasons) == len(plain.wire_messages(awkward_dir))


def test_minute_aggregation_uses_multiple_partitions(
    spark, awkward_dir, tmp_path, monkeypatch
):
    n_tasks = []

    def spy_is_closed(minute, minutes, grace_seconds):
        if minutes.is_cached:
            n_tasks.append(minutes.rdd.getNumPartitions())
        return _is_closed(minute, minutes, grace_seconds)

    monkeypatch.setattr("moodwire.streaming.closed_minutes._is_closed", spy_is_closed)
    lines, model = (
        table_path(awkward_dir, name) for name in ("wire_lines", "model_terms")
    )
    assert not jobs.publish_closed_minutes(spark, lines, model, str(tmp_path)).isEmpty()
    assert min(n_tasks) > 1


def test_identical_lines_without_post_id_are_not_deduplicated(spark, tmp_path):
    for name, n_copies in {"a": 5, "b": 5, "c": 25_000}.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "feed.json").write_text(
            f"{awkward.make_feed_line(id=None)}\n" * n_copies
        )
    source = f"{tmp_path}/?/feed.json"
    output = str(tmp_path / "output")
    assert jobs.deduplicate_feed(spark, source, output).count() == 25_010
    await_queries(append_to_table(stream_lines(spark, source), output, "lines", None))
    lines = spark.read.parquet(table_path(output, "lines"))
    assert lines.select("line_id").distinct().count() == 25_010


@pytest.mark.parametrize("remember_for", [None, "2 days"])
def test_deduplicates_across_restarts(spark, tmp_path, remember_for):
    input_dir = str(tmp_path / "inbox.parquet")
    null_id_line = awkward.make_feed_line(id=None)
    for run in range(2):
        lines = [
            awkward.make_feed_line(id=1, run=run),
            awkward.make_feed_line(id=2 + run),
            null_id_line,
        ] * 2
        rows = [
            (10 * run + n, awkward.at(run * 9_000), line)
            for n, line in enumerate(lines)
        ]
        awkward.write_table(f"{input_dir}/{run}.parquet", "feed_lines", rows)
        posts = jobs.deduplicate_feed(
            spark, input_dir, str(tmp_path), remember_for=remember_for
        )
    assert Counter(row["post_id"] for row in collect_rows(posts)) == {
        1: 1,
        2: 1,
        3: 1,
        None: 4,
    }


def test_streams_preserve_session_config(spark, tiny_dir):
    original_conf = dict(spark.conf.getAll)
    streams.stream_dedup_feed(spark, tiny_dir)
    assert spark.conf.getAll == original_conf and not spark.streams.active


@pytest.mark.parametrize(
    "query, expected",
    [
        (streams.stream_score_restart, [(0, 0, 0, 0, 0, 0, None, 0)]),
        (streams.feed_to_sentiment, []),
        (streams.stream_rate_limited, []),
        (streams.stream_report_upsert, []),
        (streams.stream_view_river, []),
        (streams.stream_closed_minutes, []),
        (streams.stream_reply_queue, []),
        (streams.live_dashboard, [("total", "all", 0, 0, 0, 0)]),
    ],
)
def test_streams_handle_empty_input(spark, empty_dir, query, expected):
    assert_same(query(spark, empty_dir), expected)
    assert spark.getActiveSession() is spark


def test_kafka_url_parsing_and_record_conversion(spark):
    assert kafka_options("kafka://one:9092,two:9092/posts", per_batch=500) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "posts",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    records = [
        (partition, offset, awkward.START, b"{}")
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    schema = "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"
    lines = collect_rows(kafka_lines(create_small_dataframe(spark, records, schema)))
    assert len({line["line_id"] for line in lines}) == 4 and lines[0]["line"] == "{}"
