"""Tests for session storage, sampling, filters and the dashboard refresh job."""

import math
import random
from collections import Counter
from dataclasses import asdict

import pytest
from pyspark.sql import functions as F

from moodwire.frames import create_small_dataframe
from moodwire.jobs.dashboard import open_session, refresh_dashboard
from moodwire.operators import sampling
from moodwire.operators.health import LATENCY_QUANTILES
from moodwire.operators.mentions import detect_negative_spikes
from moodwire.operators.sampling import attenuation_advice, sample_train_test
from moodwire.operators.selections import PostFilter, filter_posts, view_sentiment
from moodwire.plans import dashboard
from moodwire.sources.lists import read_cities
from moodwire.sources.sessions import BATCHES, POSTS, SessionStore
from moodwire.sources.tables import SCHEMAS, read_table, table_path
from tests import awkward, plain
from tests.rows import assert_same, collect_rows, table_rows


@pytest.fixture
def store(spark, awkward_dir, tmp_path):
    session_store = SessionStore(spark, str(tmp_path / "sessions"))
    session_store.write(POSTS, read_table(spark, awkward_dir, "session_posts"))
    session_store.write(BATCHES, read_table(spark, awkward_dir, "session_batches"))
    return session_store


def test_open_session_reads_one_partition_and_registers_view(spark, awkward_dir, store):
    posts_df = open_session(spark, store.root, "007", view="chosen")
    assert posts_df.inputFiles() and all(
        "/session=007/" in path for path in posts_df.inputFiles()
    )
    stored_posts = table_rows(awkward_dir, "session_posts")
    expected = [row for row in stored_posts if row["session_id"] == "007"]
    assert_same(spark.sql(f"SELECT {', '.join(expected[0])} FROM chosen"), expected)


def test_write_overwrites_only_matching_session(spark, awkward_dir, store):
    posts_df = read_table(spark, awkward_dir, "session_posts")
    store.write(POSTS, posts_df.filter("session_id = '007' AND label = 2"))
    expected_df = posts_df.filter("session_id <> '007' OR label = 2")
    assert_same(store.read(POSTS).select(posts_df.columns), expected_df)
    assert store.read(BATCHES).count() == len(
        table_rows(awkward_dir, "session_batches")
    )


def test_refresh_dashboard_is_idempotent(spark, awkward_dir, store, tmp_path):
    def refresh_and_collect():
        refresh_dashboard(spark, store.root, str(tmp_path))
        names = "timeline", "sentiment_totals", "geo_tags", "latency", "samples"
        return {
            name: collect_rows(spark.read.parquet(table_path(tmp_path, name)))
            for name in names
        }

    first = refresh_and_collect()
    second = refresh_and_collect()
    for name, rows in first.items():
        assert rows
        assert_same(second[name], rows)
    assert_same(
        first["sentiment_totals"], dashboard.sentiment_totals(spark, awkward_dir)
    )
    assert_same(first["geo_tags"], dashboard.geo_tag_sentiment(spark, awkward_dir))
    assert_same(first["latency"], dashboard.latency_series(spark, awkward_dir))
    assert_same(first["samples"], dashboard.classification_sample(spark, awkward_dir))


def test_view_sentiment_handles_thousands_of_views(spark, tiny_dir):
    posts = table_rows(tiny_dir, "session_posts")
    rng = random.Random(0)
    places = [post["place_name"] for post in posts if post["place_name"]]
    words = [word for post in posts for word in (post["text"] or "").split()]
    views = [
        {
            "view_id": n,
            "city": rng.choice([None, None, rng.choice(places).split(",")[0]]),
            "geo_tags": rng.sample(places, rng.choice([0, 0, 3])),
            "keyword": rng.choice([None, *rng.sample(words, 3)]),
        }
        for n in range(2_000)
    ]
    expected = [
        (
            view["view_id"],
            *plain.counts(post for post in posts if plain.passes(view, post)),
        )
        for view in views
    ]
    views_df = create_small_dataframe(
        spark, [list(view.values()) for view in views], SCHEMAS["dashboard_views"]
    )
    assert_same(
        view_sentiment(read_table(spark, tiny_dir, "session_posts"), views_df), expected
    )


def test_duplicate_posts_are_sampled_uniformly(spark, monkeypatch):
    rows = [("s", 1, "again" if n % 3 == 0 else f"post {n}") for n in range(900)]
    posts_df = create_small_dataframe(
        spark, rows, "session_id STRING, label INT, text STRING"
    )
    sampled = collect_rows(sampling.classification_sample(posts_df, shuffles=range(60)))
    assert (
        len(sampled) == 1_200
        and 340 < sum(row["text"] == "again" for row in sampled) < 460
    )
    monkeypatch.setattr(sampling, "_SPARE_TICKETS", -35)
    assert_same(
        sampling.classification_sample(posts_df.repartition(5), shuffles=range(60)),
        sampled,
    )


@pytest.mark.parametrize(
    "selection",
    [
        PostFilter(),
        PostFilter(city=" ", geo_tags=None, keyword=""),
        PostFilter(city="ØSTERBRAK\n", geo_tags=[]),
        PostFilter(geo_tags=[None, awkward.PLACES[1], ""], keyword="%"),
        PostFilter(city="marrowvale", geo_tags=["nowhere", "All"], keyword=" C++ "),
    ],
)
def test_filter_posts(spark, awkward_dir, selection):
    posts = table_rows(awkward_dir, "session_posts")
    expected = [post for post in posts if plain.passes(asdict(selection), post)]
    assert expected
    assert_same(
        filter_posts(read_table(spark, awkward_dir, "session_posts"), selection),
        expected,
    )


def test_read_cities_normalises_and_deduplicates(spark, tmp_path):
    (tmp_path / "cities.txt").write_text("Marrowvale\r\n\n Port Quillon \nMARROWVALE")
    cities_df = read_cities(spark, str(tmp_path / "cities.txt"))
    assert_same(cities_df, [["marrowvale"], ["port quillon"]])


def test_classification_sample(spark, data_dir):
    eligible = Counter(
        (post["session_id"], "-0+"[post["label"]], post["text"])
        for post in table_rows(data_dir, "session_posts")
        if post["text"] is not None and post["label"] in (0, 1, 2)
    )
    rows = collect_rows(dashboard.classification_sample(spark, data_dir))
    assert_same(dashboard.classification_sample(spark, data_dir), rows)
    for session_id, n_eligible in Counter(
        key[0] for key in eligible.elements()
    ).items():
        session_rows = [row for row in rows if row["session_id"] == session_id]
        samples = [
            [row for row in session_rows if row["shuffle"] == shuffle_id]
            for shuffle_id in (1, 2)
        ]
        for sample in samples:
            assert sorted(row["sample_no"] for row in sample) == list(
                range(1, min(n_eligible, 20) + 1)
            )
            assert (
                Counter((session_id, row["symbol"], row["text"]) for row in sample)
                <= eligible
            )
        assert Counter(row["text"] for row in samples[0]) != Counter(
            row["text"] for row in samples[1]
        )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_attenuated_totals(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    totals = Counter(post["label"] for post in table_rows(data_dir, "session_posts"))
    rows = collect_rows(dashboard.attenuated_totals(spark, data_dir))
    assert len(rows) == 48
    assert_same(dashboard.attenuated_totals(spark, data_dir), rows)
    sampled_counts = {(row["attenuation"], row["label"]): row["n_kept"] for row in rows}
    for row in rows:
        level = row["attenuation"]
        n = totals[row["label"]]
        assert row["n_all"] == n and row["estimate"] == row["n_kept"] * 2**level
        assert (
            row["n_kept"] <= sampled_counts[level - 1, row["label"]]
            if level
            else row["n_kept"] == n
        )
        assert (
            abs(row["n_kept"] - n / 2**level)
            <= 5 * math.sqrt(n / 2**level * (1 - 1 / 2**level)) + 2
        )


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    duplicates = [("20240309-220000", None, "again", None, None, None, None, 1)] * 4_000
    data_dir = awkward.write_folder(tmp_path, {"session_posts": duplicates})
    half_rate_row = (
        dashboard.attenuated_totals(spark, data_dir)
        .filter("attenuation = 1 AND label = 1")
        .first()
    )
    assert 1_800 < half_rate_row.n_kept < 2_200


def test_attenuation_advice(spark):
    peaks = [
        ("calm", 10),
        ("busy", 11),
        ("busy", 40),
        ("busier", 41),
        ("hopeless", 10 * 2**15 + 1),
    ]
    advice_df = attenuation_advice(
        create_small_dataframe(spark, peaks, "session_id STRING, n_posts BIGINT"), 10
    )
    expected = [("calm", 0, 0), ("busy", 2, 2), ("busier", 1, 3), ("hopeless", 1, None)]
    assert_same(advice_df.drop("peak_posts"), expected)


def test_only_significant_negative_spikes_trigger_alerts(spark):
    counts = [(100, 90), (100, 10), (1, 1), (100, 52), (100, 80)]
    rows = [
        ("brand", awkward.at(3_600 * hour), *pair) for hour, pair in enumerate(counts)
    ]
    schema = "keyword STRING, hour_start TIMESTAMP, n_posts BIGINT, n_negative BIGINT"
    alerts_df = detect_negative_spikes(
        create_small_dataframe(spark, rows, schema), false_discovery_rate=0.05
    )
    assert_same(alerts_df.select("negative_share", "usual_share"), [(0.8, 153 / 301)])


def test_stable_negative_rate_triggers_no_alerts(spark):
    rng = random.Random(0)
    rows = [
        (
            f"b{size}",
            awkward.at(3_600 * hour),
            size,
            sum(rng.random() < 0.3 for _ in range(size)),
        )
        for size in (1, 3, 10, 50, 400)
        for hour in range(200)
    ]
    schema = "keyword STRING, hour_start TIMESTAMP, n_posts BIGINT, n_negative BIGINT"
    assert detect_negative_spikes(
        create_small_dataframe(spark, rows, schema), false_discovery_rate=0.05
    ).isEmpty()


def test_train_test_split_downsamples_large_corpus(spark, small_dir):
    line_ids = [row["line_id"] for row in table_rows(small_dir, "train_posts")]
    scaled_hashes = {
        line_id: plain.bucket(line_id) * len(line_ids) for line_id in line_ids
    }
    expected = [
        (line_id, "train" if scaled_hash < 900 * 2**32 else "test")
        for line_id, scaled_hash in scaled_hashes.items()
        if scaled_hash < 1_000 * 2**32
    ]
    sampled_df = sample_train_test(
        read_table(spark, small_dir, "train_posts"), n_train=900, n_test=100
    )
    assert_same(sampled_df.select("line_id", "split"), expected)


def test_latency_quantiles(spark, data_dir):
    latencies_by_session = {}
    for row in collect_rows(
        dashboard.latency_series(spark, data_dir).filter(F.isnotnull("latency"))
    ):
        latencies_by_session.setdefault(row["session_id"], []).append(row["latency"])
    for row in collect_rows(dashboard.latency_quantiles(spark, data_dir)):
        values = latencies_by_session.pop(row["session_id"])
        assert (row["n_latencies"], row["max_latency"]) == (len(values), max(values))
        assert all(
            plain.is_quantile(row[name], q, values)
            for name, q in LATENCY_QUANTILES.items()
        )
    assert not latencies_by_session
