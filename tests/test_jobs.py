"""End-to-end tests that run the jobs on local files through the CLI."""

import gzip
import json

import pytest
from pyspark.errors import AnalysisException

from moodwire.cli import JOBS, main
from moodwire.functions.labels import DEFAULT_THRESHOLDS
from moodwire.models.store import load_model, get_thresholds
from moodwire.plans import dashboard, intake
from moodwire.sources.lines import read_lines
from moodwire.sources.sessions import POSTS, SessionStore
from moodwire.sources.wire import MESSAGE_COLUMNS, parse_wire_messages
from tests.rows import assert_same, collect_rows, table_rows


def run(command, **options):
    argv = ["--show", "3", command]
    for name, value in options.items():
        flag = "--" + name.replace("_", "-")
        argv += [flag] if value is True else [flag, str(value)]
    main(argv)


@pytest.fixture(scope="module")
def files(tiny_dir, tmp_path_factory):
    """Return a directory with the recorded feed as gzipped text and the corpus as two CSV files."""
    input_dir = tmp_path_factory.mktemp("files")
    for subdir in ("feed", "corpus"):
        (input_dir / subdir).mkdir()
    feed = "\n".join(row["line"] or "" for row in table_rows(tiny_dir, "feed_lines"))
    (input_dir / "feed" / "hour.json.gz").write_bytes(gzip.compress(feed.encode()))
    for name in ("training.csv", "test.csv"):
        rows = [
            row
            for row in table_rows(tiny_dir, "corpus_lines")
            if row["file_name"] == name
        ]
        (input_dir / "corpus" / name).write_text(
            "\n".join(row["line"] or "" for row in rows)
        )
    return input_dir


def test_wire_format_round_trip(spark, data_dir):
    expected = collect_rows(intake.flatten_feed(spark, data_dir))
    wire_df = intake.emit_wire_json(spark, data_dir)
    lines = collect_rows(wire_df)
    assert not any(set("\r\n") & set(line["json_line"]) for line in lines)
    assert_same(
        [{"id": line["line_id"], **json.loads(line["json_line"])} for line in lines],
        expected,
    )
    parsed_df = parse_wire_messages(wire_df.withColumnRenamed("json_line", "line"))
    assert_same(parsed_df.select("line_id", *MESSAGE_COLUMNS), expected)


def test_text_file_ingestion_matches_table_ingestion(spark, tiny_dir, files, tmp_path):
    run("flatten-feed", feed=files / "feed", output=tmp_path / "feed")
    run("emit-wire-lines", feed=files / "feed", output=tmp_path / "feed")
    run("load-corpus", corpus=files / "corpus", output=tmp_path / "corpus")
    expected_df = intake.flatten_feed(spark, tiny_dir).select(MESSAGE_COLUMNS)
    for name in ("messages", "wire"):
        output_df = read_lines(spark, str(tmp_path / "feed" / name))
        assert_same(parse_wire_messages(output_df).select(MESSAGE_COLUMNS), expected_df)
    for path, query in [
        ("feed/quarantine.parquet", intake.feed_quarantine),
        ("corpus/quarantine.parquet", intake.corpus_rejects),
        ("corpus/corpus.parquet", intake.load_labelled_csv),
    ]:
        dfs = spark.read.parquet(str(tmp_path / path)), query(spark, tiny_dir)
        assert_same(*(df.drop("line_id", "received_at") for df in dfs))


def test_end_to_end_from_training_to_dashboard(
    spark, tiny_dir, files, tmp_path, capsys
):
    model_dir = tmp_path / "model"
    sessions_dir = tmp_path / "sessions"
    reports_dir = tmp_path / "reports"
    run("train-model", corpus=files / "corpus", model=model_dir, low=0.5, high=0.5)
    run("export-terms", model=model_dir, output=tmp_path)
    run(
        "evaluate-model",
        corpus=files / "corpus/test.csv",
        model=model_dir,
        output=reports_dir,
    )
    for _ in range(2):
        feed_options = {"source": files / "feed", "raw_feed": True}
        run(
            "score-stream",
            **feed_options,
            model=model_dir,
            sessions=sessions_dir,
            session_id="demo",
        )
    run("refresh-dashboard", sessions=sessions_dir, reports=reports_dir)

    n_messages = intake.flatten_feed(spark, tiny_dir).count()
    totals_df = spark.read.parquet(str(reports_dir / "sentiment_totals.parquet"))
    assert_same(
        totals_df.select("session_id", "n_posts", "n_neutral"),
        [("demo", n_messages, 0)],
    )
    assert SessionStore(spark, str(sessions_dir)).read(POSTS).count() == n_messages

    run(
        "discover-subjects",
        posts=sessions_dir,
        model=tmp_path / "subjects",
        n_subjects=2,
    )
    capsys.readouterr()
    run(
        "find-posts",
        sessions=sessions_dir,
        subjects=1,
        subject_model=tmp_path / "subjects",
    )
    assert capsys.readouterr().out.count("demo") == 3


def test_jobs_do_not_overwrite_existing_output(spark, files, tmp_path):
    with pytest.raises(FileExistsError):
        run("train-model", corpus=files / "corpus", model=files / "feed")
    (tmp_path / "messages").mkdir()
    with pytest.raises(AnalysisException, match="already exists"):
        run("flatten-feed", feed=files / "feed", output=tmp_path)


def test_tune_and_compare_models_on_csv_files(spark, files, tmp_path):
    corpora = {
        "training": files / "corpus/training.csv",
        "test": files / "corpus/test.csv",
    }
    run("tune-model", **corpora, model=tmp_path / "tuned", recipe="naive_bayes")
    run("compare-models", **corpora, output=tmp_path, recipes="naive_bayes")
    leaderboard_df = spark.read.parquet(str(tmp_path / "leaderboard.parquet"))
    assert_same(leaderboard_df.select("model_name", "auc_rank"), [("naive_bayes", 1)])
    for name in ("tuned", "model"):
        assert (
            get_thresholds(load_model(spark, str(tmp_path / name)))
            == DEFAULT_THRESHOLDS
        )


def test_run_query_by_name(spark, tiny_dir, tmp_path):
    output_path = str(tmp_path / "totals")
    main(
        [
            "--save",
            output_path,
            "run-query",
            "--name",
            "sentiment_totals",
            "--data-dir",
            tiny_dir,
        ]
    )
    assert_same(
        spark.read.parquet(output_path), dashboard.sentiment_totals(spark, tiny_dir)
    )
    with pytest.raises(ValueError, match="Unknown query"):
        run("run-query", name="nothing", data_dir=tiny_dir)


def test_live_reports_from_text_files(spark, tiny_dir, files, tmp_path):
    run("emit-wire-lines", feed=files / "feed", output=tmp_path)
    (tmp_path / "cities.txt").write_text("Marrowvale\n")
    (tmp_path / "views.json").write_text('{"view_id": 1, "city": "Marrowvale"}\n')
    run(
        "keep-reports-live",
        source=tmp_path / "wire",
        model=f"{tiny_dir}/model_terms.parquet",
        output=tmp_path / "live",
        cities=tmp_path / "cities.txt",
        views=tmp_path / "views.json",
    )
    names = "activity", "geo_tags", "cities", "views"
    totals = {
        name: spark.sql(f"SELECT sum(n_posts) FROM live_{name}").first()[0]
        for name in names
    }
    assert (
        totals["activity"]
        == totals["geo_tags"]
        > totals["cities"]
        == totals["views"]
        > 0
    )


@pytest.mark.parametrize("job", JOBS)
def test_command_help_includes_docstring_summary(job, capsys):
    with pytest.raises(SystemExit):
        main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.splitlines()[0] in capsys.readouterr().out
