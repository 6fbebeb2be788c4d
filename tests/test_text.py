"""Tests for text preprocessing and feature extraction."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, CountVectorizerModel, Normalizer

from moodwire.frames import create_small_dataframe
from moodwire.functions.stemming import STEP_2, STEP_3, STEP_4, stem_word
from moodwire.functions.vectors import MAX_VOCABULARY_SIZE
from moodwire.models import features
from moodwire.models.stages import PostTokenizer
from moodwire.operators import vocabulary as counting
from moodwire.operators.vocabulary import rank_terms
from moodwire.plans import text
from moodwire.sources.lists import read_stop_words
from moodwire.sources.tables import read_table
from tests import plain
from tests.rows import assert_same, collect_rows, table_rows

KNOWN_STEMS = """
    caresses caress, ponies poni, feed feed, agreed agre, plastered plaster, bled bled, sing sing,
    motoring motor, conflated conflat, troubled troubl, sized size, hopping hop, falling fall,
    fizzed fizz, filing file, happy happi, sky sky, today todai, this thi, dying dy, skies ski,
    possibly possibli, apology apologi, generalization gener, relational relat, rational ration,
    replacement replac, adoption adopt, opinion opinion, controlling control, roll roll, as as,
    can't can't, #games #games, cafés cafés
"""
SUFFIXES = [*STEP_2, *STEP_3, *STEP_4, *"s ed ing eed y e".split() * 6]


def posts(data_dir, table="train_posts"):
    return [(row["line_id"], row["text"]) for row in table_rows(data_dir, table)]


def fit_unigram_vocabulary(data_dir):
    return plain.vocabulary(
        [plain.terms(data_dir, post) for _, post in posts(data_dir)]
    )


@pytest.mark.parametrize(
    "word, stem", [pair.split() for pair in KNOWN_STEMS.split(",")]
)
def test_known_stems(word, stem):
    assert stem_word(word) == stem


@settings(max_examples=3_000, deadline=None, derandomize=True, database=None)
@given(
    st.text("aeiybltszw", max_size=6), st.lists(st.sampled_from(SUFFIXES), max_size=3)
)
def test_stemmer_matches_porter_reference(root, suffixes):
    word = root + "".join(suffixes)
    assert stem_word(word) == plain.stem(word)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True))
def test_tokenizer_on_random_text(spark, rng):
    characters = "aZéß'-@#_19.,:;=()dP<3 \t\n\u00a0\u0301\u200b\x1f\x85\u0664²İΣ😀"
    fragments = [*characters, "http://", "https://"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1_000)]
    df = create_small_dataframe(spark, [[post] for post in texts], "text STRING")
    assert_same(
        PostTokenizer().transform(df), [(post, plain.tokens(post)) for post in texts]
    )


def test_stem_dictionary(spark, data_dir):
    counts = Counter(
        token for _, post in posts(data_dir) for token in plain.tokens(post)
    )
    expected = [(token, plain.stem(token), n) for token, n in counts.items()]
    assert_same(text.stem_dictionary(spark, data_dir), expected)


def test_clean_terms(spark, data_dir):
    expected = [
        (line_id, plain.terms(data_dir, post)) for line_id, post in posts(data_dir)
    ]
    assert_same(text.clean_terms(spark, data_dir), expected)


def test_post_ngrams(spark, data_dir):
    stems = [(line_id, plain.stems(post)) for line_id, post in posts(data_dir)]
    expected = [
        (line_id, plain.ngrams(s, 2), plain.ngrams(s, 3)) for line_id, s in stems
    ]
    assert_same(text.post_ngrams(spark, data_dir), expected)


def test_unigram_vocabulary(spark, data_dir):
    expected = [
        (term, *entry) for term, entry in fit_unigram_vocabulary(data_dir).items()
    ]
    assert_same(text.unigram_vocabulary(spark, data_dir), expected)


def test_ngram_vocabulary(spark, data_dir):
    documents = [plain.stems(post) for _, post in posts(data_dir)]
    vocabs = {
        n: plain.vocabulary([plain.ngrams(stems, n) for stems in documents])
        for n in (2, 3)
    }
    expected = [
        (n, ngram, *entry) for n in vocabs for ngram, entry in vocabs[n].items()
    ]
    assert_same(text.ngram_vocabulary(spark, data_dir), expected)


def test_trigrams_with_rare_bigrams_are_pruned_before_shuffle(
    spark, small_dir, monkeypatch
):
    shuffled_rows = []
    count_terms = counting._count_terms

    def spy_count_terms(*args):
        counts_df = count_terms(*args)
        shuffled_rows.extend(
            collect_rows(counts_df.filter("block = 'trigrams'").dropna())
        )
        return counts_df

    monkeypatch.setattr(counting, "_count_terms", spy_count_terms)
    text.ngram_vocabulary(spark, small_dir)
    documents = [plain.stems(post) for _, post in posts(small_dir)]
    bigram_vocab = set(
        plain.vocabulary([plain.ngrams(stems, 2) for stems in documents])
    )
    trigrams = {ngram for stems in documents for ngram in plain.ngrams(stems, 3)}
    candidates = [
        t for t in trigrams if bigram_vocab.issuperset(plain.ngrams(t.split(" "), 2))
    ]
    assert len(shuffled_rows) == len(candidates) < len(trigrams)


@pytest.mark.parametrize(
    "size, n_copies, n_passes",
    [(1, 3, 2), (2, 3, 3), (2, 5, 3), (3, 5, 3), (100, 3, 2)],
    ids=["clear lead", "rare bigrams", "tie", "too few", "all bigrams fit"],
)
def test_trigram_pruning_preserves_vocabularies(
    spark, monkeypatch, size, n_copies, n_passes
):
    # Synthetic posts. The two-word posts outrank the bigrams of "a b c" in the vocabulary.
    texts = [f"#x{n} #y{n}" for n in range(40)] * 5 + ["a b c"] * n_copies
    texts += ["p q r"] * n_copies + ["p q", "q r"] * 9 + ["no no no no no"] * 3
    texts += [None, None, "", "alone", "ha " * 50]
    corpus_df = create_small_dataframe(spark, [[post] for post in texts], "text STRING")
    ngrams_df = features.apply_steps(features.stem_steps(2, 3), corpus_df)
    calls, count_terms = [], counting._count_terms
    monkeypatch.setattr(
        counting, "_count_terms", lambda *args: calls.append(1) or count_terms(*args)
    )
    annotated_df = counting.with_bigram_metadata(ngrams_df, "trigrams", "bigrams")
    ranked_df = rank_terms(annotated_df, {"bigrams": size, "trigrams": size})

    expected = []
    for block, n in {"bigrams": 2, "trigrams": 3}.items():
        vocab = plain.vocabulary(
            [plain.ngrams(plain.stems(post), n) for post in texts], size
        )
        expected += [(block, ngram, *entry) for ngram, entry in vocab.items()]
    columns = "block", "term", "term_index", "n_occurrences", "n_posts", "idf"
    assert_same(ranked_df.select(*columns), expected)
    assert len(calls) == n_passes


@pytest.mark.parametrize("partitions", [1, 7])
def test_tie_breaking_at_vocabulary_limit_is_partition_independent(
    spark, small_dir, partitions
):
    terms_df = text.clean_terms(spark, small_dir).repartition(partitions)
    expected = [
        (term, entry[0]) for term, entry in fit_unigram_vocabulary(small_dir).items()
    ][:1_500]
    assert_same(
        rank_terms(terms_df, {"terms": 1_500}).select("term", "term_index"), expected
    )


def test_rejects_vocabulary_too_large_to_broadcast(spark, tiny_dir):
    with pytest.raises(ValueError, match="Vocabulary sizes"):
        rank_terms(
            text.clean_terms(spark, tiny_dir), {"terms": MAX_VOCABULARY_SIZE + 1}
        )


def bags(data_dir, table):
    vocab = fit_unigram_vocabulary(data_dir)
    for line_id, post in posts(data_dir, table):
        terms = plain.terms(data_dir, post)
        yield line_id, plain.bag(terms, vocab), sum(term not in vocab for term in terms)


def test_term_counts(spark, data_dir):
    expected = [
        (line_id, [entry[0] for entry in bag], [entry[2] for entry in bag], n_unknown)
        for line_id, bag, n_unknown in bags(data_dir, "train_posts")
    ]
    assert_same(text.term_counts(spark, data_dir), expected)


def test_tfidf_features(spark, data_dir):
    expected = [
        (line_id, term, tf, tfidf)
        for line_id, bag, _ in bags(data_dir, "train_posts")
        for _, term, _, tf, tfidf in bag
    ]
    assert_same(text.tfidf_features(spark, data_dir), expected)


def test_apply_fitted_features(spark, data_dir):
    expected = [
        (line_id, [entry[0] for entry in bag], [entry[4] for entry in bag], n_unknown)
        for line_id, bag, n_unknown in bags(data_dir, "test_posts")
    ]
    assert_same(text.apply_fitted_features(spark, data_dir), expected)


def test_combined_features(spark, data_dir):
    ids, texts = zip(*posts(data_dir))
    blocks = [
        ("unigram", [plain.unigrams(data_dir, post) for post in texts], 15_000),
        ("trigram", [plain.ngrams(plain.stems(post), 3) for post in texts], 5_000),
    ]
    expected, offset = [], 0
    for block, documents, size in blocks:
        vocab = plain.vocabulary(documents, size)
        for line_id, document in zip(ids, documents):
            for index, term, *_, weight in plain.bag(document, vocab):
                expected.append((line_id, offset + index, block, term, weight))
        offset += len(vocab)
    assert_same(text.combined_features(spark, data_dir), expected)

    corpus_df = read_table(spark, data_dir, "train_posts")
    model = (
        features.combined_features(sorted(plain.stop_list(data_dir)))
        .pipeline()
        .fit(corpus_df)
    )
    vectors = model.transform(corpus_df).select("line_id", "features").collect()
    actual = [
        (key, *entry)
        for key, v in vectors
        for entry in zip(v.indices.tolist(), v.values)
    ]
    assert_same(
        actual, [(line_id, index, weight) for line_id, index, _, _, weight in expected]
    )


def test_vectors_match_builtin_spark_ml_stages(spark, tiny_dir):
    corpus_df = read_table(spark, tiny_dir, "train_posts")
    model = features.unigram_features(read_stop_words(spark)).pipeline().fit(corpus_df)
    (vocab,) = model.stages[-1].vocabularies
    stages = [
        CountVectorizerModel.from_vocabulary(vocab.terms, "terms", "counts"),
        Normalizer(p=1.0, inputCol="counts", outputCol="shares"),
        IDF(inputCol="shares", outputCol="expected"),
    ]
    features_df = model.transform(corpus_df)
    for row in (
        Pipeline(stages=stages).fit(features_df).transform(features_df).collect()
    ):
        assert row.features.toArray() == pytest.approx(row.expected.toArray())


def test_saved_text_pipeline_supports_streaming(spark, awkward_dir, tmp_path):
    stages = features.term_steps(sorted(plain.stop_list(awkward_dir)))
    PipelineModel(stages).save(str(tmp_path / "steps"))
    reader = spark.readStream.schema("line_id BIGINT, text STRING")
    stream_df = reader.parquet(awkward_dir, pathGlobFilter="train_posts.parquet")
    terms_df = (
        PipelineModel.load(str(tmp_path / "steps"))
        .transform(stream_df)
        .select("line_id", "terms")
    )
    writer = terms_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer.trigger(availableNow=True).start(str(tmp_path / "terms")).awaitTermination()
    assert_same(
        spark.read.parquet(str(tmp_path / "terms")),
        text.clean_terms(spark, awkward_dir),
    )


@pytest.mark.parametrize(
    "query",
    [
        text.stem_dictionary,
        text.ngram_vocabulary,
        text.tfidf_features,
        text.combined_features,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == []


def test_reads_builtin_and_custom_stop_words(spark, tmp_path):
    built_in = read_stop_words(spark)
    assert len(built_in) == 211 and {"the", "should've", "ain"} <= set(built_in)
    (tmp_path / "stop.txt").write_text("The\r\n\n of \nthe\n")
    assert read_stop_words(spark, str(tmp_path / "stop.txt")) == ["of", "the"]
