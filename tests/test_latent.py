"""Tests comparing PCA results with an exact decomposition of the dense matrix."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from moodwire.models import latent, passes
from moodwire.operators import components
from moodwire.operators.components import principal_components
from moodwire.plans import text
from tests import plain
from tests.rows import collect_rows, table_rows


@pytest.fixture(scope="module", params=["tiny_dir", "awkward_dir"])
def corpus(request):
    """Return the data directory, centred post vectors sorted by line_id, and exact variances."""
    data_dir = request.getfixturevalue(request.param)
    rows = sorted(table_rows(data_dir, "train_posts"), key=lambda row: row["line_id"])
    unigrams = dense([plain.unigrams(data_dir, row["text"]) for row in rows], 10_000)
    matrix = np.hstack(
        [unigrams, dense([plain.stems(row["text"]) for row in rows], 5_000)]
    )
    return data_dir, matrix - matrix.mean(axis=0), compute_exact_variances(matrix)


def dense(documents, vocab_size):
    vocabulary = plain.vocabulary(documents, vocab_size)
    matrix = np.zeros((len(documents), len(vocabulary)))
    for row, document in enumerate(documents):
        for index, *_, tfidf in plain.bag(document, vocabulary):
            matrix[row, index] = tfidf
    return matrix


def compute_exact_variances(matrix):
    return np.linalg.eigvalsh(np.cov(matrix.T))[::-1]


def fit_principal_components(spark, matrix, n_components):
    rows = [
        (Vectors.sparse(len(row), np.flatnonzero(row), row[row != 0]),)
        for row in matrix
    ]
    return principal_components(spark.createDataFrame(rows, ["x"]), "x", n_components)


def test_explained_variance(spark, corpus):
    data_dir, _, exact_variances = corpus
    rows = collect_rows(text.lsa_explained_variance(spark, data_dir))
    assert [row["component"] for row in rows] == list(
        range(1, len(exact_variances[:250]) + 1)
    )
    assert [row["variance"] for row in rows] == pytest.approx(
        exact_variances[:250], rel=2e-3, abs=1e-9
    )
    variance_ratios = [row["variance"] / exact_variances.sum() for row in rows]
    assert [row["explained_share"] for row in rows] == pytest.approx(variance_ratios)


def test_lsa_features_are_standardised_and_explain_variance(spark, corpus):
    data_dir, centred, exact_variances = corpus
    rows = sorted(
        collect_rows(text.lsa_features(spark, data_dir)), key=lambda row: row["line_id"]
    )
    features = np.array([row["features"] for row in rows])
    n_components = min(250, np.count_nonzero(exact_variances > 1e-9))
    assert features.shape == (len(centred), n_components)
    assert np.abs(features.mean(axis=0)).max() < 1e-6
    assert np.abs(np.cov(features.T) - np.eye(n_components)).max() < 1e-6
    explained_variance = ((centred.T @ features / (len(centred) - 1)) ** 2).sum()
    assert explained_variance == pytest.approx(
        exact_variances[:n_components].sum(), rel=1e-3
    )


@pytest.mark.parametrize("basis_columns", [700, 150])
def test_finds_component_spanning_many_low_variance_features(
    spark, monkeypatch, basis_columns
):
    monkeypatch.setattr(components, "MAX_BASIS_CELLS", 700 * basis_columns)
    rng = np.random.default_rng(1)
    matrix = np.zeros((900, 700))
    matrix[:, :400] = (rng.random((900, 400)) < 0.02) * np.linspace(2, 1, 400)
    matrix[::3, 400:] = 0.05
    pca = fit_principal_components(spark, matrix, 20)
    assert pca.variances == pytest.approx(
        compute_exact_variances(matrix)[:20], rel=5e-3
    )


def test_components_beyond_matrix_rank_have_zero_variance(spark):
    rng = np.random.default_rng(2)
    distinct_rows = rng.random((12, 1_500)) * (rng.random((12, 1_500)) < 0.3)
    matrix = distinct_rows[[0] * 40 + list(range(12)) * 5]
    pca = fit_principal_components(spark, matrix, 50)
    assert pca.variances[:11] == pytest.approx(
        compute_exact_variances(matrix)[:11], rel=1e-4
    )
    assert not pca.variances[11:].any()


def test_identical_rows_have_zero_variance(spark):
    pca = fit_principal_components(spark, np.tile([0.0, 0.7, 0.1], (9, 1)), 5)
    assert pca.variances.tolist() == [0, 0, 0]


def test_rejects_block_too_large_to_broadcast(spark):
    wide_df = spark.createDataFrame([(Vectors.sparse(200_000, [1], [1.0]),)], ["x"])
    with pytest.raises(ValueError, match="too many"):
        principal_components(wide_df, "x", 250)


@pytest.mark.parametrize("is_even", [True, False])
def test_uses_one_partition_per_core_and_shuffles_only_skewed_input(
    spark, monkeypatch, is_even
):
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.range(300 * n_cores, numPartitions=3 * n_cores if is_even else 1)
    monkeypatch.setattr(latent, "_TASK_OVERHEAD_BYTES", 1)
    monkeypatch.setattr(
        latent,
        "principal_components",
        lambda input_df, *_: input_df.rdd.glom().collect(),
    )
    partitions = latent.LatentSpace(inputCol="id").components(df)
    assert len(partitions) == n_cores
    assert sorted(row.id for partition in partitions for row in partition) == list(
        range(300 * n_cores)
    )
    if is_even:
        assert (
            sum(len({row.id // 100 for row in partition}) for partition in partitions)
            == 3 * n_cores
        )
