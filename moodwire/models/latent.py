"""Latent semantic analysis: project sparse term vectors onto standardised principal components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.functions.sparse import SparseRows, to_dense_vectors, to_list_array
from moodwire.models.passes import cached_for_sums
from moodwire.models.stages import FittedStage, Stage, param
from moodwire.models.vectorizer import FEATURES
from moodwire.operators.components import Components, principal_components

COORDINATES = "coordinates"
DEFAULT_COMPONENTS = 250

# Each task returns a full block of direction vectors, regardless of its row count.
_TASK_OVERHEAD_BYTES = 2 * 1024**2


class _ProjectionParams(Stage, HasInputCol, HasOutputCol):
    DEFAULTS = {"inputCol": FEATURES, "outputCol": COORDINATES}


class LatentSpaceModel(FittedStage, _ProjectionParams, Model):
    """Maps a sparse vector x to the dense vector `x @ weights - shift`."""

    def __init__(
        self,
        weights: np.ndarray | None = None,
        shift: np.ndarray | None = None,
        **params,
    ):
        super().__init__(**params)
        self.weights, self.shift = weights, shift

    def resized(self, count: int) -> LatentSpaceModel:
        """Return a copy truncated or zero-padded to exactly `count` output dimensions."""
        n_padding = max(count - len(self.shift), 0)
        resized = self.copy()
        resized.weights = np.pad(self.weights[:, :count], ((0, 0), (0, n_padding)))
        resized.shift = np.pad(self.shift[:count], (0, n_padding))
        return resized

    def to_table(self) -> pa.Table:
        return pa.table({"shift": self.shift, "weights": to_list_array(self.weights.T)})

    def restore(self, table: pa.Table) -> None:
        self.shift = table["shift"].to_numpy()
        self.weights = np.stack(table["weights"].to_numpy(), axis=1)

    def _transform(self, posts: DataFrame) -> DataFrame:
        weights = posts.sparkSession.sparkContext.broadcast(
            np.ascontiguousarray(self.weights)
        )
        shift = self.shift

        @F.arrow_udf(VectorUDT())
        def project_vectors(vectors: pa.Array) -> pa.Array:
            return to_dense_vectors(
                SparseRows.from_vectors(vectors).times(weights.value) - shift
            )

        output_col = self.getOutputCol()
        metadata = {"ml_attr": {"num_attrs": len(shift)}}
        coordinates = project_vectors(self.getInputCol()).alias(
            output_col, metadata=metadata
        )
        return posts.drop(output_col).select("*", coordinates)


class LatentSpace(_ProjectionParams, Estimator):
    """Fits up to `k` principal components and scales each to mean 0 and standard deviation 1."""

    DEFAULTS = {**_ProjectionParams.DEFAULTS, "k": DEFAULT_COMPONENTS}

    k = param("k", "the number of components; those without variance are left out")

    def components(self, posts: DataFrame) -> Components:
        input_col = self.getInputCol()
        with cached_for_sums(posts.select(input_col), _TASK_OVERHEAD_BYTES) as vectors:
            return principal_components(vectors, input_col, self.getOrDefault(self.k))

    def _fit(self, posts: DataFrame) -> LatentSpaceModel:
        pca = self.components(posts)
        has_variance = pca.variances > 0
        weights = pca.axes[:, has_variance] / np.sqrt(pca.variances[has_variance])
        column_params = {
            "inputCol": self.getInputCol(),
            "outputCol": self.getOutputCol(),
        }
        return LatentSpaceModel(weights, pca.mean @ weights, **column_params)
