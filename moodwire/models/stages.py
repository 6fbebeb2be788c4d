"""The steps of a model that need no fitting. They work on tables and streams, and save as usual."""

from __future__ import annotations

from typing import TypeVar

import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.functions.labels import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    logistic,
    probability_to_sentiment,
)
from moodwire.functions.stemming import stem_tokens
from moodwire.functions.tokens import tokenize
from moodwire.functions.vectors import Vocabulary, bag_of_terms

Found = TypeVar("Found")


def find_stage(model: PipelineModel, kind: type[Found]) -> Found:
    """The first stage of a model that is of the given class."""
    for stage in model.stages:
        if isinstance(stage, kind):
            return stage
    raise ValueError(f"The model has no {kind.__name__}")


def param(name: str, doc: str) -> Param:
    """Declare a parameter in the body of a stage's class."""
    return Param(Params._dummy(), name, doc)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that takes its parameters as keywords and is saved as those parameters."""

    DEFAULTS: dict[str, object] = {}

    def __init__(self, **params):
        super().__init__()
        self._setDefault(**self.DEFAULTS)
        self.setParams(**params)

    def setParams(self, **params):
        return self._set(**params)


class FittedStage(Stage):
    """A stage whose fitted values are saved as a Parquet table beside its other parameters."""

    def to_table(self) -> pa.Table:
        """The fitted values, in rows whose order matters."""
        raise NotImplementedError

    def restore(self, table: pa.Table) -> None:
        raise NotImplementedError

    def write(self) -> DefaultParamsWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableReader(cls)


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        table = self.instance.to_table()
        values = {
            key.name: value for key, value in self.instance.extractParamMap().items()
        }
        others = {
            name: value
            for name, value in values.items()
            if name not in table.column_names
        }
        self.saveMetadata(self.instance, path, self.sparkSession, paramMap=others)
        numbered = table.append_column(
            "position", pa.array(range(len(table)), pa.int64())
        )
        self.sparkSession.createDataFrame(numbered).coalesce(1).write.parquet(
            f"{path}/data"
        )


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> FittedStage:
        stage = super().load(path)
        stage.restore(
            self.sparkSession.read.parquet(f"{path}/data").toArrow().sort_by("position")
        )
        return stage


class ColumnStage(Stage, Transformer, HasInputCol, HasOutputCol):
    """A stage that derives one column from another."""

    def setInputCol(self, name: str):
        return self._set(inputCol=name)

    def setOutputCol(self, name: str):
        return self._set(outputCol=name)


class PostTokenizer(ColumnStage):
    """Splits text into lower-case tokens, keeping links, handles, tags and emoticons whole."""

    DEFAULTS = {"inputCol": "text", "outputCol": "tokens"}

    def _transform(self, posts: DataFrame) -> DataFrame:
        return posts.withColumn(
            self.getOutputCol(), tokenize(F.col(self.getInputCol()))
        )


class StopWordFilter(ColumnStage):
    """Drops the tokens that equal a stop word; the others keep their order and repeats."""

    stopWords = param("stopWords", "the lower-case words to drop")

    def _transform(self, posts: DataFrame) -> DataFrame:
        words = self.getOrDefault(self.stopWords)
        kept = F.filter(self.getInputCol(), lambda token: ~token.isin(words))
        return posts.withColumn(self.getOutputCol(), kept)


class PorterStemmer(ColumnStage):
    """Replaces each token by its Porter stem."""

    def _transform(self, posts: DataFrame) -> DataFrame:
        return posts.withColumn(
            self.getOutputCol(), stem_tokens(F.col(self.getInputCol()))
        )


class TermScorer(FittedStage, ColumnStage):
    """A linear model given as one weight per term. Adds `n_known` and the log odds of a post.

    The log odds are the intercept plus the sum, or with `averaged` the mean, of the weights of all
    occurrences of known terms. Infinite weights of both signs cancel.
    """

    DEFAULTS = {
        "inputCol": "terms",
        "outputCol": "log_odds",
        "intercept": 0.0,
        "averaged": False,
    }

    terms = param("terms", "the known terms")
    weights = param("weights", "the weight of each term")
    intercept = param("intercept", "the log odds of a post without known terms")
    averaged = param(
        "averaged", "whether weights are divided by the number of known occurrences"
    )

    def to_table(self) -> pa.Table:
        values = {
            key.name: self.getOrDefault(key) for key in (self.terms, self.weights)
        }
        return pa.table(
            values, schema=pa.schema({"terms": pa.string(), "weights": pa.float64()})
        )

    def restore(self, table: pa.Table) -> None:
        self.setParams(**table.select(["terms", "weights"]).to_pydict())

    def _transform(self, posts: DataFrame) -> DataFrame:
        known = Vocabulary(
            self.getOrDefault(self.terms), self.getOrDefault(self.weights)
        )
        sums = bag_of_terms(F.col(self.getInputCol()), known, "n_known", "weight_sum")
        evidence = F.col("term_sums.weight_sum")
        n_known = F.col("term_sums.n_known")
        if self.getOrDefault(self.averaged):
            evidence = evidence / F.greatest(n_known, F.lit(1))
        log_odds = F.nanvl(evidence + self.getOrDefault(self.intercept), F.lit(0.0))
        scores = {"n_known": n_known, self.getOutputCol(): log_odds}
        return posts.withColumn("term_sums", sums).withColumns(scores).drop("term_sums")


class SentimentLabeler(ColumnStage):
    """The last step of a model. Adds the `probability` of being positive and a three-class label.

    Its input is a vector of two class probabilities, or log odds.
    """

    DEFAULTS = {
        "outputCol": "sentiment",
        "low": DEFAULT_THRESHOLDS.low,
        "high": DEFAULT_THRESHOLDS.high,
    }

    low = param("low", "the highest probability of a negative post")
    high = param("high", "the highest probability of a neutral post")

    @property
    def thresholds(self) -> Thresholds:
        return Thresholds(self.getOrDefault(self.low), self.getOrDefault(self.high))

    def _transform(self, posts: DataFrame) -> DataFrame:
        score = F.col(self.getInputCol())
        is_vector = isinstance(posts.schema[self.getInputCol()].dataType, VectorUDT)
        probability = vector_to_array(score)[1] if is_vector else logistic(score)
        sentiment = probability_to_sentiment(F.col("probability"), self.thresholds)
        scored = posts.withColumn("probability", probability)
        return scored.withColumn(self.getOutputCol(), sentiment)
