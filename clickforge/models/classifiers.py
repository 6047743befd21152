"""Additional learners: a generic MLlib classifier wrapper and categorical logistic regression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickforge.functions.sql import quoted
from clickforge.models.matrix import COPIES, FEATURES, PROBABILITY, TRAINING_PARTITIONS
from clickforge.models.store import ModelStore
from clickforge.runtime import checkpoint_dataframe

INDICATORS = "indicators"

_NO_VOCABULARY_LIMIT = 2**31 - 1


@dataclass(frozen=True)
class ClassifierModel:
    """A fitted MLlib pipeline whose last stage is a probabilistic classifier."""

    stages: PipelineModel
    report: Mapping[str, object] = field(default_factory=dict)

    def score(self, df: DataFrame, output_col: str = PROBABILITY) -> DataFrame:
        """Append the predicted probability of class 1 as ``output_col``."""
        probabilities = vector_to_array(self.stages.stages[-1].getProbabilityCol())
        scored_df = self.stages.transform(df)
        return scored_df.select(
            *map(quoted, df.columns), probabilities[1].alias(output_col)
        )

    def save(self, store: ModelStore) -> None:
        """Save the fitted pipeline and its training report to ``store``."""
        store.save(self.stages.write().session(store.spark).save, self.report)

    @classmethod
    def load(cls, store: ModelStore) -> "ClassifierModel":
        """Load the latest model from ``store``."""
        path, report = store.newest()
        return cls(PipelineModel.read().session(store.spark).load(path), report)


@dataclass(frozen=True)
class Classifier:
    """Learner that wraps any probabilistic MLlib classifier with preconfigured column names."""

    estimator: Estimator

    def fit(
        self, df: DataFrame, validation_df: DataFrame | None = None
    ) -> ClassifierModel:
        """Fit the estimator on ``df``; ``validation_df`` is ignored."""
        return ClassifierModel(Pipeline(stages=[self.estimator.copy()]).fit(df))

    def load(self, store: ModelStore) -> ClassifierModel:
        """Load a previously fitted model from ``store``."""
        return ClassifierModel.load(store)


def indicator_names(columns: Sequence[str]) -> Column:
    """Return the active one-hot indicators: a ``<column>=<value>`` token per non-null column."""
    tokens = (
        F.concat(F.lit(f"{column}="), F.col(column).cast("string"))
        for column in columns
    )
    return F.array_compact(F.array(*tokens))


@dataclass(frozen=True)
class IndicatorRegression:
    """Logistic regression on the unscaled one-hot ``indicators`` from :func:`indicator_names`.

    Minimises the total log loss plus ``penalty`` times the sum of squared weights (L2). The
    intercept is not regularised. Indicators not seen during training are ignored.
    """

    label: str
    penalty: float = 5.0
    most_iterations: int = 1000
    tolerance: float = 1e-9
    partitions: int = TRAINING_PARTITIONS

    def fit(
        self, df: DataFrame, validation_df: DataFrame | None = None
    ) -> ClassifierModel:
        """Fit the regression on ``df``; ``validation_df`` is ignored.

        Duplicates are aggregated into weighted rows to keep iterations fast as the data grows.
        """
        weight = F.sum(COPIES) if COPIES in df.columns else F.count("*")
        weighted_df = checkpoint_dataframe(
            df.groupBy(INDICATORS, self.label).agg(weight.alias("count"))
        )
        total_weight = weighted_df.agg(F.sum("count")).collect()[0][0]
        if not total_weight:
            raise ValueError("There are no labelled rows to fit on.")
        encoder = CountVectorizer(
            inputCol=INDICATORS,
            outputCol=FEATURES,
            binary=True,
            vocabSize=_NO_VOCABULARY_LIMIT,
        )
        regression = LogisticRegression(
            labelCol=self.label,
            weightCol="count",
            # Rescale because MLlib averages the loss and halves the L2 penalty.
            regParam=2 * self.penalty / total_weight,
            standardization=False,
            maxIter=self.most_iterations,
            tol=self.tolerance,
        )
        train_df = weighted_df.repartition(self.partitions)
        model = Pipeline(stages=[encoder, regression]).fit(train_df)
        iterations = model.stages[-1].summary.totalIterations
        report = {
            "iterations": iterations,
            "converged": iterations < self.most_iterations,
        }
        return ClassifierModel(model, report)

    def load(self, store: ModelStore) -> ClassifierModel:
        """Load a previously fitted model from ``store``."""
        return ClassifierModel.load(store)
