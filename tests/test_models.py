"""Test boosted trees, early stopping and cross-validation with any learner."""

import random
import threading
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from clickforge.models.classifiers import Classifier
from clickforge.models.matrix import assemble_features, cached_for_training
from tests.support import Stopped, column, create_df, pairwise_auc


@pytest.fixture(scope="module")
def matrix(spark):
    """Yield a feature matrix where clicks depend on a missing or large ``signal``, not ``noise``."""
    rng, rows = random.Random(4), []
    for n in range(3000):
        signal = rng.choice([None, float("nan"), -1, 0, 1, 2, 3, 4])
        click_probability = {-1: 0.02, 0: 0.02, 1: 0.02, 2: 0.02, 3: 0.1, 4: 0.1}.get(
            signal, 0.25
        )
        label_and_fold = (
            (int(rng.random() < click_probability), n % 3) if n >= 100 else (None, None)
        )
        rows.append((n, *label_and_fold, signal, rng.random()))
    df = create_df(
        spark, "id int, label int, fold int, signal double, noise double", rows
    )
    features_df = assemble_features(df, ["signal", "noise"], ["id", "label", "fold"])
    with cached_for_training(features_df) as cached_df:
        yield cached_df


@pytest.mark.parametrize(
    "count, files, tasks", [(100, 5, 2), (240_000, 1, 5), (240_000, 7, 5)]
)
def test_training_partitions_scale_with_row_count_not_file_count(
    spark, count, files, tasks
):
    with cached_for_training(spark.range(count, numPartitions=files)) as cached_df:
        assert (cached_df.count(), cached_df.rdd.getNumPartitions()) == (count, tasks)


class SpyLearner:
    """A decision tree learner that records fitted folds and can simulate a failure in one fold."""

    def __init__(self, fatal_fold=None):
        self.learner = Classifier(
            DecisionTreeClassifier(labelCol="label", maxDepth=2, seed=1)
        )
        self.load = self.learner.load
        self.fatal_fold = fatal_fold
        self.folds = []

    def fit(self, train_df, validation_df):
        fold = validation_df.first().fold
        if fold == self.fatal_fold:
            raise Stopped
        assert train_df.filter(f"fold = {fold} OR label IS NULL").isEmpty()
        self.folds.append(fold)
        return self.learner.fit(train_df)
