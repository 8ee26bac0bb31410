"""Classify each window's fault type, using maintenance crew reports as training labels."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunsieve import files, workspace
from sunsieve.learning.window_features import (
    DEVIATIONS,
    plant_baselines,
    with_deviations,
)
from sunsieve.operators.coverage import with_first_report_fault_type
from sunsieve.operators.rules import NO_ANOMALY
from sunsieve.operators.windows import WINDOW_KEY

FEATURES = [*DEVIATIONS, "avg_ghi", "avg_module_temp_c"]
_WINDOWS_PER_TASK = 100_000


def with_actual_type(windows: DataFrame, reports: DataFrame) -> DataFrame:
    """Label each window with the fault type of the first report that covers it, or ``none``."""
    labelled = with_first_report_fault_type(windows, reports).withColumnRenamed(
        "fault_type", "actual_type"
    )
    return labelled.fillna({"actual_type": NO_ANOMALY})


@dataclass(frozen=True)
class FaultClassifier:
    """A random forest trained on each window's deviations from its plant's ``baselines``.

    ``forest`` is ``None`` if the training data contained no faults.
    """

    baselines: DataFrame
    forest: PipelineModel | None

    @classmethod
    def fit(
        cls, labelled: DataFrame, num_trees: int = 20, seed: int = 0
    ) -> FaultClassifier:
        """Train on window features labelled with ``actual_type``."""
        baselines = workspace.checkpoint_dataframe(plant_baselines(labelled))
        return cls(baselines, _fit_forest(labelled, baselines, num_trees, seed))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FaultClassifier:
        """Load a classifier written by :meth:`save`."""
        has_forest = files.glob(spark, f"{path}/forest")
        return cls(
            spark.read.parquet(f"{path}/baselines"),
            PipelineModel.load(f"{path}/forest") if has_forest else None,
        )

    def save(self, path: str) -> None:
        """Write the classifier to a new directory."""
        self.baselines.write.parquet(f"{path}/baselines")
        if self.forest is not None:
            self.forest.save(f"{path}/forest")

    def predict(self, windows: DataFrame) -> DataFrame:
        """Add ``predicted_type`` and ``fault_probability``, the probability of any fault.

        Plants not seen in training use their own medians as baselines.
        """
        if self.forest is None:
            predictions = windows.withColumns(
                {"named": F.lit(NO_ANOMALY), "healthy": F.lit(1.0)}
            )
        else:
            unseen_baselines = plant_baselines(
                windows.join(self.baselines, "plant_id", "left_anti")
            )
            features = _with_features(
                windows, self.baselines.unionByName(unseen_baselines)
            )
            no_fault_prob = vector_to_array("probability")[0]
            predictions = self.forest.transform(features).withColumn(
                "healthy", no_fault_prob
            )
        return predictions.selectExpr(
            *windows.columns,
            "named AS predicted_type",
            "1 - healthy AS fault_probability",
        )


def _fit_forest(
    labelled: DataFrame, baselines: DataFrame, num_trees: int, seed: int
) -> PipelineModel | None:
    label_counts = dict(labelled.groupBy("actual_type").count().collect())
    labels = [NO_ANOMALY, *sorted(label_counts.keys() - {NO_ANOMALY})]
    if len(labels) == 1:
        return None
    # The forest samples rows by position, so partition and sort by key for deterministic training.
    num_partitions = max(2, math.ceil(sum(label_counts.values()) / _WINDOWS_PER_TASK))
    partitioned = (
        _with_features(labelled, baselines)
        .repartition(num_partitions, *WINDOW_KEY)
        .sortWithinPartitions(*WINDOW_KEY)
    )
    indexed = StringIndexerModel.from_labels(labels, "actual_type", "label").transform(
        partitioned
    )
    estimator = RandomForestClassifier(
        numTrees=num_trees, maxDepth=6, maxBins=128, seed=seed
    )
    forest = estimator.fit(
        workspace.checkpoint_dataframe(indexed.select("features", "label"))
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="named", labels=labels
    )
    return PipelineModel([forest, label_converter])


def _with_features(windows: DataFrame, baselines: DataFrame) -> DataFrame:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return assembler.transform(with_deviations(windows, baselines))
