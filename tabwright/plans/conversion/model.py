"""The purchase model: gradient-boosted trees and the training statistics needed for scoring."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabwright import filesystem
from tabwright.models.boosting import BoostedTrees, score_probability, train_binary_gbt
from tabwright.operators.encoding import assemble_features
from tabwright.plans.conversion.features import (
    STREAMING_FEATURES,
    MODEL_FEATURES,
    TrainingLog,
    TrainingStatistics,
)
from tabwright.plans.conversion.log import GENDER, is_purchase
from tabwright.sources.delimited import SCORE
from tabwright.sources.stored import VersionedOutput

_TREES_FILE = "trees.json"
_MANIFEST_FILE = "manifest.json"
_ARTIFACTS = (*TrainingStatistics.TABLES, _TREES_FILE)


class IncompleteModelError(RuntimeError):
    """A saved model was only partially written, or has a missing or modified artifact."""


def build_feature_matrix(
    rows: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Assemble the features. Only gender is categorical; ids are treated as numeric."""
    return assemble_features(rows, features, categorical=[GENDER])


def build_labelled_matrix(
    rows: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Add ``label`` (1 for a purchase, 0 otherwise) and apply :func:`build_feature_matrix`."""
    return build_feature_matrix(
        rows.withColumn("label", is_purchase().cast("int")), features
    )


def fit_trees(
    rows: DataFrame, features: Sequence[str] = MODEL_FEATURES, side_by_side: int = 1
) -> BoostedTrees:
    """Fit boosted trees on a training feature table. ``side_by_side`` is the number of concurrent fits."""
    matrix = build_labelled_matrix(rows, features)
    return train_binary_gbt(
        matrix, "label", side_by_side=side_by_side, id_cols=["instance_id"]
    )


def score_features(trees: BoostedTrees, rows: DataFrame) -> DataFrame:
    """Add ``predicted_score`` to rows with precomputed features."""
    return score_probability(
        trees, build_feature_matrix(rows, trees.names), SCORE
    ).select(*rows.columns, SCORE)


@dataclass(frozen=True)
class PurchaseModel:
    """The training statistics and fitted trees needed to score raw impressions."""

    statistics: TrainingStatistics
    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        log: TrainingLog,
        features: Sequence[str] = MODEL_FEATURES,
        point_in_time: bool = False,
        side_by_side: int = 1,
    ) -> "PurchaseModel":
        """Train on all cleaned rows of a prepared log."""
        statistics = log.statistics().computed_once()
        rows = log.features(point_in_time, statistics)
        return cls(statistics, fit_trees(rows, features, side_by_side))

    def score(self, new_log: DataFrame) -> DataFrame:
        """Add the features and the purchase probability to every new impression."""
        if self.scores_on_arrival():
            return score_features(
                self.trees, self.statistics.with_arrival_features(new_log)
            )
        return score_features(self.trees, self.statistics.transform(new_log))

    def scores_on_arrival(self) -> bool:
        """Return whether a row's score is independent of the other rows in its batch."""
        return set(self.trees.names) <= set(STREAMING_FEATURES)

    def save(self, folder: str) -> None:
        """Save the model as the current version in ``folder``, with a manifest of artifact sizes.

        The previous version stays current until the save commits. An interrupted save can be retried.
        """
        spark = self.statistics.purchases.sparkSession
        with VersionedOutput(spark, folder).new_commit() as version:
            self.statistics.write_tables(version)
            filesystem.write_text(
                spark, f"{version}/{_TREES_FILE}", self.trees.to_json()
            )
            manifest = {
                "tz": self.statistics.tz,
                "sizes": _get_artifact_sizes(spark, version),
            }
            filesystem.write_text(
                spark, f"{version}/{_MANIFEST_FILE}", json.dumps(manifest)
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PurchaseModel":
        """Load a saved model without the training log. Raise :class:`IncompleteModelError` if incomplete."""
        versions = VersionedOutput(spark, folder)
        version = versions.current() if versions.commits() else None
        if not version or not filesystem.size_in_bytes(
            spark, f"{version}/{_MANIFEST_FILE}"
        ):
            raise IncompleteModelError(f"{folder} has no finished save with a manifest")
        manifest = json.loads(
            filesystem.read_text(spark, f"{version}/{_MANIFEST_FILE}")
        )
        sizes = _get_artifact_sizes(spark, version)
        mismatched = [
            artifact
            for artifact in _ARTIFACTS
            if sizes[artifact] != manifest["sizes"][artifact]
        ]
        if mismatched:
            raise IncompleteModelError(
                f"missing or changed in {version}: {', '.join(mismatched)}"
            )
        trees = BoostedTrees.from_json(
            filesystem.read_text(spark, f"{version}/{_TREES_FILE}")
        )
        return cls(
            TrainingStatistics.read_tables(spark, version, manifest["tz"]), trees
        )


def _get_artifact_sizes(spark: SparkSession, folder: str) -> dict[str, int | None]:
    return {
        artifact: filesystem.size_in_bytes(spark, f"{folder}/{artifact}")
        for artifact in _ARTIFACTS
    }
