"""A common interface for the four diagnosis model families."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from tabwright import filesystem
from tabwright.models.boosting import train_multiclass_gbt, train_stochastic_gbt
from tabwright.models.forest import Forest, train_random_forest
from tabwright.models.logistic import train_logistic
from tabwright.models.training import PREDICTION
from tabwright.operators.encoding import assemble_features
from tabwright.operators.labels import LABEL_CODE, decode_labels
from tabwright.plans.diagnosis.cohort import (
    RECORD_FEATURES,
    Sides,
    cast_features_to_bigint,
    numeric_features,
)
from tabwright.schemas import NEW_PATIENT_RECORDS, conform_to_schema
from tabwright.sources.stored import VersionedOutput


def tree_matrix(
    records: DataFrame, features: Sequence[str] = RECORD_FEATURES
) -> DataFrame:
    """Assemble the features, filling missing values with -999 so that a tree split can isolate them."""
    return assemble_features(numeric_features(records, features), features)


def integer_matrix(
    records: DataFrame, features: Sequence[str] = RECORD_FEATURES
) -> DataFrame:
    """Assemble the features like :func:`tree_matrix`, truncating values to integers."""
    return assemble_features(cast_features_to_bigint(records, features), features)


def linear_matrix(
    records: DataFrame, features: Sequence[str] = RECORD_FEATURES
) -> DataFrame:
    """Assemble the features, leaving missing values null since -999 would dominate a weighted sum."""
    return assemble_features(numeric_features(records, features), features, fill=None)


class ModelFamily(NamedTuple):
    """A model type's feature matrix builder, its training function, and whether it samples rows."""

    matrix: Callable[[DataFrame, Sequence[str]], DataFrame]
    train: Callable[..., Model]
    draws_rows: bool


MODEL_FAMILIES = {
    "logistic": ModelFamily(linear_matrix, train_logistic, draws_rows=False),
    "forest": ModelFamily(tree_matrix, train_random_forest, draws_rows=True),
    "boosted": ModelFamily(tree_matrix, train_multiclass_gbt, draws_rows=False),
    "stochastic_boosted": ModelFamily(
        integer_matrix, train_stochastic_gbt, draws_rows=True
    ),
}


@dataclass(frozen=True)
class DiagnosisModel:
    """A fitted classifier and the label index that maps its class codes to diagnosis names."""

    family: str
    classifier: Model
    dictionary: DataFrame
    features: tuple[str, ...]

    @classmethod
    def fit(cls, split: Sides, family: str = "forest", **settings) -> "DiagnosisModel":
        """Fit on the training set; ``settings`` override the family's default hyperparameters."""
        (build_matrix, train, samples_rows), cohort = (
            MODEL_FAMILIES[family],
            split.cohort,
        )
        if samples_rows:
            rows, settings["id_cols"] = split.expanded().train, split.copy_ids()
        else:
            rows, settings["weight"] = split.train(), "train_rows"
        classifier = train(build_matrix(rows, cohort.features), LABEL_CODE, **settings)
        return cls(family, classifier, cohort.dictionary, cohort.features)

    def predict_class(self, records: DataFrame) -> DataFrame:
        """Add the class code as ``prediction``, matching the features by column name.

        The feature columns are returned in their numeric form.
        """
        if self.features == RECORD_FEATURES:
            records = conform_to_schema(records, NEW_PATIENT_RECORDS, keep_extra=True)
        scored = self.classifier.transform(
            MODEL_FAMILIES[self.family].matrix(records, self.features)
        )
        return scored.select(*records.columns, PREDICTION)

    def name_diagnoses(
        self, records: DataFrame, output_col: str = "predicted_diagnosis"
    ) -> DataFrame:
        """Run :meth:`predict_class` and add the decoded diagnosis name as ``output_col``."""
        return decode_labels(
            self.predict_class(records), PREDICTION, self.dictionary, output_col
        )


def save_forest(model: DiagnosisModel, folder: str) -> None:
    """Save a random forest and its label index as the current model version in ``folder``."""
    spark = model.dictionary.sparkSession
    with VersionedOutput(spark, folder).new_commit() as version:
        model.classifier.save(f"{version}/forest")
        model.dictionary.write.parquet(f"{version}/diagnoses")
        filesystem.write_text(
            spark, f"{version}/features.json", json.dumps(model.features)
        )


def load_forest(spark: SparkSession, folder: str) -> DiagnosisModel:
    """Load the latest model version committed by :func:`save_forest`."""
    version = VersionedOutput(spark, folder).current()
    label_index = spark.read.parquet(f"{version}/diagnoses")
    features = tuple(
        json.loads(filesystem.read_text(spark, f"{version}/features.json"))
    )
    return DiagnosisModel(
        "forest", Forest.load(f"{version}/forest"), label_index, features
    )
