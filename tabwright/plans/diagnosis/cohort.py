"""From intake records to the two sides that a diagnosis model is trained and measured on."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.operators.cleaning import cast_integers, fill_constant, map_values
from tabwright.operators.encoding import MISSING_FEATURE
from tabwright.operators.joins import broadcast_if_small, join_lookup
from tabwright.operators.labels import (
    LABEL_CODE,
    encode_labels,
    build_label_index,
    frequent_classes,
)
from tabwright.operators.projection import filter_equals
from tabwright.operators.sampling import (
    APPEARANCES,
    DEFAULT_SEED,
    add_oversampling_weights,
    repeat_rows,
)
from tabwright.operators.splitting import Split, exact_test_flag, random_split
from tabwright.schemas import PATIENT_RECORDS, conform_to_schema, drop_fields
from tabwright.workspace import materialize

DIAGNOSIS = "diagnosis"
RECORD_KEY = ("record_id",)
RECORD_FEATURES = tuple(
    drop_fields(PATIENT_RECORDS, "record_id", "source", DIAGNOSIS).names
)

# Models learn from this source only, and read sex by these codes. Spellings must match exactly.
COHORT_SOURCE = "Outpatient"
SEX_CODES = {"male": 0, "female": 1}


def filter_frequent_diagnoses(records: DataFrame) -> DataFrame:
    """Keep the records whose diagnosis is frequent enough to learn."""
    frequent = broadcast_if_small(
        frequent_classes(records, DIAGNOSIS).select(DIAGNOSIS)
    )
    return join_lookup(records, frequent, DIAGNOSIS, "left_semi")


def with_sex_code(records: DataFrame) -> DataFrame:
    """Replace ``sex`` by its code; any other spelling becomes null."""
    return map_values(records, "sex", SEX_CODES)


def numeric_features(
    records: DataFrame, features: Sequence[str] = RECORD_FEATURES
) -> DataFrame:
    """Make the features numbers. Only ``sex`` may come as text."""
    return with_sex_code(records) if "sex" in features else records


def cast_features_to_bigint(
    records: DataFrame, features: Sequence[str] = RECORD_FEATURES
) -> DataFrame:
    """Make every feature a bigint, cutting off fractions and filling gaps with -999."""
    whole = cast_integers(numeric_features(records, features), features)
    return fill_constant(whole, MISSING_FEATURE, features)


@dataclass(frozen=True)
class Cohort:
    """The records of frequent diagnoses, of any source, with their ``label_code``.

    Frequencies and codes are counted over all sources. ``id_cols`` identify a record, and
    ``features`` are the columns to learn from: by default those of the standard intake form.
    """

    records: DataFrame
    dictionary: DataFrame
    id_cols: tuple[str, ...]
    features: tuple[str, ...]

    @classmethod
    def of(
        cls,
        records: DataFrame,
        id_cols: tuple[str, ...] = RECORD_KEY,
        features: tuple[str, ...] = RECORD_FEATURES,
    ) -> "Cohort":
        """Drop the diagnoses that are too rare to learn, and code the others."""
        if features == RECORD_FEATURES:
            records = conform_to_schema(records, PATIENT_RECORDS, keep_extra=True)
        dictionary = broadcast_if_small(build_label_index(records, DIAGNOSIS))
        return cls(
            encode_labels(records, DIAGNOSIS, dictionary), dictionary, id_cols, features
        )

    def outpatients(self) -> DataFrame:
        """The records that models may learn from."""
        return filter_equals(self.records, "source", COHORT_SOURCE)

    def split_then_balance(self, seed: int = DEFAULT_SEED) -> "Sides":
        """Hold out a fifth of the outpatients, then balance only the rest. Nothing leaks."""
        train, test = random_split(self.outpatients(), self.id_cols, seed=seed)
        balanced = add_oversampling_weights(train, LABEL_CODE, self.id_cols, seed)
        records = balanced.withColumnRenamed(APPEARANCES, "train_rows").unionByName(
            test.withColumn("test_rows", F.lit(1).cast("bigint")),
            allowMissingColumns=True,
        )
        return Sides(
            materialize(records.fillna(0, ["train_rows", "test_rows"]), "sides"), self
        )

    def balance_then_split(self, seed: int = DEFAULT_SEED) -> "Sides":
        """Balance all sources, keep the outpatients, then hold out a fifth of the rows.

        Copies of one record land on both sides, so accuracy measured this way is too high.
        """
        balanced = add_oversampling_weights(
            self.records, LABEL_CODE, self.id_cols, seed
        )
        kept = materialize(filter_equals(balanced, "source", COHORT_SOURCE), "balanced")
        rows = repeat_rows(
            kept.select(*self.id_cols, APPEARANCES), APPEARANCES, "appearance"
        )
        is_test = exact_test_flag(rows, [*self.id_cols, "appearance"], seed=seed)
        counts = rows.groupBy(*self.id_cols).agg(
            F.count_if(~is_test).alias("train_rows"),
            F.count_if(is_test).alias("test_rows"),
        )
        # Both sides have a row per record, but compress so well that they would pass for small.
        records = kept.drop(APPEARANCES).join(counts.hint("merge"), list(self.id_cols))
        return Sides(materialize(records, "sides"), self)


@dataclass(frozen=True)
class Sides:
    """Each outpatient record once, with its appearances in ``train_rows`` and ``test_rows``.

    A model that sees every row takes the appearances as weights. One that draws rows needs the
    copies themselves, or it would draw a record and all its copies together.
    """

    records: DataFrame
    cohort: Cohort

    def train(self) -> DataFrame:
        """The records that appear on the training side."""
        return self.records.filter("train_rows > 0")

    def test(self) -> DataFrame:
        """The records that appear on the test side."""
        return self.records.filter("test_rows > 0")

    def expanded(self) -> Split:
        """Both sides with one row per appearance."""
        counts = ("train_rows", "test_rows")
        return Split(
            *(repeat_rows(self.records, n, "appearance").drop(*counts) for n in counts)
        )

    def copy_ids(self) -> tuple[str, ...]:
        """The columns that identify a row of either :meth:`expanded` side."""
        return (*self.cohort.id_cols, "appearance")
