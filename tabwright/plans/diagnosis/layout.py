"""Feature inference and record parsing for workbooks with no declared schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tabwright.operators.encoding import encode_strings
from tabwright.operators.projection import append_rows
from tabwright.plans.diagnosis.cohort import DIAGNOSIS
from tabwright.sources import workbooks
from tabwright.sources.workbooks import SHEET_KEY, get_cell_by_header
from tabwright.workspace import materialize

SOURCE_HEADER = "Source"
DIAGNOSIS_HEADER = "Diagnosis"
# Maximum number of columns in a worksheet.
MAX_FEATURES = 2**14


@dataclass(frozen=True)
class SheetLayout:
    """Headers of the numeric and text features, each sorted by code point."""

    numeric: list[str]
    text: list[str]

    @classmethod
    def infer(cls, labelled_rows: DataFrame) -> "SheetLayout":
        """Infer features from all sheets, excluding their first, source and diagnosis columns.

        A feature is numeric if it has more numeric cells than text cells.
        """
        columns = workbooks.infer_columns(labelled_rows, skip_first=True)
        numeric_count = F.col("whole_cells") + F.col("fraction_cells")
        features = (
            columns.filter(~F.col("column_name").isin(SOURCE_HEADER, DIAGNOSIS_HEADER))
            .groupBy("column_name")
            .agg(F.sum(numeric_count) > F.sum("text_cells"))
            .take(MAX_FEATURES + 1)
        )
        if len(features) > MAX_FEATURES:
            raise ValueError(
                f"the workbooks name over {MAX_FEATURES} different columns"
            )
        numeric = {name for name, is_numeric in features if is_numeric}
        return cls(sorted(numeric), sorted({name for name, _ in features} - numeric))

    def features(self) -> tuple[str, ...]:
        """Return the feature column names produced by :meth:`records`.

        Columns are named by index because headers can contain arbitrary text.
        """
        columns = (
            *self._numeric_columns(),
            *(f"{name}_code" for name in self._text_columns()),
        )
        return columns or ("constant",)

    def records(self, labelled_rows: DataFrame, new_rows: DataFrame) -> list[DataFrame]:
        """Convert labelled and new sheet rows to records, matching columns by exact header.

        Absent cells, cells of the wrong type and categories not seen in the labelled rows are
        treated as missing values.
        """
        cells = {
            "source": SOURCE_HEADER,
            DIAGNOSIS: DIAGNOSIS_HEADER,
            **self._text_columns(),
        }
        cells = {
            name: get_cell_by_header(header, StringType())
            for name, header in cells.items()
        }
        cells |= {
            n: get_cell_by_header(h, DoubleType())
            for n, h in self._numeric_columns().items()
        }
        is_new = F.col("is_new")
        rows = append_rows(
            labelled_rows.withColumn("is_new", F.lit(False)),
            new_rows.withColumn("is_new", F.lit(True)),
        )
        typed = rows.filter("sheet_row > 1 AND has_value").select(
            *SHEET_KEY,
            is_new,
            F.lit(0).alias("constant"),
            *(c.alias(n) for n, c in cells.items()),
        )
        encoded = encode_strings(
            typed, typed.filter(~is_new), list(self._text_columns())
        )
        encoded = materialize(encoded, "records")
        return [encoded.filter(~is_new), encoded.filter(is_new)]

    def _numeric_columns(self) -> dict[str, str]:
        return {f"number_{index}": header for index, header in enumerate(self.numeric)}

    def _text_columns(self) -> dict[str, str]:
        return {f"text_{index}": header for index, header in enumerate(self.text)}
