"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` without the named fields."""
    return StructType([field for field in schema if field.name not in names])


# One row per item shown to a user for a search. A numeric -1 means "unknown".
IMPRESSIONS = _build_schema(
    instance_id=LongType(),
    item_id=LongType(),
    item_category_list=StringType(),
    item_property_list=StringType(),
    item_brand_id=LongType(),
    item_city_id=LongType(),
    item_price_level=IntegerType(),
    item_sales_level=IntegerType(),
    item_collected_level=IntegerType(),
    item_pv_level=IntegerType(),
    user_id=LongType(),
    user_gender_id=IntegerType(),
    user_age_level=IntegerType(),
    user_occupation_id=IntegerType(),
    user_star_level=IntegerType(),
    context_timestamp=LongType(),
    predict_category_property=StringType(),
    shop_id=LongType(),
    shop_review_num_level=IntegerType(),
    shop_review_positive_rate=DoubleType(),
    shop_star_level=IntegerType(),
    shop_score_service=DoubleType(),
    shop_score_delivery=DoubleType(),
    shop_score_description=DoubleType(),
    is_trade=IntegerType(),
)
NEW_IMPRESSIONS = drop_fields(IMPRESSIONS, "is_trade")

# One row per intake form.
PATIENT_RECORDS = _build_schema(
    record_id=LongType(),
    source=StringType(),
    diagnosis=StringType(),
    sex=StringType(),
    age=IntegerType(),
    **{f"score_{number}": IntegerType() for number in range(1, 8)},
    rest_hours=DoubleType(),
    marker=DoubleType(),
)
NEW_PATIENT_RECORDS = drop_fields(PATIENT_RECORDS, "diagnosis")

# Delivered files archived as tables: one row per text line, or one row per workbook.
LOG_LINES = _build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)
WORKBOOKS = _build_schema(file_name=StringType(), file_bytes=BinaryType())

TABLES = {
    "impressions": IMPRESSIONS,
    "new_impressions": NEW_IMPRESSIONS,
    "patient_records": PATIENT_RECORDS,
    "new_patient_records": NEW_PATIENT_RECORDS,
    "log_lines": LOG_LINES,
    "workbooks": WORKBOOKS,
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def conform_to_schema(
    df: DataFrame, schema: StructType, keep_extra: bool = False
) -> DataFrame:
    """Validate ``df`` against ``schema`` by column name, then reorder and cast to match it.

    Extra columns are dropped, or placed last if ``keep_extra`` is set.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    columns, errors = [], []
    for field in schema:
        actual_type = actual_types.pop(field.name, None)
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type == field.dataType:
            columns.append(field.name)
        elif _is_compatible_type(actual_type, field.dataType):
            columns.append(F.col(field.name).cast(field.dataType))
        else:
            expected_type = field.dataType.simpleString()
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
    return df.select(*columns, *(actual_types if keep_extra else ()))


def _is_compatible_type(actual_type: DataType, expected_type: DataType) -> bool:
    if isinstance(actual_type, IntegralType):
        return isinstance(expected_type, NumericType)
    if isinstance(actual_type, FractionalType):
        return isinstance(expected_type, DoubleType)
    return isinstance(actual_type, NullType)
