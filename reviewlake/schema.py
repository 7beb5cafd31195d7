"""Schemas for the review record and related tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


REVIEW_SCHEMA = _table(
    marketplace=StringType(),
    customer_id=LongType(),
    review_id=StringType(),
    product_id=StringType(),
    product_parent=LongType(),
    product_title=StringType(),
    product_category=StringType(),
    star_rating=StringType(),
    helpful_votes=IntegerType(),
    total_votes=IntegerType(),
    vine=StringType(),
    verified_purchase=StringType(),
    review_headline=StringType(),
    review_body=StringType(),
    review_date=DateType(),
)

# One version of a review: the record and the time at which it was loaded or corrected.
VERSION_SCHEMA = StructType(
    [*REVIEW_SCHEMA, StructField("updated_ts", TimestampType())]
)
UPDATE_SCHEMA = StructType([*VERSION_SCHEMA, StructField("batch_no", IntegerType())])

LINE_SCHEMA = _table(file_name=StringType(), line_no=LongType(), line_text=StringType())
SLICE_SCHEMA = _table(slice_no=LongType(), start_date=DateType(), end_date=DateType())
TEXT_SCHEMA = _table(
    text_id=LongType(), review_body=StringType(), written_ts=TimestampType()
)
LEMMA_SCHEMA = _table(form=StringType(), lemma=StringType())
WORD_VECTOR_SCHEMA = _table(token=StringType(), vector=ArrayType(FloatType()))
WEIGHT_SCHEMA = _table(
    class_label=IntegerType(), intercept=DoubleType(), weights=ArrayType(DoubleType())
)
CUSTOMER_FACTOR_SCHEMA = _table(customer_id=LongType(), features=ArrayType(FloatType()))
PRODUCT_FACTOR_SCHEMA = _table(product_id=StringType(), features=ArrayType(FloatType()))

REVIEW_FIELDS = tuple(REVIEW_SCHEMA.names)
VERSION_COLUMNS = tuple(VERSION_SCHEMA.names)
BUSINESS_COLUMNS = (*REVIEW_FIELDS, "int_star_rating")

# A review is included in business metrics only if all of these fields are present.
REQUIRED_FIELDS = (
    "customer_id",
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "star_rating",
    "review_body",
)
