"""Declared schemas of the raw review-site tables; readers never infer types."""

from pyspark.sql import types as T

BUSINESS_ATTRIBUTES = T.StructType([
    T.StructField("price_range", T.IntegerType()),
    T.StructField("wifi", T.StringType()),
    T.StructField("takes_reservations", T.BooleanType()),
])

BUSINESS = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.IntegerType()),
    T.StructField("categories", T.StringType()),
    T.StructField("attributes", BUSINESS_ATTRIBUTES),
])

REVIEWER = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("member_since", T.TimestampType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("fans", T.LongType()),
    T.StructField("average_stars", T.DoubleType()),
    T.StructField("elite", T.ArrayType(T.IntegerType())),
    T.StructField("friends", T.ArrayType(T.StringType())),
])

REVIEW = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# Rating exports arrive as untyped text, exactly as the CSV files held them.
RATING_EXPORT = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.StringType()),
])

# A user-item interaction file without ratings (basket and graph inputs).
INTERACTION_EXPORT = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
])

TABLE_SCHEMAS = {
    "business": BUSINESS,
    "reviewer": REVIEWER,
    "review": REVIEW,
    "rating_train": RATING_EXPORT,
    "rating_valid": RATING_EXPORT,
}
