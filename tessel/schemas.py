"""The four stored tables of the shop."""

from pyspark.sql import types as T

PROPERTIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zipcode", T.LongType()),
        T.StructField("floors", T.LongType()),
        T.StructField("year", T.LongType()),
        T.StructField("parking", T.IntegerType()),
        T.StructField("prob_price", T.LongType()),
        T.StructField("views", T.LongType()),
    ]
)

PROPERTY_REVIEWS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("property_name", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("convenience", T.LongType()),
        T.StructField("security", T.LongType()),
        T.StructField("functionality", T.LongType()),
        T.StructField("comment", T.StringType()),
    ]
)

MUSIC_DATA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("artist", T.StringType()),
        T.StructField("song", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("year", T.LongType()),
        T.StructField("tempo", T.DoubleType()),
        T.StructField("genre", T.StringType()),
    ]
)

PRODUCTS_DATA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("fromCity", T.StringType()),
        T.StructField("isAvailable", T.IntegerType()),
        T.StructField("views", T.LongType()),
        T.StructField("update_count", T.LongType()),
    ]
)

PRODUCT_HISTORY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("isAvailable", T.IntegerType()),
    ]
)

LISTING_FIELDS = [f.name for f in PROPERTIES.fields]
TRACK_FIELDS = [f.name for f in MUSIC_DATA.fields if f.name != "id"]
PRODUCT_FIELDS = [f.name for f in PRODUCTS_DATA.fields]
