"""Declared schemas of the input tables.

Tables are read with these schemas, never inferred, so a file whose column
types drift fails at read time instead of silently changing results.
"""

from pyspark.sql import types as T

RACES = T.StructType([
    T.StructField("race_id", T.IntegerType()),
    T.StructField("race", T.StringType()),
])

ITEM_CATALOG = T.StructType([
    T.StructField("item_code", T.LongType()),
    T.StructField("game_items", T.StringType()),
])

PLAYERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("payer", T.IntegerType()),
    T.StructField("race_id", T.IntegerType()),
])

PURCHASES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("item_code", T.LongType()),
    T.StructField("amount", T.DecimalType(12, 2)),
    T.StructField("received_at", T.TimestampNTZType()),
])

PLACE_TYPES = T.StructType([
    T.StructField("type_id", T.LongType()),
    T.StructField("type", T.StringType()),
])

CITIES = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city", T.StringType()),
])

FLATS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("type_id", T.LongType()),
    T.StructField("total_area", T.DoubleType()),
    T.StructField("rooms", T.LongType()),
    T.StructField("balcony", T.LongType()),
    T.StructField("ceiling_height", T.DoubleType()),
    T.StructField("floors_total", T.LongType()),
    T.StructField("floor", T.LongType()),
    T.StructField("is_apartment", T.IntegerType()),
    T.StructField("open_plan", T.IntegerType()),
    T.StructField("parks_around3000", T.LongType()),
    T.StructField("ponds_around3000", T.LongType()),
])

ADVERTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first_day_exposition", T.DateType()),
    T.StructField("days_exposition", T.DoubleType()),
    T.StructField("last_price", T.DoubleType()),
])

#: Flats put up for sale again later.
RELISTINGS = ADVERTS

ADVERT_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("last_price", T.DoubleType()),
    T.StructField("days_exposition", T.DoubleType()),
])

SCHEMAS = {
    "races": RACES,
    "item_catalog": ITEM_CATALOG,
    "players": PLAYERS,
    "purchases": PURCHASES,
    "place_types": PLACE_TYPES,
    "cities": CITIES,
    "flats": FLATS,
    "adverts": ADVERTS,
    "advert_changes": ADVERT_CHANGES,
    "relistings": RELISTINGS,
}
