"""Declared record schemas and the fixed vocabularies the jobs rely on."""

from __future__ import annotations

from pyspark.sql import types as T

# One purchased item inside a user's list.
PURCHASE = T.StructType(
    [
        T.StructField("item_id", T.IntegerType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("item_price", T.IntegerType()),
    ]
)

PURCHASES = T.ArrayType(PURCHASE)

# A stored user: the keyed store is keyed by (country, id) and partitioned by country.
USER_RECORD = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("phonenumber", T.StringType()),
        T.StructField("purchases", PURCHASES),
    ]
)

USER_KEY = ["country", "id"]
USER_VALUES = ["username", "age", "phonenumber", "purchases"]
USER_COLUMNS = USER_KEY + USER_VALUES

# A whole-row replacement of a user, delivered in batches.
USER_CHANGE = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
    + list(USER_RECORD.fields)
)

# A request to remove a user.
USER_REMOVAL = T.StructType(
    [T.StructField("removal_id", T.LongType()), T.StructField("removed_at", T.TimestampType())] + list(USER_RECORD.fields[:2])
)

# A user joined to its purchase total (purchases replaced by the sum of prices).
PURCHASE_COST = T.StructType(
    list(USER_RECORD.fields[:5]) + [T.StructField("total_amount", T.LongType())]
)

CUSTOMER_LOOKUP = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("segment", T.StringType()),
    ]
)

# Camp registrations as delivered (the individual id is still text) and typed.
CAMP_RAW = T.StructType(
    [
        T.StructField("camp_id", T.IntegerType()),
        T.StructField("individual_id", T.StringType()),
        T.StructField("pass_code", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("cut_off", T.IntegerType()),
    ]
)
CAMP_TYPED = T.StructType(
    [
        T.StructField("camp_id", T.IntegerType()),
        T.StructField("individual_id", T.LongType()),
        T.StructField("pass_code", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("cut_off", T.IntegerType()),
    ]
)

ROBOT = T.StructType(
    [
        T.StructField("robot_id", T.StringType()),
        T.StructField("robot_type", T.StringType()),
        T.StructField("universal_id", T.StringType()),
    ]
)

# The record the robot table is bound to after renaming.
ROBOT_RECORD = T.StructType(
    [
        T.StructField("RobotID", T.StringType()),
        T.StructField("Type", T.StringType()),
        T.StructField("UUID", T.StringType()),
    ]
)

CITY = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("country", T.StringType())]
)
CONTINENT = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

# The twenty countries users are generated in, in the order they are drawn from.
COUNTRIES = [
    "France", "United States", "China", "Spain", "Italy",
    "Turkey", "United Kingdom", "Germany", "Russia", "Malaysia",
    "Mexico", "Austria", "Hong Kong", "Ukraine", "Thailand",
    "Saudi Arabia", "Greece", "Canada", "Poland", "Macao",
]

# The five countries the spender report covers.
REPORT_COUNTRIES = ["France", "China", "Italy", "Thailand", "Macao"]

# Robot types that move on their own, and those that are fixed in place.
MOBILE_TYPES = ["AMR", "AGV", "Humanoid", "Hybrid"]
IMMOBILE_TYPES = ["Articulated Robot", "Cobot"]
ROBOT_TYPES = MOBILE_TYPES + IMMOBILE_TYPES

# Placeholders for a side that is missing from an outer join.
UNKNOWN_CITY = "Unknown City"
UNKNOWN_CONTINENT = "Unknown Continent"
UNKNOWN_REGION = "Unknown Region"
