"""Column names, schemas and the marker values shared by every job."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The nine columns of one shop event, in export order.
EVENT_COLUMNS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]

# Declared schema for event files; ids are 64-bit because category ids exceed 32 bits.
EVENT_SCHEMA = StructType(
    [
        StructField("event_time", TimestampType()),
        StructField("event_type", StringType()),
        StructField("product_id", LongType()),
        StructField("category_id", LongType()),
        StructField("category_code", StringType()),
        StructField("brand", StringType()),
        StructField("price", DoubleType()),
        StructField("user_id", LongType()),
        StructField("user_session", StringType()),
    ]
)

# Scoring files carry one more column: 1 marks a cart row to score, 0 a context row.
SCORING_SCHEMA = StructType(EVENT_SCHEMA.fields + [StructField("for_prediction", IntegerType())])

# One text line of a delivered export file; line 1 is the header.
LINE_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("line_no", LongType()), StructField("line", StringType())]
)

# Declared schemas of the tables a job folder holds.
TABLE_SCHEMAS = {
    "shop_events": EVENT_SCHEMA,
    "held_out_purchases": EVENT_SCHEMA,
    "cart_requests": SCORING_SCHEMA,
    "event_lines": LINE_SCHEMA,
}

# Text put in place of a missing category code or brand.
EMPTY = "empty"
# Category or product name when neither the category code nor the brand tells it.
UNKNOWN = "unknown"

VIEW, CART, PURCHASE = "view", "cart", "purchase"
FUNNEL_STAGES = [VIEW, CART, PURCHASE]

# Categorical and numeric inputs of the purchase model.
CATEGORICAL_FEATURES = ["category", "event_type", "brand", "product"]
NUMERIC_FEATURES = ["count", "week", "price"]
LABEL = "is_purchased"
