"""Schema, feature groups and target classes for the census income dataset."""

# Census record fields, in input file column order.
COLUMN_TYPES = {
    "age": "int",
    "workclass": "string",
    "final_weight": "int",
    "education": "string",
    "education_num": "int",
    "marital_status": "string",
    "occupation": "string",
    "relationship": "string",
    "race": "string",
    "sex": "string",
    "capital_gain": "int",
    "capital_loss": "int",
    "hours_per_week": "int",
    "native_country": "string",
    "income": "string",
}

TARGET = "income"
HIGH_INCOME = ">50K"
LOW_INCOME = "<=50K"
CLASSES = (HIGH_INCOME, LOW_INCOME)

COLUMNS = list(COLUMN_TYPES)
FEATURES = [name for name in COLUMNS if name != TARGET]
NUMERIC_FEATURES = [name for name in FEATURES if COLUMN_TYPES[name] == "int"]
CATEGORICAL_FEATURES = [name for name in FEATURES if COLUMN_TYPES[name] == "string"]

# These columns are rarely missing, which makes them suitable for clustering.
CLUSTER_CATEGORICAL = ["education", "marital_status", "relationship", "race", "sex"]
CLUSTER_FEATURES = NUMERIC_FEATURES + CLUSTER_CATEGORICAL

SCHEMA = ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in COLUMNS)
FEATURE_SCHEMA = ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in FEATURES)
