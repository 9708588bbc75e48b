"""The bank-customer table contract: names, types, domains and features.

Column names are parameters throughout the package; these are the defaults.
"""

from __future__ import annotations

# The eleven contract columns in contract order; the last one is the label.
CONTRACT_COLUMNS = [
    "creditscore", "geography", "gender", "age", "tenure", "balance",
    "numofproducts", "hascrcard", "isactivemember", "estimatedsalary", "exited",
]
LABEL = "exited"
# The ten scoring inputs, in contract order.
SCORING_INPUTS = CONTRACT_COLUMNS[:10]
# Columns of a raw customer file that identify a customer and are no features.
IDENTIFIERS = ["rownumber", "customerid", "surname"]

# Declared Spark types of the training table.
CONTRACT_TYPES = {
    "creditscore": "int", "geography": "string", "gender": "string", "age": "int",
    "tenure": "int", "balance": "double", "numofproducts": "int", "hascrcard": "int",
    "isactivemember": "int", "estimatedsalary": "double", "exited": "int",
}

NUMERIC_INPUTS = [
    "creditscore", "age", "tenure", "balance", "numofproducts", "hascrcard",
    "isactivemember", "estimatedsalary",
]
CATEGORICAL_INPUTS = ["geography", "gender"]
# Canonical spelling of each category; matching ignores case and padding.
CATEGORY_VALUES = {
    "geography": ["France", "Germany", "Spain"],
    "gender": ["Female", "Male"],
}
# Integer codes used by scoring clients: France 0, Germany 1, Spain 2;
# Female 0, Male 1.
CATEGORY_CODES = {
    "geography": {0: "France", 1: "Germany", 2: "Spain"},
    "gender": {0: "Female", 1: "Male"},
}

# The 13 model features in order: one-hot columns, then scaled numbers.
FEATURES = (
    [f"cat__{c}_{v}" for c in CATEGORICAL_INPUTS for v in CATEGORY_VALUES[c]]
    + [f"num__{c}" for c in NUMERIC_INPUTS]
)

# Share of missing values a column may have before validation fails.
MISSING_RATIO_LIMIT = 0.0

# Allowed values (lower case, after trimming) and inclusive ranges.
ALLOWED_TEXT = {"geography": ["france", "spain", "germany"], "gender": ["male", "female"]}
ALLOWED_FLAGS = {"hascrcard": [0, 1], "isactivemember": [0, 1], "exited": [0, 1]}
RANGES = {
    "creditscore": (300, 850), "age": (18, 92), "tenure": (0, 10),
    "numofproducts": (1, 4), "balance": (0, 250000), "estimatedsalary": (11, 200000),
}

# Scoring inputs that must be whole numbers in a scoring request.
REQUEST_INTEGER_INPUTS = [
    "geography", "gender", "tenure", "numofproducts", "hascrcard", "isactivemember",
]
# Columns of an uploaded batch that must be whole numbers.
UPLOAD_INTEGER_INPUTS = ["tenure", "numofproducts", "hascrcard", "isactivemember"]

# Probability at or above which a scored customer is predicted to leave.
SCORING_THRESHOLD = 0.3
# Cut-off used by the model reports (a prediction is 1 above it).
REPORT_CUTOFF = 0.5
