"""Column roles and constants for the employee-attrition tables.

Operators take column names as arguments; this module is the one place that
names the HR workbook columns, so another binary-outcome table only needs its
own preset.
"""

from __future__ import annotations

KEY = "EmployeeID"
LABEL = "Attrition"
TARGET = "target"
EXTRACTED_AT = "extracted_at"
SOURCE_FILE = "source_file"

# The ten numeric workbook columns, Age through YearsWithCurrManager, in table order.
NUMERIC_WORKBOOK = [
    "Age",
    "YearsAtCompany",
    "MonthlyIncome",
    "DistanceFromHome",
    "JobLevel",
    "PercentSalaryHike",
    "PerformanceRating",
    "YearsInCurrentRole",
    "YearsSinceLastPromotion",
    "YearsWithCurrManager",
]

# Ordinal satisfaction score that arrives as text and is repaired into a number.
SATISFACTION = "JobSatisfaction"

# The eleven numerics cleaning works on: the workbook numerics plus the repaired score.
NUMERIC_CLEAN = NUMERIC_WORKBOOK + [SATISFACTION]

# Categorical workbook columns, in table order.
CATEGORICAL = [
    "Gender",
    "Department",
    "Education",
    "MaritalStatus",
    "JobRole",
    "OverTime",
    "BusinessTravel",
]

# Categoricals plus the text label, as profiled and imputed.
CATEGORICAL_WITH_LABEL = CATEGORICAL + [LABEL]

# Tenure columns that must not exceed YearsAtCompany.
TENURE_REFERENCE = "YearsAtCompany"
TENURE_CHECKED = ["YearsInCurrentRole", "YearsSinceLastPromotion", "YearsWithCurrManager"]

# Label text values.
POSITIVE_TEXT = "Yes"
NEGATIVE_TEXT = "No"

# Text values the satisfaction score may take.
SATISFACTION_ALLOWED = ["1", "2", "3", "4", "5"]
SATISFACTION_RANGE = (1.0, 5.0)

# Cleaning limits.
SPARSE_LIMIT = 0.5
OUTLIER_THRESHOLD = 3.0
REPORT_THRESHOLD = 3.5
MIN_AGE = 18.0

# Seed used for splits, folds, noise columns and model fits.
SEED = 42

# Decision cutoffs: default, test evaluation and inference.
DEFAULT_CUTOFF = 0.5
TEST_CUTOFF = 0.3232
INFERENCE_CUTOFF = 0.4

# Correlated tenure columns left out of model features, and the noise-column marker.
MODEL_EXCLUDED = ["YearsInCurrentRole", "YearsSinceLastPromotion", "YearsWithCurrManager"]
NOISE_SUFFIX = "_dummy"

# Bin labels: distance quartiles and fixed age edges (0, 30, 40, 50, infinity).
DISTANCE_LABELS = ["Close", "Moderate", "Far", "Very Far"]
AGE_EDGES = [0.0, 30.0, 40.0, 50.0]
AGE_LABELS = ["Under 30", "30-40", "40-50", "50+"]
