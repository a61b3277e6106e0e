"""Study definitions for admissions, readmissions and model features."""

# Encounter classes that count as an admission (exact match).
ADMISSION_CLASSES = ("inpatient", "emergency")

# Encounter classes that count as planned care after a discharge.
FOLLOW_UP_CLASSES = ("ambulatory", "home", "outpatient", "virtual", "wellness")

# Window lengths, in 24-hour days.
READMISSION_DAYS = 30
LOOK_BACK_DAYS = 365

KEY = "encounter_id"
LABEL = "readmitted_30d"

# Model inputs, in feature vector order.
NUMERIC_FEATURES = (
    "length_of_stay_days",
    "total_claim_cost",
    "age_at_admit",
    "income",
    "encounters_prior_year",
    "n_conditions",
    "n_medications",
    "n_procedures",
)
CATEGORICAL_FEATURES = (
    "gender",
    "race",
    "ethnicity",
    "marital_status",
    "encounter_class",
)
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Fill values for features where null is a separate category. No other features are imputed.
MISSING_CATEGORIES = {"marital_status": "unknown"}

# Probability threshold for flagging an admission for follow-up.
THRESHOLD = 0.5

# Minimum sample size for a subgroup's rates to be considered reliable.
MIN_GROUP_SIZE = 10

SEED = 42
