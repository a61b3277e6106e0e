"""Schemas of the tables that the jobs read."""

from collections.abc import Mapping

from bounceback.definitions import FEATURES, KEY, LABEL
from bounceback.functions.columns import backticked

Columns = Mapping[str, str]

PATIENTS = {
    "id": "string",
    "birthdate": "date",
    "deathdate": "date",
    "marital": "string",
    "race": "string",
    "ethnicity": "string",
    "gender": "string",
    "income": "bigint",
}

# Encounter columns present in raw exports and corrections.
ENCOUNTER_BASE_COLUMNS = {
    "id": "string",
    "start_time": "timestamp",
    "stop_time": "timestamp",
    "patient": "string",
    "encounterclass": "string",
    "reasondescription": "string",
    "total_claim_cost": "double",
    "payer_coverage": "double",
}
ENCOUNTERS = {**ENCOUNTER_BASE_COLUMNS, "organization": "string", "payer": "string"}
ENCOUNTER_UPDATES = {
    "update_id": "bigint",
    "changed_at": "timestamp",
    "is_deleted": "boolean",
    **ENCOUNTER_BASE_COLUMNS,
}

# Maps encounter column names to their headers in raw exports.
ENCOUNTER_HEADERS = {
    "id": "Id",
    "start_time": "START",
    "stop_time": "STOP",
    "patient": "PATIENT",
    "encounterclass": "ENCOUNTERCLASS",
    "reasondescription": "REASONDESCRIPTION",
    "total_claim_cost": "TOTAL_CLAIM_COST",
    "payer_coverage": "PAYER_COVERAGE",
}

_CLINICAL_BASE_COLUMNS = {"encounter": "string", "patient": "string", "code": "string"}
CONDITIONS = {**_CLINICAL_BASE_COLUMNS, "start_date": "date", "stop_date": "date"}
MEDICATIONS = {
    **_CLINICAL_BASE_COLUMNS,
    "start_time": "timestamp",
    "stop_time": "timestamp",
}
PROCEDURES = _CLINICAL_BASE_COLUMNS
OBSERVATIONS = {
    **_CLINICAL_BASE_COLUMNS,
    "obs_time": "timestamp",
    "obs_value": "string",
    "units": "string",
}

# Admission dataset schema, in output column order.
DATASET = {
    "encounter_id": "string",
    "patient_id": "string",
    "admit_time": "timestamp",
    "discharge_time": "timestamp",
    "length_of_stay_days": "double",
    "encounter_class": "string",
    "admit_reason": "string",
    "total_claim_cost": "double",
    "payer_coverage": "double",
    "gender": "string",
    "race": "string",
    "ethnicity": "string",
    "marital_status": "string",
    "age_at_admit": "bigint",
    "income": "bigint",
    "encounters_prior_year": "bigint",
    "n_conditions": "bigint",
    "n_medications": "bigint",
    "n_procedures": "bigint",
    "readmitted_30d": "int",
}
MODEL_INPUT = {name: DATASET[name] for name in (KEY, *FEATURES, LABEL)}
STUDY_COHORT = {
    KEY: "string",
    "patient_id": "string",
    "admit_time": "timestamp",
    **MODEL_INPUT,
}

RISK_SCORES = {
    "encounter_id": "string",
    "model_name": "string",
    "proba": "double",
    "scored_at": "timestamp",
}
MODEL_METRICS = {"model": "string", "roc_auc": "double", "pr_auc": "double"}

EXPORT_LINES = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

# Feature encoder parameters. With ``coefficient`` and ``intercept``, they also define a logistic
# regression model. The last three columns are optional.
FEATURE_SLOTS = {
    "slot_id": "bigint",
    "source_column": "string",
    "is_numeric": "boolean",
    "category": "string",
    "center": "double",
    "spread": "double",
    "n_rows": "bigint",
    "coefficient": "double",
    "intercept": "double",
}
TREE_NODES = {
    "node_id": "bigint",
    "tree_id": "bigint",
    "node_depth": "bigint",
    "is_leaf": "boolean",
    "slot_id": "bigint",
    "threshold": "double",
    "left_id": "bigint",
    "right_id": "bigint",
    "missing_left": "boolean",
    "gain": "double",
    "cover": "double",
    "leaf_value": "double",
}

TABLES = {
    "patients": PATIENTS,
    "encounters": ENCOUNTERS,
    "conditions": CONDITIONS,
    "medications": MEDICATIONS,
    "clinical_procedures": PROCEDURES,
    "observations": OBSERVATIONS,
    "encounter_updates": ENCOUNTER_UPDATES,
    "export_lines": EXPORT_LINES,
    "study_cohort": STUDY_COHORT,
    "risk_scores": RISK_SCORES,
    "feature_slots": FEATURE_SLOTS,
    "tree_nodes": TREE_NODES,
}


def to_ddl(columns: Columns) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"{backticked(name)} {data_type}" for name, data_type in columns.items()
    )
