"""Small, fully synthetic test tables dominated by edge cases.

Timestamps lie on a coarse grid, so tied start times, transfers and gaps of exactly 30 or 365 days
are common. The data is skewed so that one patient has a third of the rows, nullable columns are
often null, and the raw export lines are deliberately corrupted.
"""

import datetime as dt
import itertools
import random

import pyarrow as pa
import pyarrow.parquet as pq

from bounceback.definitions import NUMERIC_FEATURES
from bounceback.sources import schemas
from tests.support import at

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

ENCOUNTER_CLASSES = ["inpatient", "emergency"] * 3 + [
    "wellness",
    "Inpatient",
    "inpatient ",
    " EMERGENCY",
]
REASONS = [
    "Diabetes, poorly settled",
    "DIABETIC foot",
    " padded ",
    'said "ouch" \\',
    "two\nlines",
    "carriage\r\nreturn",
    "#hash",
    "null",
    "ÖLVENMARK fever",
    "ölvenmark fever",
    "long, " * 900,
]
AGES = [-1, 0, 17, 18, 35, 39, 40, 50, 64, 65, 199, 200]
CATEGORIES = {
    "gender": ["F", "M", "F", "M", "f"],
    "race": ["white", "white", "black", "white ", "\U0001f9ec", "Ｗ", "007", "it's"],
    "ethnicity": ["hispanic", "nonhispanic"],
    "marital_status": ["M", "S", "unknown"],
    "encounter_class": ["inpatient", "emergency"],
}
OBSERVATION_VALUES = ["7.5", " 7.5 ", "7.50e+01", "-3", "+.5", "8."]
OBSERVATION_VALUES += ["NaN", "1e999", "7,5", "7.5d", "5\n", "٥"]
LONG_FIELD = '"' + 'x"",' * 4000 + '"'
ENCOUNTER_FIELD_VALUES = {
    "Id": ["a", "b", '"c"', " d"] * 3 + ["", '""'],
    "START": ["2021-03-04T09:40:00Z", '"2024-02-29T23:59:59Z"', ""] * 6
    + ["2023-02-29T00:00:00Z", "2021-03-04T24:00:00Z", "2021-03-04 09:40:00"],
    "STOP": ["2021-03-05T00:00:00Z", "1500-01-01T00:00:00Z", ""] * 6
    + ["2021-03-04T09:40:60Z"],
    "PATIENT": ["p", "q"] * 6 + [""],
    "ENCOUNTERCLASS": ["inpatient", " emergency ", ""],
    "CODE": ["1", "", "x"],
    "TOTAL_CLAIM_COST": ["12", "-0.50", '"7.25"', ""] * 5
    + ['"1,204.50"', "NaN", "1.", "+1", " 1"],
    "PAYER_COVERAGE": ["0", "3.10", ""] * 6 + ["1e3"],
    "REASONDESCRIPTION": ['"a, ""b"""', "back\\slash", '""""', '","', "", LONG_FIELD]
    * 3
    + ['"open', 'in"side', '"a"b'],
}
CLAIM_FIELD_VALUES = {
    "Id": ["c1", '"c,2"'],
    "COUNT": ["1", "-22", '"003"', ""],
    "HUGE": ["1", "1234567890123456789"],
    "AMOUNT": ["1", "2.50"],
    "DAY": ["2020-02-29", ""],
    "BAD DAY": ["2020-02-29", "2021-02-29"],
    "seen.at": ["2021-03-04T09:40:00Z"],
    "MIXED": ["2020-02-29", "2021-03-04T09:40:00Z"],
    "EMPTY": ["", '""'],
    "PADDED": ["1", " 2"],
    "id": ["5"],
}


class _RandomDataGenerator(random.Random):
    def maybe(self, value, null_rate=0.08):
        return None if self.random() < null_rate else value

    def patient(self):
        return "p00" if self.random() < 1 / 3 else f"p{self.randrange(1, 16):02}"

    def visit(self, n_encounters=330):
        return f"e{self.randrange(n_encounters):03}"

    def moment(self):
        days = self.choice([0, 365, 730, 1520]) + self.choice(
            [0, 1, 2, 7, 30, 31, 32, 60, 90, 120]
        )
        jitter_us = self.choice([0, 0, 0, 0, 1, -1, 3_000_000_000])
        return at("2020-01-01") + dt.timedelta(days=days, microseconds=jitter_us)

    def span(self):
        start = self.moment()
        stop = start + dt.timedelta(days=self.choice([0, 1, 1, 2, 5, 29, -1, -30]))
        return self.maybe(start), self.maybe(stop)

    def money(self):
        return self.maybe(self.randrange(-5_000, 900_000) / 100)

    def record(self):
        start, stop = self.span()
        return {
            "start_time": start,
            "stop_time": stop,
            "patient": self.patient(),
            "encounterclass": self.maybe(self.choice(ENCOUNTER_CLASSES)),
            "reasondescription": self.maybe(self.choice(REASONS), 0.3),
            "total_claim_cost": self.money(),
            "payer_coverage": self.money(),
            "organization": self.maybe(self.choice("AAB")),
            "payer": self.maybe(self.choice("XY")),
        }

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows


def _generate_patients(rng):
    return [
        {
            "id": f"p{i:02}",
            "birthdate": rng.maybe(
                dt.date(rng.choice([1800, 1956, 1981, 2003, 2021]), 12, 31)
            ),
            "deathdate": rng.maybe(rng.moment().date(), 0.6),
            "marital": rng.maybe(rng.choice("MS"), 0.3),
            "income": rng.maybe(rng.randrange(90_000)) if i else 0,
            **{
                name: rng.maybe(rng.choice(CATEGORIES[name]))
                for name in list(CATEGORIES)[:3]
            },
        }
        for i in range(14)
    ]


def _generate_clinical_rows(rng):
    def make_row():
        start, stop = rng.span()
        stop = rng.maybe(stop, 0.2)
        return {
            "encounter": rng.maybe(rng.visit()),
            "patient": rng.patient(),
            "code": rng.maybe(rng.choice(["a", "A", "b", "c ", "d"])),
            "start_time": start,
            "stop_time": stop,
            "start_date": start and start.date(),
            "stop_date": stop and stop.date(),
            "obs_time": start,
            "obs_value": rng.maybe(rng.choice(OBSERVATION_VALUES)),
            "units": rng.maybe("mg", 0.3),
        }

    return rng.with_copies([make_row() for _ in range(250)])


def _generate_updates(rng):
    def make_update(update_id):
        is_deleted = rng.random() < 0.25
        record = (
            {} if is_deleted else {**rng.record(), "patient": rng.maybe(rng.patient())}
        )
        changed_at = at("2026-01-01") + dt.timedelta(days=rng.randrange(3))
        record["id"] = f"e{rng.randrange(270, 320):03}"
        return dict(
            record, update_id=update_id, changed_at=changed_at, is_deleted=is_deleted
        )

    return rng.with_copies([make_update(update_id) for update_id in range(90)])


def _generate_export_lines(rng):
    def make_csv(file_name, field_values, first_line=1, header=None, n_rows=30):
        columns = rng.sample(list(field_values), len(field_values))
        body = [
            ",".join(rng.choice(field_values[name]) for name in columns)
            for _ in range(n_rows)
        ]
        bad_lines = (
            [body[0], "", body[1] + ",extra", body[2][:9], '"never closed']
            if body
            else []
        )
        lines = [header or ",".join(columns), *body, *bad_lines]
        if file_name.startswith("encounters") and body:
            lines.append(lines[0])
        numbered = list(enumerate(lines, 1))[first_line - 1 :]
        return [
            {"file_name": file_name, "line_no": no, "line_text": text}
            for no, text in numbered
        ]

    def drop_field(field_values, field):
        return {name: values for name, values in field_values.items() if name != field}

    return [
        *make_csv("encounters/a.csv", ENCOUNTER_FIELD_VALUES, n_rows=120),
        *make_csv(
            "encounters/late batch+1 (100%).csv",
            drop_field(ENCOUNTER_FIELD_VALUES, "CODE"),
        ),
        *make_csv("encounters/lacking.csv", drop_field(ENCOUNTER_FIELD_VALUES, "STOP")),
        *make_csv("encounters/headless.csv", ENCOUNTER_FIELD_VALUES, first_line=2),
        *make_csv("encounters/garbled.csv", ENCOUNTER_FIELD_VALUES, header='Id,"START'),
        *make_csv("encounters/only-header.csv", ENCOUNTER_FIELD_VALUES, n_rows=0),
        *make_csv("claims/a.csv", CLAIM_FIELD_VALUES),
        *make_csv("claims/b.csv", drop_field(CLAIM_FIELD_VALUES, "DAY")),
        *make_csv("claims/headless.csv", {"COUNT": ["text"]}, first_line=2),
        *make_csv("claims/only-header.csv", {"UNUSED": []}, n_rows=0),
    ]


def _generate_cohort(rng, size):
    def make_admission(index):
        counts = {name: rng.randrange(4) for name in NUMERIC_FEATURES[4:]}
        categories = {
            name: rng.maybe(rng.choice(values)) for name, values in CATEGORIES.items()
        }
        return {
            "encounter_id": f"c{index:03}",
            "patient_id": rng.patient(),
            "admit_time": rng.maybe(rng.moment() + dt.timedelta(days=1)),
            "length_of_stay_days": rng.maybe(rng.randrange(-2, 6) / 2),
            "total_claim_cost": rng.money(),
            "age_at_admit": rng.maybe(rng.choice(AGES)),
            "income": rng.maybe(7),
            **counts,
            **categories,
            "encounter_class": rng.choice(CATEGORIES["encounter_class"]),
            "readmitted_30d": rng.maybe(
                int(rng.random() < 0.1 + 0.15 * counts["n_conditions"])
            ),
        }

    return [make_admission(i) for i in range(size)]


def _generate_scores(rng, size):
    score_samplers = {
        "boosted": lambda: rng.choice([0.0, 0.5, 1.0, 0.29, 0.57, 0.58, rng.random()]),
        "logistic": rng.random,
        "Crowded": lambda: 0.3 + rng.random() * 1e-9,
        "constant": lambda: 0.5,
        "flat": lambda: 0.1,
    }
    rows = [
        {
            "encounter_id": f"c{i:03}",
            "model_name": model_name,
            "proba": rng.maybe(sample_score()),
            "scored_at": rng.moment(),
        }
        for model_name, sample_score in score_samplers.items()
        for i in rng.sample(range(size + 10), size - 10)
    ]
    return rng.with_copies([*rows, dict(rows[0], model_name="lonely", proba=0.7)])


def _slots(rng):
    numeric = [(name, True, "", 1.0, 2.0) for name in NUMERIC_FEATURES]
    categorical = [
        (name, False, value, 0.0, 1.0)
        for name, values in CATEGORIES.items()
        for value in sorted(set(values) - {"f", "007"})
    ]
    fields = ("source_column", "is_numeric", "category", "center", "spread")
    slots = [dict(zip(fields, slot, strict=True)) for slot in numeric + categorical]
    slot_ids = rng.sample(range(3, 90), len(slots))
    return [
        dict(slot, slot_id=slot_id, coefficient=rng.gauss(0, 0.01))
        for slot, slot_id in zip(slots, slot_ids, strict=True)
    ]


def generate_trees(rng, slot_ids, max_depths):
    """Generate unbalanced trees with repeated slots and thresholds that often equal slot values."""
    nodes, node_ids = [], itertools.count(10_000, -3)
    defaults = dict(
        slot_id=-1, threshold=0.0, left_id=-1, right_id=-1, missing_left=False, gain=0.0
    )

    def build_subtree(tree_id, depth, max_depth, slots):
        node = dict(
            defaults,
            node_id=next(node_ids),
            tree_id=tree_id,
            node_depth=depth,
            leaf_value=0.0,
        )
        node["is_leaf"] = depth == max_depth or (depth > 0 and rng.random() < 0.15)
        if node["is_leaf"]:
            node.update(cover=rng.randrange(1, 99) / 4, leaf_value=rng.gauss(0, 0.4))
        else:
            left, right = (
                build_subtree(tree_id, depth + 1, max_depth, slots) for _ in range(2)
            )
            node.update(
                slot_id=rng.choice(slots),
                threshold=rng.choice([-0.5, 0.0, 0.5, 0.5, 1.0, 1.0, 19.0]),
                left_id=left["node_id"],
                right_id=right["node_id"],
                missing_left=rng.random() < 0.5,
                gain=rng.uniform(1, 9),
                cover=left["cover"] + right["cover"],
            )
        nodes.append(node)
        return node

    for i, max_depth in enumerate(max_depths):
        build_subtree(i * 2, 0, max_depth, rng.sample(slot_ids, min(5, len(slot_ids))))
    return nodes


def tables(seed=7, admissions=160):
    """Generate all tables as lists of rows. The cohort label depends only on ``n_conditions``."""
    rng = _RandomDataGenerator(seed)
    slots = _slots(rng)
    used_slot_ids = [slot["slot_id"] for slot in slots[:-2]]
    return {
        "patients": _generate_patients(rng),
        "encounters": [dict(rng.record(), id=f"e{i:03}") for i in range(300)],
        "conditions": _generate_clinical_rows(rng),
        "medications": _generate_clinical_rows(rng),
        "clinical_procedures": _generate_clinical_rows(rng),
        "observations": _generate_clinical_rows(rng),
        "encounter_updates": _generate_updates(rng),
        "export_lines": _generate_export_lines(rng),
        "study_cohort": _generate_cohort(rng, admissions),
        "risk_scores": _generate_scores(rng, admissions),
        "feature_slots": slots,
        "tree_nodes": generate_trees(rng, used_slot_ids, [0, 1, 2, 3] + [4] * 10),
    }


def make_empty_tables(dataset):
    """Return the dataset with every table empty except the stored model tables."""
    return {
        name: dataset[name] if name in ("feature_slots", "tree_nodes") else []
        for name in dataset
    }


def make_no_readmission_tables(dataset):
    """Return the dataset with null encounter stop times, all-zero labels and null cohort income."""
    return {
        **dataset,
        "encounters": [dict(row, stop_time=None) for row in dataset["encounters"]],
        "study_cohort": [
            dict(row, readmitted_30d=0, income=None) for row in dataset["study_cohort"]
        ],
    }


def to_arrow_table(name, rows):
    """Convert rows to an Arrow table using the named table's declared schema."""
    columns = {**schemas.TABLES[name]}
    if name == "feature_slots":
        del columns["n_rows"], columns["intercept"]
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def write(dataset, output_dir):
    """Write each table as a Parquet file and return the output directory path."""
    for name, rows in dataset.items():
        pq.write_table(to_arrow_table(name, rows), f"{output_dir}/{name}.parquet")
    return str(output_dir)
