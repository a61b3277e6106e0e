"""DuckDB reference SQL for the source record queries."""

from bounceback.queries.inputs_sql import number, to_utc

_TABLES = (
    "patients",
    "encounters",
    "conditions",
    "medications",
    "clinical_procedures",
    "observations",
)

_CSV_FIELD_PATTERN = """("([^"]|"")*"|[^",]*)"""
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _is_valid_date(expr: str) -> str:
    return f"""(regexp_full_match({expr}, '{_DATE_PATTERN}') AND {expr} NOT LIKE '0000%'
        AND try_cast({expr} AS DATE) IS NOT NULL)"""


def _is_valid_timestamp(expr: str) -> str:
    return f"""(regexp_full_match({expr}, '{_DATE_PATTERN}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z')
        AND {_is_valid_date(f"left({expr}, 10)")})"""


def _is_valid_amount(expr: str) -> str:
    return f"regexp_full_match({expr}, '-?[0-9]+([.][0-9]+)?')"


def _union_over_tables(template: str, tables: tuple[str, ...] = _TABLES) -> str:
    return " UNION ALL ".join(
        f"({template.replace('@table', table)})" for table in tables
    )


_SPLIT_LINES = f"""
lines AS (
    SELECT file_name, line_no,
        CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
            regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1),
            lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        ) END AS fields
    FROM export_lines
),
headers AS (SELECT file_name, fields AS names FROM lines WHERE line_no = 1)"""

VALIDATED_ENCOUNTER_LINES = f"""
WITH {_SPLIT_LINES},
bound AS (
    SELECT file_name, line_no, names, fields,
        ['Id', 'START', 'STOP', 'PATIENT', 'ENCOUNTERCLASS', 'REASONDESCRIPTION',
         'TOTAL_CLAIM_COST', 'PAYER_COVERAGE'] AS wanted,
        list_transform(wanted, lambda name: fields[list_position(names, name)]) AS f
    FROM lines LEFT JOIN headers USING (file_name)
    WHERE file_name LIKE 'encounters/%' AND line_no <> 1
),
checked AS (
    SELECT file_name, line_no, CASE
        WHEN names IS NULL OR NOT list_has_all(names, wanted) THEN 'header'
        WHEN fields IS NULL OR len(fields) <> len(names) THEN 'shape'
        WHEN f[1] IS NULL OR f[4] IS NULL THEN 'key'
        WHEN f[2] IS NOT NULL AND NOT {_is_valid_timestamp("f[2]")}
          OR f[3] IS NOT NULL AND NOT {_is_valid_timestamp("f[3]")}
          OR NOT {_is_valid_amount("f[7]")} OR NOT {_is_valid_amount("f[8]")} THEN 'value'
        END AS problem, CASE WHEN problem IS NULL THEN f END AS good
    FROM bound
)
SELECT file_name, line_no, problem, good[1] AS id, good[2]::TIMESTAMPTZ AS start_time,
    good[3]::TIMESTAMPTZ AS stop_time, good[4] AS patient, good[5] AS encounterclass,
    good[6] AS reasondescription, good[7]::DOUBLE AS total_claim_cost,
    good[8]::DOUBLE AS payer_coverage
FROM checked"""

CLAIMS_SCHEMA = f"""
WITH {_SPLIT_LINES},
cells AS (
    SELECT line_no, unnest(names) AS column_name, unnest(fields) AS field
    FROM lines JOIN headers USING (file_name)
    WHERE file_name LIKE 'claims/%' AND len(fields) = len(names)
)
SELECT column_name, CASE
    WHEN count(cell) = 0 THEN 'string'
    WHEN bool_and(regexp_full_match(cell, '-?[0-9]{{1,18}}')) THEN 'bigint'
    WHEN bool_and({_is_valid_amount("cell")}) THEN 'double'
    WHEN bool_and(cell IS NULL OR {_is_valid_date("cell")}) THEN 'date'
    WHEN bool_and(cell IS NULL OR {_is_valid_timestamp("cell")}) THEN 'timestamp'
    ELSE 'string' END AS inferred_type, count(cell) AS n_values
FROM (SELECT column_name, CASE WHEN line_no <> 1 THEN field END AS cell FROM cells)
WHERE column_name IS NOT NULL GROUP BY column_name"""

LATEST_UPDATES = """
SELECT * FROM encounter_updates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1"""

CORRECTED_ENCOUNTERS = f"""
SELECT id, patient, start_time, stop_time, encounterclass, reasondescription, total_claim_cost,
    payer_coverage, update_id
FROM (
    SELECT * FROM encounters WHERE id NOT IN (SELECT id FROM encounter_updates)
    UNION ALL BY NAME
    SELECT * FROM ({LATEST_UPDATES}) WHERE NOT is_deleted
)"""

TABLE_PROFILE = _union_over_tables("""
SELECT '@table' AS table_name, count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE @table)) AS n_columns
FROM @table""")

COLUMN_PROFILE = _union_over_tables("""
SELECT '@table' AS table_name, column_name, (SELECT count(*) FROM @table) AS n_rows,
    (SELECT count(*) FROM @table) - coalesce(sum(copies), 0)::BIGINT AS n_null,
    count(cell) AS n_distinct, coalesce(max(copies), 0) AS top_count
FROM (DESCRIBE @table) LEFT JOIN (
    SELECT column_name, cell, count(*) AS copies
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM @table) ON COLUMNS(*)
          INTO NAME column_name VALUE cell)
    GROUP BY ALL
) USING (column_name)
GROUP BY column_name""")

_ENCOUNTER_INTEGRITY_CHECKS = f"""
UNPIVOT (
    SELECT 'encounters' AS table_name, count(*) AS n_rows,
        count(*) FILTER (p.id IS NULL) AS unknown_patient,
        count(*) FILTER (start_time IS NULL OR stop_time IS NULL) AS missing_time,
        count(*) FILTER (stop_time < start_time) AS reversed_time,
        count(*) FILTER ({to_utc("start_time")}::DATE < birthdate) AS before_birth,
        count(*) FILTER (encounterclass NOT IN ('inpatient', 'emergency')
            AND trim(lower(encounterclass), ' ') IN ('inpatient', 'emergency')) AS misspelled_class
    FROM encounters e LEFT JOIN patients p ON p.id = e.patient
) ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME check_name VALUE n_failed"""

_CLINICAL_INTEGRITY_CHECKS = """
UNPIVOT (
    SELECT '@table' AS table_name, count(*) AS n_rows,
        count(*) FILTER (t.encounter IS NULL) AS missing_encounter,
        count(*) FILTER (t.encounter IS NOT NULL AND e.id IS NULL) AS unknown_encounter,
        count(*) FILTER (t.patient <> e.patient) AS other_patient,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM @table)) AS repeated_row
    FROM @table t LEFT JOIN encounters e ON e.id = t.encounter
) ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME check_name VALUE n_failed"""

INTEGRITY_REPORT = f"""
SELECT table_name, check_name, n_rows, n_failed
FROM (({_ENCOUNTER_INTEGRITY_CHECKS}) UNION ALL {_union_over_tables(_CLINICAL_INTEGRITY_CHECKS, _TABLES[2:5])})"""

OBSERVATION_SUMMARY = f"""
SELECT code, units, count(*) AS n, count(reading) AS n_numeric, min(reading) AS min_value,
    avg(reading) AS mean_value, max(reading) AS max_value
FROM (SELECT *, {number("obs_value")} AS reading FROM observations) GROUP BY code, units"""

FIRST_SEARCH_HITS = """
SELECT * FROM encounters
WHERE list_bool_or([UNPACK(regexp_matches(COLUMNS(*)::VARCHAR, 'diabetes|inpatient', 'i'))])
ORDER BY id LIMIT 500"""

# This query casts timestamps to strings, so the session time zone must be UTC.
HITS_BY_PATIENT = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, {"id" if table == "patients" else "patient"} AS patient_id,
    count(*) AS n_hits
FROM {table}
WHERE list_bool_or([UNPACK(
    regexp_matches(COLUMNS(*)::VARCHAR, 'diabet(es|ic)|ölvenmark|^2024-02-29', 'i')
)])
GROUP BY patient_id""" for table in _TABLES)
