"""Reference SQL for the jobs, written for DuckDB over the tables registered as views under
their own names (encounter_extract, id_mapping_lines, specialty_groups, profile_baseline).

Each constant is an independent statement of what one job returns; the tests run it next to
the Spark job on the same data and compare the rows. The fragments at the top restate the
staging and cleaning rules in SQL so that every downstream statement starts from the raw
extract, as the jobs do.
"""

from __future__ import annotations

from wardstat import presets

# Integer text: ASCII digits with an optional sign, surrounded by characters up to U+0020.
_INT_RE = r"[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*"


def _int(expr: str, typ: str) -> str:
    return (f"(CASE WHEN regexp_full_match({expr}, '{_INT_RE}') "
            f"THEN TRY_CAST(regexp_extract({expr}, '[+-]?[0-9]+') AS {typ}) END)")


def _diag_group(c: str) -> str:
    stem = (f"(CASE WHEN regexp_matches({c}, '^[0-9]') AND regexp_full_match(split_part({c}, '.', 1), '[0-9]+') "
            f"THEN TRY_CAST(split_part({c}, '.', 1) AS BIGINT) END)")
    parts = [f"WHEN {c} IS NULL OR {c} = '?' THEN 'Unknown'",
             f"WHEN starts_with({c}, '250') THEN 'Diabetes'"]
    for group, spans in presets.DIAGNOSIS_GROUP_RANGES:
        cond = " OR ".join(f"{stem} BETWEEN {lo} AND {hi}" for lo, hi in spans)
        parts.append(f"WHEN {cond} THEN '{group}'")
    return "(CASE " + " ".join(parts) + " ELSE 'Other' END)"


def _rate(num: str, den: str) -> str:
    return f"(CASE WHEN {den} > 0 THEN CAST((20000 * ({num}) + ({den})) // (2 * ({den})) AS DOUBLE) / 100 END)"


def _mean(total: str, n: str) -> str:
    mag = f"((200 * abs({total}) + ({n})) // (2 * ({n})))"
    return f"(CASE WHEN {n} > 0 THEN CAST(sign({total}) * {mag} AS DOUBLE) / 100 END)"


_MEASURE_CHECKS = " AND ".join(
    f"({raw} IS NULL OR {raw} = '?' OR {_int(f'nullif({raw}, {chr(39)}?{chr(39)})', 'INTEGER')} IS NOT NULL)"
    for name, raw, kind, _ in presets.STAGED_LAYOUT if kind == "int")
_LENGTH_CHECKS = " AND ".join(
    f"coalesce(length({raw}), 0) <= {n}" for _, raw, kind, n in presets.STAGED_LAYOUT if n)

# Staged rows: typed, with every constraint of the staging job applied.
STAGED_ENCOUNTERS_SQL = f"""
SELECT
  {_int('encounter_id', 'BIGINT')} AS encounter_id,
  {_int('patient_nbr', 'BIGINT')} AS patient_id,
  age, gender, admission_type_id AS admission_type,
  {_int("nullif(time_in_hospital, '?')", 'INTEGER')} AS length_of_stay,
  diag_1 AS primary_diagnosis_code,
  {_int("nullif(num_lab_procedures, '?')", 'INTEGER')} AS num_lab_procedures,
  {_int("nullif(num_medications, '?')", 'INTEGER')} AS num_medications,
  {_int("nullif(number_emergency, '?')", 'INTEGER')} AS number_emergency_visits,
  {_int("nullif(number_inpatient, '?')", 'INTEGER')} AS number_inpatient_visits,
  discharge_disposition_id AS discharge_disposition,
  readmitted AS readmitted_flag
FROM encounter_extract
WHERE encounter_id IS NOT NULL AND {_int('encounter_id', 'BIGINT')} IS NOT NULL
  AND patient_nbr IS NOT NULL AND {_int('patient_nbr', 'BIGINT')} IS NOT NULL
  AND {_MEASURE_CHECKS}
  AND {_LENGTH_CHECKS}
  AND {_int('encounter_id', 'BIGINT')} IN (
      SELECT k FROM (SELECT {_int('encounter_id', 'BIGINT')} AS k FROM encounter_extract
                     WHERE encounter_id IS NOT NULL) GROUP BY k HAVING count(*) = 1 AND k IS NOT NULL)
"""

_ADMISSION_DECODED = ("(CASE " + " ".join(
    f"WHEN {_int('admission_type', 'BIGINT')} = {k} THEN '{v}'" for k, v in presets.ADMISSION_TYPE_NAMES.items())
    + " ELSE admission_type END)")

# Clean narrow rows from the staged rows.
CLEAN_NARROW_SQL = f"""
SELECT encounter_id, patient_id,
  CASE WHEN upper(gender) IN ('M', 'MALE') THEN 'Male'
       WHEN upper(gender) IN ('F', 'FEMALE') THEN 'Female' ELSE 'Unknown/Other' END AS gender_clean,
  CASE WHEN age IS NULL OR age = '?' THEN 'Unknown' ELSE age END AS age_group,
  coalesce(length_of_stay, 0) AS length_of_stay,
  coalesce(num_lab_procedures, 0) AS num_lab_procedures,
  coalesce(num_medications, 0) AS num_medications,
  coalesce(number_emergency_visits, 0) AS number_emergency_visits,
  coalesce(number_inpatient_visits, 0) AS number_inpatient_visits,
  CASE WHEN upper({_ADMISSION_DECODED}) LIKE '%EMERGENCY%' THEN 'Emergency'
       WHEN upper({_ADMISSION_DECODED}) LIKE '%URGENT%' THEN 'Urgent'
       WHEN upper({_ADMISSION_DECODED}) LIKE '%ELECTIVE%' THEN 'Elective'
       ELSE 'Other/Unknown' END AS admission_type_clean,
  CASE WHEN primary_diagnosis_code IS NULL OR primary_diagnosis_code = '?' THEN 'Unknown'
       ELSE primary_diagnosis_code END AS primary_diag_code,
  CASE WHEN readmitted_flag = '<30' THEN 1 ELSE 0 END AS readmitted_flag_binary,
  {_diag_group('primary_diagnosis_code')} AS primary_diagnosis_group
FROM ({STAGED_ENCOUNTERS_SQL}) s
WHERE patient_id IS NOT NULL AND gender IS NOT NULL AND gender NOT IN ('Unknown/Invalid', 'Unknown')
"""

READMISSION_RATE_BY_DIAGNOSIS_SQL = f"""
SELECT primary_diagnosis_group,
       CAST(count(*) AS BIGINT) AS total_encounters,
       CAST(sum(readmitted_flag_binary) AS BIGINT) AS readmitted_count,
       {_rate('sum(readmitted_flag_binary)', 'count(*)')} AS readmission_rate
FROM ({CLEAN_NARROW_SQL}) c
GROUP BY primary_diagnosis_group
ORDER BY readmission_rate DESC, primary_diagnosis_group
"""

STAGE_ENCOUNTERS_SQL = STAGED_ENCOUNTERS_SQL

BUILD_CLEAN_NARROW_SQL = CLEAN_NARROW_SQL

PREVIEW_ROWS_SQL = f"SELECT * FROM ({STAGED_ENCOUNTERS_SQL}) s ORDER BY encounter_id LIMIT 5"


def _distribution(col: str, out: str, order: bool) -> str:
    tail = f" ORDER BY {out} NULLS LAST" if order else ""
    return f"""
SELECT {col} AS {out}, CAST(count(*) AS BIGINT) AS encounter_count,
       {_rate('count(*)', '(SELECT count(*) FROM (' + STAGED_ENCOUNTERS_SQL + ') t)')} AS percentage
FROM ({STAGED_ENCOUNTERS_SQL}) s GROUP BY {col}{tail}
"""


AGE_DISTRIBUTION_SQL = _distribution("age", "age", True)
OUTCOME_DISTRIBUTION_SQL = _distribution("readmitted_flag", "readmitted_flag", False)

STAY_BY_RAW_OUTCOME_SQL = f"""
SELECT readmitted_flag, CAST(count(*) AS BIGINT) AS encounters,
       {_mean('sum(length_of_stay)', 'count(length_of_stay)')} AS avg_length_of_stay
FROM ({STAGED_ENCOUNTERS_SQL}) s GROUP BY readmitted_flag
"""

INCLUSION_CRITERIA_SQL = f"""
WITH s AS ({STAGED_ENCOUNTERS_SQL}),
f AS (SELECT coalesce(length_of_stay BETWEEN 1 AND 14, false) AS a,
             coalesce(primary_diagnosis_code IS NOT NULL AND primary_diagnosis_code NOT IN ('', '?'), false) AS b,
             coalesce(num_medications >= 1, false) AS c FROM s)
SELECT * FROM (
  SELECT 'stay_1_to_14' AS criterion, CAST(count(*) FILTER (WHERE a) AS BIGINT) AS eligible,
         CAST(count(*) FILTER (WHERE NOT a) AS BIGINT) AS ineligible FROM f
  UNION ALL SELECT 'valid_primary_diagnosis', CAST(count(*) FILTER (WHERE b) AS BIGINT),
         CAST(count(*) FILTER (WHERE NOT b) AS BIGINT) FROM f
  UNION ALL SELECT 'has_medication', CAST(count(*) FILTER (WHERE c) AS BIGINT),
         CAST(count(*) FILTER (WHERE NOT c) AS BIGINT) FROM f
  UNION ALL SELECT 'all_criteria', CAST(count(*) FILTER (WHERE a AND b AND c) AS BIGINT),
         CAST(count(*) FILTER (WHERE NOT (a AND b AND c)) AS BIGINT) FROM f)
"""

TABLE_SHAPE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'encounter_extract') AS INTEGER) AS column_count
FROM encounter_extract
"""

KEY_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_encounters,
       CAST(count(DISTINCT CASE WHEN patient_nbr <> '?' THEN patient_nbr END) AS BIGINT) AS distinct_patients,
       CAST(count(*) - count(DISTINCT encounter_id) AS BIGINT) AS duplicate_encounters
FROM encounter_extract
"""

VALUE_COUNTS_SQL = """
SELECT 'age' AS column_name, age AS value, CAST(count(*) AS BIGINT) AS row_count FROM encounter_extract GROUP BY age
UNION ALL
SELECT 'readmitted', readmitted, CAST(count(*) AS BIGINT) FROM encounter_extract GROUP BY readmitted
"""

ENCOUNTERS_PER_PATIENT_SQL = """
SELECT patient_nbr, CAST(count(DISTINCT encounter_id) AS BIGINT) AS encounters, CAST(count(*) AS BIGINT) AS rows
FROM encounter_extract WHERE patient_nbr IS NOT NULL AND patient_nbr <> '?' GROUP BY patient_nbr
"""

NUMERIC_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, "
    f"CAST(count(v) AS BIGINT) AS non_null FROM (SELECT {_int(c, 'BIGINT')} AS v FROM encounter_extract)"
    for c in presets.EXTRACT_MEASURES)

DUPLICATE_KEYS_SQL = """
SELECT encounter_id, CAST(count(*) AS BIGINT) AS occurrence_count FROM encounter_extract
WHERE encounter_id IS NOT NULL GROUP BY encounter_id HAVING count(*) > 1
"""

_Q = "nullif({c}, '?')"
RAW_QUALITY_REPORT_SQL = f"""
WITH e AS (SELECT nullif(encounter_id, '?') AS enc, nullif(patient_nbr, '?') AS pat, nullif(gender, '?') AS g,
                  nullif(diag_1, '?') AS d, nullif(age, '?') AS a, nullif(time_in_hospital, '?') AS t
           FROM encounter_extract),
c AS (SELECT
  count(*) - count(DISTINCT enc) - max(CASE WHEN enc IS NULL THEN 1 ELSE 0 END) AS duplicate_encounters,
  count(*) FILTER (WHERE enc IS NULL) AS null_encounters,
  count(*) FILTER (WHERE pat IS NULL) AS null_patients,
  count(*) FILTER (WHERE enc IS NULL OR pat IS NULL) AS rows_missing_any_key,
  count(*) FILTER (WHERE {_int('t', 'BIGINT')} NOT BETWEEN 1 AND 14) AS invalid_stay,
  count(*) FILTER (WHERE g IS NULL OR g IN ('Unknown/Invalid', 'Unknown', '')) AS invalid_gender,
  count(*) FILTER (WHERE d IS NULL OR d = '') AS missing_primary_diagnosis,
  count(*) FILTER (WHERE regexp_full_match(g, '[A-Za-z]+, [A-Za-z]+')) AS name_pattern_leaks,
  count(*) FILTER (WHERE regexp_full_match(d, '[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}')) AS ssn_pattern_leaks,
  count(*) FILTER (WHERE regexp_full_match(a, '[0-9]{{5}}')) AS zip_code_leaks
  FROM e)
SELECT name AS "check", CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM (
  UNPIVOT c ON duplicate_encounters, null_encounters, null_patients, rows_missing_any_key, invalid_stay,
     invalid_gender, missing_primary_diagnosis, name_pattern_leaks, ssn_pattern_leaks, zip_code_leaks
  INTO NAME name VALUE v)
"""

IDENTIFIER_LEAK_SCAN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{name}' AS pattern, "
    f"CAST(count(*) FILTER (WHERE regexp_full_match({c}, '{pat[1:-1]}')) AS BIGINT) AS matches FROM encounter_extract"
    for c in presets.EXTRACT_TEXT_COLUMNS for name, pat in presets.IDENTIFIER_PATTERNS)

_ALL_COLUMNS = ", ".join(presets.EXTRACT_COLUMNS)
_PROFILE_TYPES = {**{c: "string" for c in presets.EXTRACT_TEXT_COLUMNS}, "load_batch": "int", "loaded_at": "timestamp"}
_PROFILE_BASE = f"""
WITH src AS (SELECT {", ".join(f"CAST({c} AS VARCHAR) AS {c}" if c != "loaded_at" else
                           "strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS loaded_at"
                           for c in presets.EXTRACT_COLUMNS)} FROM encounter_extract),
cells AS (SELECT * FROM src UNPIVOT INCLUDE NULLS (v FOR column_name IN ({_ALL_COLUMNS}))),
p AS (SELECT column_name,
        CAST(count(*) FILTER (WHERE v IS NULL OR v IN ('?', 'None', '')) AS BIGINT) AS nulls,
        CAST(count(DISTINCT CASE WHEN v IS NULL OR v IN ('?', 'None', '') THEN NULL ELSE v END) AS BIGINT) AS uniq_values,
        CAST(count(*) AS BIGINT) AS total_data
      FROM cells GROUP BY column_name),
t AS (SELECT * FROM (VALUES {", ".join(f"('{c}', '{t}')" for c, t in _PROFILE_TYPES.items())}) v(column_name, data_type))
SELECT p.column_name, t.data_type, nulls, uniq_values, total_data, {_rate('nulls', 'total_data')} AS null_percentage
FROM p JOIN t USING (column_name)
"""
PROFILE_LANDING_TABLE_SQL = f"SELECT * FROM ({_PROFILE_BASE}) ORDER BY null_percentage DESC, column_name"

MISSING_COLUMNS_RANKED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY null_percentage DESC, column_name) AS INTEGER) AS rank, *
FROM ({_PROFILE_BASE}) WHERE nulls > 0 ORDER BY rank
"""

LATE_ROW_REPORT_SQL = """
WITH e AS (SELECT load_batch, loaded_at,
                  date_diff('day', strptime(CAST(load_batch AS VARCHAR), '%Y%m%d')::DATE,
                            CAST(timezone('UTC', loaded_at) AS DATE)) AS days
           FROM encounter_extract)
SELECT load_batch, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE days > 0) AS BIGINT) AS late_rows,
       CAST(coalesce(max(days) FILTER (WHERE days > 0), 0) AS INTEGER) AS max_days_late,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM e GROUP BY load_batch
"""

_WIDE_KEEP = ("nullif(patient_nbr, '?') IS NOT NULL AND nullif(gender, '?') IS NOT NULL "
              "AND gender NOT IN ('Unknown/Invalid', 'Unknown')")

ROW_COUNT_RECONCILE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS raw_count, CAST(count(*) FILTER (WHERE {_WIDE_KEEP}) AS BIGINT) AS clean_count,
       CAST(count(*) - count(*) FILTER (WHERE {_WIDE_KEEP}) AS BIGINT) AS dropped_count
FROM encounter_extract
"""

# Columns of the wide clean table that the rate statements use.
CLEAN_WIDE_SUBSET_SQL = f"""
SELECT CASE WHEN readmitted = '<30' THEN 1 ELSE 0 END AS readmitted_binary,
       nullif(medical_specialty, '?') AS medical_specialty,
       nullif(discharge_disposition_id, '?') AS discharge_disposition_id,
       {_diag_group("nullif(diag_1, '?')")} AS g1, {_diag_group("nullif(diag_2, '?')")} AS g2,
       {_diag_group("nullif(diag_3, '?')")} AS g3,
       {", ".join(f"nullif({d}, '?') AS {d}" for d in presets.DRUG_COLUMNS)}
FROM encounter_extract WHERE {_WIDE_KEEP}
"""


def _triple(t: str) -> str:
    return (f"CAST(count(*) AS BIGINT) AS total_encounters, CAST(sum({t}) AS BIGINT) AS readmitted_count, "
            f"{_rate(f'sum({t})', 'count(*)')} AS readmission_rate")


DIAGNOSIS_GROUPS_ALL_POSITIONS_SQL = " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS position, g{i} AS diagnosis_group, {_triple('readmitted_binary')} "
    f"FROM ({CLEAN_WIDE_SUBSET_SQL}) w GROUP BY g{i}" for i in (1, 2, 3))

DRUG_STATUS_RATES_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS drug, {d} AS status, {_triple('readmitted_binary')} FROM ({CLEAN_WIDE_SUBSET_SQL}) w GROUP BY {d}"
    for d in presets.DRUG_COLUMNS)

RATE_BY_SPECIALTY_GROUP_SQL = f"""
SELECT coalesce(g.specialty_group, 'Unknown/Other') AS specialty_group, {_triple('readmitted_binary')}
FROM ({CLEAN_WIDE_SUBSET_SQL}) w LEFT JOIN specialty_groups g ON w.medical_specialty = g.medical_specialty
GROUP BY 1 ORDER BY readmission_rate DESC, specialty_group
"""

COLLAPSE_SPECIALTIES_SQL = """
SELECT e.encounter_id, e.loaded_at, e.medical_specialty, coalesce(g.specialty_group, 'Unknown/Other') AS specialty_group,
       CASE WHEN e.payer_code IS NULL OR e.payer_code = '?' THEN 'Unknown' ELSE e.payer_code END AS payer_group
FROM encounter_extract e LEFT JOIN specialty_groups g ON e.medical_specialty = g.medical_specialty
"""

_TIER = ("CASE WHEN number_emergency_visits = 0 THEN '0 Emergency Visits' "
         "WHEN number_emergency_visits BETWEEN 1 AND 2 THEN '1-2 Emergency Visits' ELSE '3+ Emergency Visits' END")

READMISSION_ANALYSIS_REPORT_SQL = f"""
WITH c AS ({CLEAN_NARROW_SQL})
SELECT 'overall' AS report, CAST(NULL AS VARCHAR) AS group_value,
       CAST(count(*) AS BIGINT) AS total_encounters, CAST(coalesce(sum(readmitted_flag_binary), 0) AS BIGINT) AS readmitted_count,
       {_rate('coalesce(sum(readmitted_flag_binary), 0)', 'count(*)')} AS readmission_rate FROM c
UNION ALL SELECT 'age_group', age_group, {_triple('readmitted_flag_binary')} FROM c GROUP BY age_group
UNION ALL SELECT 'primary_diagnosis_group', primary_diagnosis_group, {_triple('readmitted_flag_binary')} FROM c
          GROUP BY primary_diagnosis_group
UNION ALL SELECT 'emergency_visit_tier', {_TIER}, {_triple('readmitted_flag_binary')} FROM c GROUP BY 2
"""

READMISSION_RATE_CUBE_SQL = f"""
SELECT age_group, gender_clean, admission_type_clean, {_triple('readmitted_flag_binary')}
FROM ({CLEAN_NARROW_SQL}) c GROUP BY CUBE (age_group, gender_clean, admission_type_clean)
"""

MEANS_BY_OUTCOME_SQL = f"""
SELECT CASE WHEN readmitted_flag_binary = 1 THEN 'Readmitted' ELSE 'Not Readmitted' END AS readmission_status,
       CAST(count(*) AS BIGINT) AS encounters,
       {_mean('sum(length_of_stay)', 'count(length_of_stay)')} AS avg_length_of_stay,
       {_mean('sum(num_lab_procedures)', 'count(num_lab_procedures)')} AS avg_num_lab_procedures,
       {_mean('sum(num_medications)', 'count(num_medications)')} AS avg_num_medications
FROM ({CLEAN_NARROW_SQL}) c GROUP BY 1
"""

RATE_SERIES_SQL = f"""
WITH c AS ({CLEAN_NARROW_SQL})
SELECT 'age_group' AS dimension, age_group AS group_value, CAST(count(*) AS BIGINT) AS encounters,
       avg(readmitted_flag_binary) AS readmission_fraction FROM c GROUP BY age_group
UNION ALL
SELECT 'primary_diagnosis_group', primary_diagnosis_group, CAST(count(*) AS BIGINT),
       avg(readmitted_flag_binary) FROM c GROUP BY primary_diagnosis_group
"""

_AGE_RISK = " ".join(f"WHEN age_group IN ({', '.join(repr(v) for v in vals)}) THEN {pts}"
                     for vals, pts in presets.RISK_AGE_TERMS)
_GROUP_RISK = " ".join(f"WHEN primary_diagnosis_group = '{g}' THEN {pts}" for g, pts in presets.RISK_GROUP_TERMS)
_MEASURE_RISK = " + ".join(f"least(greatest({c} * {u}, 0), {cap})" for c, u, cap in presets.RISK_MEASURE_TERMS)

ADDITIVE_RISK_SCORE_SQL = f"""
SELECT encounter_id, readmitted_flag_binary,
       CAST(least(greatest({presets.RISK_BASE} + (CASE {_AGE_RISK} ELSE 0 END) + {_MEASURE_RISK}
            + (CASE {_GROUP_RISK} ELSE 0 END), {presets.RISK_BOUNDS[0]}), {presets.RISK_BOUNDS[1]}) AS DOUBLE) / 1000
         AS risk_score
FROM ({CLEAN_NARROW_SQL}) c
"""

CONFUSION_MATRIX_SQL = f"""
WITH s AS ({ADDITIVE_RISK_SCORE_SQL}),
g AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(actual, predicted))
SELECT g.actual, g.predicted, CAST(count(s.encounter_id) AS BIGINT) AS row_count
FROM g LEFT JOIN s ON s.readmitted_flag_binary = g.actual AND (CASE WHEN s.risk_score > 0.5 THEN 1 ELSE 0 END) = g.predicted
GROUP BY g.actual, g.predicted
"""

ROC_AUC_SQL = f"""
WITH s AS ({ADDITIVE_RISK_SCORE_SQL}),
pos AS (SELECT risk_score FROM s WHERE readmitted_flag_binary = 1),
neg AS (SELECT risk_score FROM s WHERE readmitted_flag_binary <> 1),
r AS (SELECT risk_score, count(*) FILTER (WHERE readmitted_flag_binary = 1) AS p,
             count(*) FILTER (WHERE readmitted_flag_binary <> 1) AS n FROM s GROUP BY risk_score),
pairs AS (SELECT sum(a.p * b.n * CASE WHEN a.risk_score > b.risk_score THEN 1.0
                                      WHEN a.risk_score = b.risk_score THEN 0.5 ELSE 0 END) AS w FROM r a, r b)
SELECT CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0
            THEN (SELECT w FROM pairs) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc,
       CAST((SELECT count(*) FROM pos) AS BIGINT) AS positives, CAST((SELECT count(*) FROM neg) AS BIGINT) AS negatives
"""

BOX_STATS_SQL = f"""
WITH c AS ({CLEAN_NARROW_SQL}),
q AS (SELECT readmitted_flag_binary, count(*) AS n,
             quantile_cont(number_emergency_visits, 0.25) AS q1, quantile_cont(number_emergency_visits, 0.5) AS median,
             quantile_cont(number_emergency_visits, 0.75) AS q3 FROM c GROUP BY 1)
SELECT q.readmitted_flag_binary, CAST(q.n AS BIGINT) AS n, q1, median, q3,
       CAST(min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS DOUBLE) AS lower_whisker,
       CAST(max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS DOUBLE) AS upper_whisker,
       CAST(count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM q JOIN (SELECT readmitted_flag_binary, number_emergency_visits AS v FROM c) d USING (readmitted_flag_binary)
GROUP BY q.readmitted_flag_binary, q.n, q1, median, q3
"""

_MEASURE_REASONS = ", ".join(
    f"CASE WHEN {raw} IS NOT NULL AND {raw} <> '?' AND {_int(raw, 'INTEGER')} IS NULL "
    f"THEN 'bad_integer:{name}' END"
    for name, raw, kind, _ in presets.STAGED_LAYOUT if kind == "int" and name not in ("encounter_id", "patient_id"))
_LENGTH_REASONS = ", ".join(
    f"CASE WHEN length({raw}) > {n} THEN 'too_long:{name}' END" for name, raw, kind, n in presets.STAGED_LAYOUT if n)

STAGING_REJECTIONS_SQL = f"""
WITH e AS (SELECT *, {_int('encounter_id', 'BIGINT')} AS k FROM encounter_extract),
d AS (SELECT coalesce(CAST(k AS VARCHAR), chr(0) || encounter_id) AS dk FROM e WHERE encounter_id IS NOT NULL
      GROUP BY 1 HAVING count(*) > 1),
r AS (SELECT e.encounter_id, e.patient_nbr, e.load_batch, e.loaded_at,
        list_sort(list_distinct(list_filter([
          CASE WHEN e.encounter_id IS NULL THEN 'null_key' END,
          CASE WHEN e.encounter_id IS NOT NULL AND e.k IS NULL THEN 'bad_key' END,
          CASE WHEN d.dk IS NOT NULL THEN 'duplicate_key' END,
          CASE WHEN e.patient_nbr IS NULL THEN 'null_patient' END,
          CASE WHEN e.patient_nbr IS NOT NULL AND {_int('e.patient_nbr', 'BIGINT')} IS NULL THEN 'bad_patient' END,
          {_MEASURE_REASONS}, {_LENGTH_REASONS}], lambda x: x IS NOT NULL))) AS reasons
      FROM e LEFT JOIN d ON coalesce(CAST(e.k AS VARCHAR), chr(0) || e.encounter_id) = d.dk)
SELECT * FROM r WHERE len(reasons) > 0
"""

_STAGED_TYPES = {name: ("long" if kind == "long" else kind) for name, _, kind, _ in presets.STAGED_LAYOUT}
COLUMN_PROFILE_TYPED_SQL = f"""
WITH src AS (SELECT {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in presets.STAGED_COLUMNS)}
             FROM ({STAGED_ENCOUNTERS_SQL}) s),
cells AS (SELECT * FROM src UNPIVOT INCLUDE NULLS (v FOR column_name IN ({", ".join(presets.STAGED_COLUMNS)}))),
p AS (SELECT column_name, count(*) FILTER (WHERE v IS NULL) AS nulls, count(DISTINCT v) AS d, count(*) AS total
      FROM cells GROUP BY column_name),
t AS (SELECT * FROM (VALUES {", ".join(f"({i + 1}, '{c}', '{_STAGED_TYPES[c]}')" for i, c in enumerate(presets.STAGED_COLUMNS))})
      v(position, column_name, data_type))
SELECT CAST(t.position AS INTEGER) AS position, t.column_name, t.data_type, CAST(nulls AS BIGINT) AS nulls,
       CAST(d + CASE WHEN nulls > 0 THEN 1 ELSE 0 END AS BIGINT) AS uniq_values, CAST(total AS BIGINT) AS total_data,
       {_rate('nulls', 'total')} AS null_percentage
FROM t JOIN p USING (column_name) ORDER BY position
"""

PROFILE_DRIFT_SQL = f"""
WITH cur AS ({_PROFILE_BASE})
SELECT coalesce(cur.column_name, b.column_name) AS column_name,
       b.null_percentage AS baseline_null_percentage, cur.null_percentage AS current_null_percentage,
       CAST(CAST(cur.null_percentage AS DECIMAL(12, 2)) - CAST(b.null_percentage AS DECIMAL(12, 2)) AS DOUBLE)
         AS null_pct_change,
       CAST(b.uniq_values AS BIGINT) AS baseline_uniq_values, cur.uniq_values AS current_uniq_values,
       CASE WHEN b.column_name IS NULL THEN 'added' WHEN cur.column_name IS NULL THEN 'removed'
            WHEN abs(CAST(cur.null_percentage AS DECIMAL(12, 2)) - CAST(b.null_percentage AS DECIMAL(12, 2))) >= 5
              THEN 'drifted' ELSE 'stable' END AS status
FROM cur FULL OUTER JOIN profile_baseline b ON cur.column_name = b.column_name
"""

NORMALIZE_NULL_TOKENS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN ('?', 'None', '') THEN NULL ELSE {c} END AS {c}" for c in presets.EXTRACT_TEXT_COLUMNS
) + ", load_batch, loaded_at FROM encounter_extract"


def _initcap(c: str) -> str:
    return f"array_to_string(list_transform(string_split({c}, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')"


BUILD_CLEAN_WIDE_SQL = "SELECT " + ", ".join(
    (f"coalesce({_int(f'nullif({c}, {chr(39)}?{chr(39)})', 'INTEGER')}, 0) AS {c}" if c in presets.WIDE_MEASURES
     else f"nullif({c}, '?') AS {c}") for c in presets.EXTRACT_TEXT_COLUMNS
) + f""", load_batch, loaded_at,
  {_initcap("nullif(gender, '?')")} AS gender_clean,
  CASE WHEN readmitted = '<30' THEN 1 ELSE 0 END AS readmitted_binary,
  {_diag_group("nullif(diag_1, '?')")} AS primary_diagnosis_group
FROM encounter_extract WHERE {_WIDE_KEEP}"""

# The stacked lookup file parsed into (domain, code, description).
CODE_LOOKUPS_SQL = r"""
WITH l AS (SELECT line_no, regexp_replace(line, '\r$', '') AS t FROM id_mapping_lines),
h AS (SELECT line_no, t,
        CASE WHEN ends_with(t, ',description') AND NOT starts_with(t, ',')
             THEN substr(t, 1, length(t) - 12) END AS header FROM l),
o AS (SELECT *, (SELECT h2.header FROM h h2 WHERE h2.header IS NOT NULL AND h2.line_no < h.line_no
                 ORDER BY h2.line_no DESC LIMIT 1) AS domain FROM h),
r AS (SELECT domain, trim(split_part(t, ',', 1)) AS code_text,
             trim(substr(t, length(split_part(t, ',', 1)) + 2)) AS rest
      FROM o WHERE header IS NULL AND trim(t) NOT IN (',', '') AND domain IS NOT NULL)
SELECT domain, TRY_CAST(code_text AS INTEGER) AS code,
       trim(CASE WHEN regexp_full_match(rest, '".*"') THEN replace(substr(rest, 2, length(rest) - 2), '""', '"')
                 ELSE rest END) AS description
FROM r
"""
LOAD_CODE_LOOKUPS_SQL = CODE_LOOKUPS_SQL

DECODE_ENCOUNTER_CODES_SQL = f"""
WITH lk AS ({CODE_LOOKUPS_SQL})
SELECT e.encounter_id, e.loaded_at,
  e.admission_type_id, a.description AS admission_type_desc,
  e.discharge_disposition_id, d.description AS discharge_disposition_desc,
  e.admission_source_id, s.description AS admission_source_desc
FROM encounter_extract e
LEFT JOIN lk a ON a.domain = 'admission_type_id' AND a.code = {_int('e.admission_type_id', 'BIGINT')}
LEFT JOIN lk d ON d.domain = 'discharge_disposition_id' AND d.code = {_int('e.discharge_disposition_id', 'BIGINT')}
LEFT JOIN lk s ON s.domain = 'admission_source_id' AND s.code = {_int('e.admission_source_id', 'BIGINT')}
"""

UNMAPPED_CODES_SQL = f"""
WITH lk AS ({CODE_LOOKUPS_SQL}),
c AS ({" UNION ALL ".join(f"SELECT '{d}' AS domain, {d} AS code_text FROM encounter_extract" for d in presets.CODE_DOMAINS)})
SELECT c.domain, c.code_text, CAST(count(*) AS BIGINT) AS rows FROM c
WHERE NOT EXISTS (SELECT 1 FROM lk WHERE lk.domain = c.domain AND lk.code = {_int('c.code_text', 'BIGINT')})
GROUP BY c.domain, c.code_text
"""

RATE_BY_DISCHARGE_DISPOSITION_SQL = f"""
WITH lk AS ({CODE_LOOKUPS_SQL}),
g AS (SELECT discharge_disposition_id, {_triple('readmitted_binary')} FROM ({CLEAN_WIDE_SUBSET_SQL}) w GROUP BY 1)
SELECT g.discharge_disposition_id, lk.description, total_encounters, readmitted_count, readmission_rate
FROM g LEFT JOIN lk ON lk.domain = 'discharge_disposition_id' AND lk.code = {_int('g.discharge_disposition_id', 'BIGINT')}
"""

_STATE_COLUMNS = list(dict.fromkeys(raw for _, raw, _, _ in presets.STAGED_LAYOUT))

# The current version of every keyed encounter, typed and checked without the uniqueness rule.
CURRENT_STAGED_SQL = f"""
WITH v AS (SELECT {_int('encounter_id', 'BIGINT')} AS k, * FROM encounter_extract
           WHERE {_int('encounter_id', 'BIGINT')} IS NOT NULL),
cur AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY k ORDER BY loaded_at DESC) = 1)
SELECT
  k AS encounter_id,
  {_int('patient_nbr', 'BIGINT')} AS patient_id,
  age, gender, admission_type_id AS admission_type,
  {_int("nullif(time_in_hospital, '?')", 'INTEGER')} AS length_of_stay,
  diag_1 AS primary_diagnosis_code,
  {_int("nullif(num_lab_procedures, '?')", 'INTEGER')} AS num_lab_procedures,
  {_int("nullif(num_medications, '?')", 'INTEGER')} AS num_medications,
  {_int("nullif(number_emergency, '?')", 'INTEGER')} AS number_emergency_visits,
  {_int("nullif(number_inpatient, '?')", 'INTEGER')} AS number_inpatient_visits,
  discharge_disposition_id AS discharge_disposition,
  readmitted AS readmitted_flag, load_batch, loaded_at
FROM cur
WHERE patient_nbr IS NOT NULL AND {_int('patient_nbr', 'BIGINT')} IS NOT NULL
  AND {_MEASURE_CHECKS}
  AND {_LENGTH_CHECKS}
"""
UPSERT_STAGED_ENCOUNTERS_SQL = CURRENT_STAGED_SQL
STREAM_STAGE_ENCOUNTERS_SQL = CURRENT_STAGED_SQL

STREAM_RATE_BY_DIAGNOSIS_SQL = READMISSION_RATE_BY_DIAGNOSIS_SQL.replace(
    CLEAN_NARROW_SQL, CLEAN_NARROW_SQL.replace(STAGED_ENCOUNTERS_SQL, CURRENT_STAGED_SQL))

STREAM_BATCH_QUALITY_SQL = f"""
SELECT load_batch, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE encounter_id IS NULL OR encounter_id = '?') AS BIGINT) AS null_encounters,
  CAST(count(*) FILTER (WHERE patient_nbr IS NULL OR patient_nbr = '?') AS BIGINT) AS missing_patients,
  CAST(count(*) FILTER (WHERE {_int('time_in_hospital', 'BIGINT')} NOT BETWEEN 1 AND 14) AS BIGINT) AS invalid_stays,
  CAST(count(*) FILTER (WHERE diag_1 IS NULL OR diag_1 IN ('', '?')) AS BIGINT) AS missing_primary_diagnoses,
  CAST(count(*) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE)
                              > strptime(CAST(load_batch AS VARCHAR), '%Y%m%d')::DATE) AS BIGINT) AS late_rows
FROM encounter_extract GROUP BY load_batch
"""

_OTHER_TEXT = [c for c in presets.EXTRACT_TEXT_COLUMNS if c != "encounter_id"]
RESENT_ENCOUNTER_CHANGES_SQL = f"""
WITH v AS (SELECT DISTINCT ON (encounter_id, loaded_at) * FROM encounter_extract WHERE encounter_id IS NOT NULL),
c AS (SELECT encounter_id, loaded_at, column_name, val FROM v
      UNPIVOT INCLUDE NULLS (val FOR column_name IN ({", ".join(_OTHER_TEXT)}))),
w AS (SELECT *, lag(val) OVER (PARTITION BY encounter_id, column_name ORDER BY loaded_at) AS old_value,
             lag(loaded_at) OVER (PARTITION BY encounter_id, column_name ORDER BY loaded_at) AS old_loaded_at FROM c)
SELECT encounter_id, column_name, old_value, val AS new_value, old_loaded_at, loaded_at AS new_loaded_at
FROM w WHERE old_loaded_at IS NOT NULL AND old_value IS DISTINCT FROM val
"""

_RISK_HIST = f"""
r AS ({ADDITIVE_RISK_SCORE_SQL}),
h AS (SELECT risk_score AS t, count(*) FILTER (WHERE readmitted_flag_binary = 1) AS p,
             count(*) FILTER (WHERE readmitted_flag_binary <> 1) AS n FROM r GROUP BY risk_score),
c AS (SELECT t, sum(p) OVER (ORDER BY t DESC) AS pge, sum(n) OVER (ORDER BY t DESC) AS nge,
             sum(p) OVER () AS pt, sum(n) OVER () AS nt FROM h)
"""

ROC_CURVE_SQL = f"""
WITH {_RISK_HIST}
SELECT CAST('Infinity' AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT t, CASE WHEN nt > 0 THEN nge / nt END, CASE WHEN pt > 0 THEN pge / pt END FROM c
"""

PR_CURVE_SQL = f"""
WITH {_RISK_HIST}
SELECT t AS threshold, pge / (pge + nge) AS precision, CASE WHEN pt > 0 THEN pge / pt END AS recall FROM c
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH s AS ({ADDITIVE_RISK_SCORE_SQL}),
k AS (SELECT CAST(count(*) FILTER (WHERE readmitted_flag_binary = 1 AND risk_score > 0.5) AS DOUBLE) AS tp,
             CAST(count(*) FILTER (WHERE readmitted_flag_binary = 0 AND risk_score > 0.5) AS DOUBLE) AS fp,
             CAST(count(*) FILTER (WHERE readmitted_flag_binary = 1 AND risk_score <= 0.5) AS DOUBLE) AS fn,
             CAST(count(*) FILTER (WHERE readmitted_flag_binary = 0 AND risk_score <= 0.5) AS DOUBLE) AS tn FROM s),
m AS (SELECT *,
        CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
        tn + fp AS s0, tp + fn AS s1, tp + fp + fn + tn AS n FROM k),
f AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
               CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1 FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0 END,
                 CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0 END,
                 CASE WHEN n > 0 THEN (f0 * s0 + f1 * s1) / n ELSE 0 END, CAST(n AS BIGINT) FROM f
"""

OUTCOME_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS feature, CASE WHEN var_pop({m}) > 0 AND var_pop(readmitted_flag_binary) > 0 "
    f"THEN corr({m}, readmitted_flag_binary) END AS correlation, CAST(count(*) AS BIGINT) AS n "
    f"FROM ({CLEAN_NARROW_SQL}) c" for m in presets.NUMERIC_FEATURES)

UNPIVOT_CELLS_SQL = f"""
SELECT __id AS encounter_id, loaded_at, column_name, col_value FROM
  (SELECT encounter_id AS __id, * FROM encounter_extract)
  UNPIVOT INCLUDE NULLS (col_value FOR column_name IN ({", ".join(presets.EXTRACT_TEXT_COLUMNS)}))
"""

JDBC_TABLE_EXPORT_SQL = CLEAN_NARROW_SQL

VALIDATE_CLEAN_TABLE_SQL = f"""
WITH c AS ({CLEAN_NARROW_SQL}),
k AS (SELECT
  count(*) FILTER (WHERE gender_clean = 'Unknown/Invalid') AS invalid_gender,
  count(*) FILTER (WHERE readmitted_flag_binary IS NULL OR readmitted_flag_binary NOT IN (0, 1)) AS non_binary_target,
  count(*) FILTER (WHERE gender_clean IS NULL) AS null_gender,
  count(*) FILTER (WHERE primary_diagnosis_group IS NULL) AS null_diagnosis_group,
  count(*) FILTER (WHERE age_group IS NULL) AS null_age_group,
  count(*) FILTER (WHERE length_of_stay < 0 OR num_lab_procedures < 0 OR num_medications < 0) AS negative_measures,
  (SELECT count(*) FROM encounter_extract) - count(*) AS dropped_rows
  FROM c)
SELECT name AS "check", CAST(v AS BIGINT) AS violations, v = 0 AS passed,
       name IN ('invalid_gender', 'non_binary_target', 'null_gender', 'null_diagnosis_group') AS gate
FROM (UNPIVOT k ON invalid_gender, non_binary_target, null_gender, null_diagnosis_group, null_age_group,
      negative_measures, dropped_rows INTO NAME name VALUE v)
"""

STAGING_REJECTION_SUMMARY_SQL = f"""
SELECT load_batch, reason, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT load_batch, unnest(reasons) AS reason FROM ({STAGING_REJECTIONS_SQL}) r)
GROUP BY load_batch, reason
"""

RATE_BY_ADMISSION_SOURCE_SQL = f"""
WITH lk AS ({CODE_LOOKUPS_SQL}),
w AS (SELECT nullif(admission_source_id, '?') AS admission_source_id,
             CASE WHEN readmitted = '<30' THEN 1 ELSE 0 END AS readmitted_binary
      FROM encounter_extract WHERE {_WIDE_KEEP}),
g AS (SELECT admission_source_id, {_triple('readmitted_binary')} FROM w GROUP BY 1)
SELECT g.admission_source_id, lk.description, total_encounters, readmitted_count, readmission_rate
FROM g LEFT JOIN lk ON lk.domain = 'admission_source_id' AND lk.code = {_int('g.admission_source_id', 'BIGINT')}
"""

GENDER_DOMAIN_SQL = f"SELECT DISTINCT gender_clean FROM ({CLEAN_NARROW_SQL}) c"

TARGET_DOMAIN_COUNTS_SQL = f"""
SELECT readmitted_flag_binary, CAST(count(*) AS BIGINT) AS counts FROM ({CLEAN_NARROW_SQL}) c
GROUP BY readmitted_flag_binary
"""
