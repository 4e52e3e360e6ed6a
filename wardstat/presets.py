"""Clinical constants of the encounter extract and the staged table.

Everything that names a column, a token or a code list lives here, so the generic
operators stay free of the extract's spelling.
"""

from __future__ import annotations

# The 23 diabetes drug columns, in extract order.
DRUG_COLUMNS = [
    "metformin", "repaglinide", "nateglinide", "chlorpropamide", "glimepiride",
    "acetohexamide", "glipizide", "glyburide", "tolbutamide", "pioglitazone",
    "rosiglitazone", "acarbose", "miglitol", "troglitazone", "tolazamide", "examide",
    "citoglipton", "insulin", "glyburide_metformin", "glipizide_metformin",
    "glimepiride_pioglitazone", "metformin_rosiglitazone", "metformin_pioglitazone",
]

# The 50 text columns of the landing extract, in extract order.
EXTRACT_TEXT_COLUMNS = [
    "encounter_id", "patient_nbr", "race", "gender", "age", "weight",
    "admission_type_id", "discharge_disposition_id", "admission_source_id",
    "time_in_hospital", "payer_code", "medical_specialty", "num_lab_procedures",
    "num_procedures", "num_medications", "number_outpatient", "number_emergency",
    "number_inpatient", "diag_1", "diag_2", "diag_3", "number_diagnoses",
    "max_glu_serum", "a1c_result",
    *DRUG_COLUMNS,
    "change", "diabetes_med", "readmitted",
]

# Delivery metadata appended by the landing job.
BATCH_COLUMN = "load_batch"
LOADED_AT_COLUMN = "loaded_at"
EXTRACT_COLUMNS = [*EXTRACT_TEXT_COLUMNS, BATCH_COLUMN, LOADED_AT_COLUMN]

KEY_COLUMN = "encounter_id"
PATIENT_COLUMN = "patient_nbr"

# Numeric measures of the extract that are stored as text.
EXTRACT_MEASURES = [
    "time_in_hospital", "num_lab_procedures", "num_procedures", "num_medications",
    "number_outpatient", "number_emergency", "number_inpatient", "number_diagnoses",
]

# In-band missing-value tokens. Profiling treats all three as missing; cleaning only '?'.
PROFILE_NULL_TOKENS = ("?", "None", "")
CLEANING_NULL_TOKENS = ("?",)

# Staging: (staged column, raw column, staged type, max length for text or None).
STAGED_LAYOUT = [
    ("encounter_id", "encounter_id", "long", None),
    ("patient_id", "patient_nbr", "long", None),
    ("age", "age", "string", 50),
    ("gender", "gender", "string", 20),
    ("admission_type", "admission_type_id", "string", 50),
    ("length_of_stay", "time_in_hospital", "int", None),
    ("primary_diagnosis_code", "diag_1", "string", 20),
    ("num_lab_procedures", "num_lab_procedures", "int", None),
    ("num_medications", "num_medications", "int", None),
    ("number_emergency_visits", "number_emergency", "int", None),
    ("number_inpatient_visits", "number_inpatient", "int", None),
    ("discharge_disposition", "discharge_disposition_id", "string", 100),
    ("readmitted_flag", "readmitted", "string", 10),
]
STAGED_COLUMNS = [name for name, _, _, _ in STAGED_LAYOUT]
STAGED_MEASURES = [name for name, _, kind, _ in STAGED_LAYOUT if kind == "int"]

# Clean narrow table: the five measures that are zero-filled.
CLEAN_MEASURES = [
    "length_of_stay", "num_lab_procedures", "num_medications",
    "number_emergency_visits", "number_inpatient_visits",
]
# Clean wide table: raw measures that become zero-filled integers.
WIDE_MEASURES = [
    "time_in_hospital", "num_lab_procedures", "num_medications",
    "number_emergency", "number_inpatient",
]

# Gender values that make a row invalid for analysis (null is invalid too).
EXCLUDED_GENDERS = ("Unknown/Invalid", "Unknown")
# Gender synonyms after upper-casing, and the label for anything else.
GENDER_SYNONYMS = {"Male": ("M", "MALE"), "Female": ("F", "FEMALE")}
GENDER_OTHER = "Unknown/Other"

# Label values that mean "readmitted within 30 days".
READMITTED_30_DAY_LABELS = ("<30",)
# Yes/no style flags accepted by the truthy target (case-insensitive).
TRUTHY_FLAGS = ("Y", "YES", "TRUE", "1")

UNKNOWN_LABEL = "Unknown"

# Admission type codes 1-8 and their names, as listed in the code lookup file.
ADMISSION_TYPE_NAMES = {
    1: "Emergency", 2: "Urgent", 3: "Elective", 4: "Newborn",
    5: "Not Available", 6: "NULL", 7: "Trauma Center", 8: "Not Mapped",
}
# Keyword classes for admission type: first case-insensitive substring match wins.
ADMISSION_KEYWORDS = [("EMERGENCY", "Emergency"), ("URGENT", "Urgent"), ("ELECTIVE", "Elective")]
ADMISSION_OTHER = "Other/Unknown"

# ICD-9 diagnosis groups. Codes starting with '250' are Diabetes; otherwise the integer
# stem (text before the first '.') is matched against these inclusive ranges, first match
# wins, and anything else is 'Other'.
DIABETES_PREFIX = "250"
DIAGNOSIS_GROUP_RANGES = [
    ("Circulatory", [(390, 459), (785, 785)]),
    ("Respiratory", [(460, 519), (786, 786)]),
    ("Digestive", [(520, 579), (787, 787)]),
    ("Genitourinary", [(580, 629), (788, 788)]),
    ("Neoplasms", [(140, 239)]),
    ("Musculoskeletal", [(710, 739)]),
    ("Injury", [(800, 999)]),
]
DIAGNOSIS_GROUPS = ["Unknown", "Diabetes", *[g for g, _ in DIAGNOSIS_GROUP_RANGES], "Other"]

# Emergency-visit tiers: (label, low, high) inclusive; everything else is the last label.
EMERGENCY_VISIT_TIERS = [("0 Emergency Visits", 0, 0), ("1-2 Emergency Visits", 1, 2)]
EMERGENCY_VISIT_TIER_OTHER = "3+ Emergency Visits"

# Inclusive stay range for raw checks and study eligibility.
STAY_RANGE = (1, 14)

# Identifier-shaped values: whole-value patterns, ASCII only.
IDENTIFIER_PATTERNS = [
    ("name", r"^[A-Za-z]+, [A-Za-z]+$"),
    ("ssn", r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"),
    ("zip", r"^[0-9]{5}$"),
]

# Code lookup domains, in file order.
CODE_DOMAINS = ["admission_type_id", "discharge_disposition_id", "admission_source_id"]

# Additive readmission risk score, in thousandths so equal inputs tie exactly.
RISK_BASE = 100
RISK_AGE_TERMS = [
    (("[70-80)", "[80-90)", "[70-90)"), 150),
    (("[50-60)", "[60-70)", "[50-70)"), 80),
]
# (column, thousandths per unit, cap in thousandths); each term is floored at 0.
RISK_MEASURE_TERMS = [
    ("length_of_stay", 15, 150),
    ("number_emergency_visits", 80, 250),
    ("number_inpatient_visits", 60, 200),
]
RISK_GROUP_TERMS = [("Diabetes", 100), ("Circulatory", 50)]
RISK_BOUNDS = (20, 950)

# Model features.
NUMERIC_FEATURES = list(CLEAN_MEASURES)
CATEGORICAL_FEATURES = ["age_group", "gender_clean", "admission_type_clean", "primary_diagnosis_group"]
LABEL_COLUMN = "readmitted_flag_binary"
SPLIT_SEED = 42
TEST_FRACTION = (1, 5)  # exact 20%
