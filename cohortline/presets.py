"""Clinical domain constants: column names, header aliases, measure lists and screening rules.

Time is measured in days from a patient's first radiosurgery session. In column names, "gk" is a session, "kps" the
performance score, "os" overall survival (label 1 means died) and "rn" radionecrosis.
"""

from dataclasses import dataclass

PATIENT_ID = "patient_identifier"
SESSION_ID = "gk_id"
SESSION_NO = "gk_count"
LINE_NO = "line_no"
EXPORTED_AT = "exported_at"
VISIT_DAY = "time_from_gk_days"
PLAN_DAY = "days_after_initial_gk"
GRADE = "ctcae_cns_necrosis"
DEATH_DAY = "days_to_death_from_gk"
FOLLOW_UP = "total_fu_time"
BASELINE_KPS = "kps_pre_gk"
INTERVAL = "interval_months"

# Months at which a survival curve is evaluated, and the length of a month in days.
HORIZONS = (3, 6, 9, 12, 15, 18, 21, 24)
DAYS_PER_MONTH = 30.4375

SEED = 42
MAX_FOLDS = 5
MAX_CATEGORIES = 50
SEVERE_GRADE = 2

# Label columns mapped to the last day of their outcome window; None means the window is unbounded.
DEATH_LABELS = {"label_os_180d": 180, "label_os_365d": 365, "label_os_any": None}
NECROSIS_LABELS = {"label_rn_180d": 180, "label_rn_365d": 365, "label_rn_any": None}
DEFAULT_LABEL = "label_os_365d"

# Survival curve horizon, in months, evaluated against each death label.
LABEL_MONTHS = {"label_os_180d": 6, "label_os_365d": 12, "label_os_any": 24}

# CSV values treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

# Headers accepted for each canonical column of the standard tables, in order of preference.
PATIENT_ALIASES = {
    PATIENT_ID: ("patient_identifier", "patient_id", "mrn", "subject_id")
}
SESSION_ALIASES = {SESSION_ID: ("gk_id", "plan_id", "srs_id")}
INDIVIDUAL_ALIASES = {
    **PATIENT_ALIASES,
    "age": ("age_diagnosis", "age"),
    "primary_histology": ("primary_cancer", "primary_histology"),
    "extracranial_disease": ("extracranial_disease_status", "extracranial_disease"),
    DEATH_DAY: ("days_to_death_from_gk", "days_to_death"),
    FOLLOW_UP: ("total_fu_time", "follow_up_days"),
}
EVENT_ALIASES = {
    **PATIENT_ALIASES,
    "visit_class": ("visit_class",),
    VISIT_DAY: ("time_from_gk_days", "days_from_gk", "days_from_srs"),
    GRADE: ("ctcae_cns_necrosis", "cns_necrosis_grade", "rn_grade"),
    "kps": ("kps", "kps_at_gks"),
}
PLAN_ALIASES = {
    **PATIENT_ALIASES,
    **SESSION_ALIASES,
    "margin_dose": ("margin_dose", "margin_dose_gy", "margindose_gy", "dose_margin"),
    "v12_cc": ("v12_cc", "v12", "v12cc"),
    "largest_target_volume_cc": (
        "largest_target_volume_cc",
        "target_volume_largest",
        "max_target_volume_cc",
    ),
    "num_targets": ("num_targets", "n_targets", "num_gk_targets"),
    "piv_cc": ("piv_cc", "piv", "piv_volume_cc"),
    "beam_on_time_min": (
        "beam_on_time_min",
        "beam_on_time",
        "beamontime",
        "beam_on_minutes",
    ),
}
ALIASES_BY_KIND = {
    "individual": INDIVIDUAL_ALIASES,
    "timeseries": {**EVENT_ALIASES, **SESSION_ALIASES},
    "gkdetails": PLAN_ALIASES,
}

# Columns passed through unchanged; all other columns are parsed as numeric.
STANDARD_PASSTHROUGH_COLUMNS = (
    LINE_NO,
    PATIENT_ID,
    SESSION_ID,
    SESSION_NO,
    "visit_class",
    "primary_histology",
    "extracranial_disease",
)
WIDE_PASSTHROUGH_COLUMNS = (
    LINE_NO,
    PATIENT_ID,
    SESSION_ID,
    "target_working_label",
    "primary_histology",
)

# Tumour counts per session, in total and by brain region.
TUMOUR_COUNTS = (
    "num_gk_targets",
    "total_num_tumors_gk",
    "num_lobar_gk",
    "num_brainstem_gk",
    "num_thal_bg_gk",
    "num_cerebellum_gk",
    "num_skull_gk",
)


def _identity_aliases(*names: str) -> dict[str, tuple[str, ...]]:
    return {name: (name,) for name in names}


# Session measures joined from visits onto the standard plan table, mapped to their source headers.
SESSION_MEASURES = {
    **_identity_aliases(*TUMOUR_COUNTS),
    **_identity_aliases(
        "xdimension_largest",
        "ydimension_largest",
        "zdimension_largest",
        "max_linear_dimension_largest",
    ),
    "largest_target_volume_cc": ("target_volume_largest",),
    "piv_cc_largest": ("planned_isodose_volume_largest",),
    "v12_cc_largest": ("volume_12gy_largest",),
    **_identity_aliases(
        "num_isocenters_largest", "margin_dose_largest", "percent_isodose_largest"
    ),
    **_identity_aliases("pci_largest", "gri_largest"),
    "max_dose_largest": ("max_dose",),
    "min_dose_largest": ("min_dose",),
    "mean_dose_largest": ("mean_dose",),
}

# Session measures that most external sites include in their uploads.
UPLOADED_SESSION_MEASURES = {
    name: SESSION_MEASURES[name]
    for name in ("num_gk_targets", "largest_target_volume_cc")
}

# Columns of the wide tables, mapped to their source headers.
WIDE_PLAN_COLUMNS = {
    **_identity_aliases(PATIENT_ID, SESSION_ID, PLAN_DAY, SESSION_NO),
    "num_targets": ("target_count",),
    **_identity_aliases(
        "total_targets",
        "largest_target_in_plan",
        "target_working_label",
        "target_volume",
    ),
    "piv_cc": ("planned_isodose_volume", "gtvpiv"),
    **_identity_aliases("pci", "gri", "margin_dose", "percent_isodose"),
    "v12_cc": ("volume_12gy",),
    "max_dose_plan": ("max_dose",),
    "beam_on_time_min": ("beam_on_time",),
    **_identity_aliases("total_vol_all_targets"),
}
WIDE_SESSION_COLUMNS = {
    **_identity_aliases(SESSION_ID, "total_vol_all_targets", *TUMOUR_COUNTS),
    **_identity_aliases(
        "xdimension_largest",
        "ydimension_largest",
        "zdimension_largest",
        "max_linear_dimension_largest",
    ),
    **_identity_aliases("target_volume_largest"),
    "piv_cc_largest": ("planned_isodose_volume_largest",),
    **_identity_aliases(
        "coverage_largest",
        "pci_largest",
        "gri_largest",
        "margin_dose_largest",
        "percent_isodose_largest",
    ),
    "v12_cc_largest": ("volume_12gy_largest",),
    **_identity_aliases("num_isocenters_largest"),
    "max_dose_largest": ("max_dose",),
    "min_dose_largest": ("min_dose",),
    "mean_dose_largest": ("mean_dose",),
    **_identity_aliases("beam_on_time", "kps_at_gks"),
}
WIDE_PATIENT_COLUMNS = {
    **_identity_aliases(PATIENT_ID),
    "age": ("age_diagnosis",),
    "primary_histology": ("primary_cancer",),
    "extracranial_disease": ("extracranial_disease_status",),
    BASELINE_KPS: ("kps_at_gks",),
    **_identity_aliases(FOLLOW_UP, DEATH_DAY),
}

# Plan measures that are additive across a patient's treatments (sum and max), and non-additive ones (mean and max).
BURDEN_MEASURES = ("num_targets", *TUMOUR_COUNTS, "total_vol_all_targets")
INTENSITY_MEASURES = (
    "margin_dose",
    "beam_on_time_min",
    "piv_cc",
    "v12_cc",
    "largest_target_volume_cc",
    "max_linear_dimension_largest",
    "xdimension_largest",
    "ydimension_largest",
    "zdimension_largest",
    "piv_cc_largest",
    "v12_cc_largest",
    "margin_dose_largest",
    "percent_isodose_largest",
    "pci_largest",
    "gri_largest",
    "max_dose_largest",
    "min_dose_largest",
    "mean_dose_largest",
)

# Regexes that identify burden measures by column name, matching either a prefix/suffix or a substring.
ROLLUP_RULES = {
    "affix": r"(?is)^num_|^total_|_count(?!.)",
    "substring": r"num_|total_|count",
}
DEFAULT_ROLLUP_RULE = "affix"

# Patient features available on treatment day.
BASELINE_FEATURES = ("age", "primary_histology", "extracranial_disease", BASELINE_KPS)

# Monotonic constraints on predicted risk: 1 is non-decreasing in the feature, -1 is non-increasing.
RISK_DIRECTIONS = {"age": 1, BASELINE_KPS: -1}

# Boosting round counts evaluated during tuning.
CANDIDATE_ROUNDS = (200, 400, 800, 1200, 1600)

# Names of the deployed models, and the output column of each fixed-horizon model.
SURVIVAL_MODEL = "os_dts"
DEATH_MODELS = {"os_180d": "prob_death_180d", "os_365d": "prob_death_365d"}
NECROSIS_MODELS = {"rn_180d": "prob_rn_180d"}

# Fields of the JSON scoring requests.
NECROSIS_REQUEST_NUMERIC_FIELDS = (
    "margin_dose",
    "v12_cc",
    "largest_target_volume_cc",
    "num_targets",
    "piv_cc",
    "beam_on_time_min",
)
DEATH_REQUEST_NUMERIC_FIELDS = ("age", "baseline_kps")
DEATH_REQUEST_STRING_FIELDS = ("sex", "primary_histology", "extracranial_disease")
CURVE_REQUEST_NUMERIC_FIELDS = (*BASELINE_FEATURES, FOLLOW_UP)
DEFAULT_PATIENT_ID = "new_patient"


@dataclass(frozen=True)
class LeakageProfile:
    """Columns excluded from a model to prevent data leakage: record identifiers and post-treatment values."""

    names: tuple[str, ...] = ()
    fragments: tuple[str, ...] = ()

    def leaks(self, column: str) -> bool:
        column_lower = column.lower()
        return column_lower in self.names or any(
            fragment in column_lower for fragment in self.fragments
        )


# Leakage columns for each model type, matched by exact name or substring.
_MATCHED_RECORD_COLUMNS = ("visit_record_no", "patient_record_no")
_METADATA_COLUMNS = (
    LINE_NO,
    EXPORTED_AT,
    "batch_id",
    "record_no",
    *_MATCHED_RECORD_COLUMNS,
    "plan_line_no",
    "join_key",
)
_POST_TREATMENT_COLUMNS = (FOLLOW_UP, "kps_last", "kps_min", "kps_max", "rn_any_ever")
_DEATH_LEAKAGE_COLUMNS = (
    *_METADATA_COLUMNS,
    PATIENT_ID,
    *DEATH_LABELS,
    DEATH_DAY,
    *_POST_TREATMENT_COLUMNS,
)
LEAKAGE_PROFILES = {
    "baseline": LeakageProfile(
        _DEATH_LEAKAGE_COLUMNS,
        (
            "label_",
            "follow",
            "fu",
            "to_death",
            "days_to_",
            "outcome",
            "mrn",
            "_id",
            "id_",
            "identifier",
        ),
    ),
    "extended": LeakageProfile(_DEATH_LEAKAGE_COLUMNS),
    "necrosis": LeakageProfile(
        (
            *_METADATA_COLUMNS,
            PATIENT_ID,
            SESSION_ID,
            *NECROSIS_LABELS,
            *_POST_TREATMENT_COLUMNS,
        ),
        (
            "label_",
            "to_death",
            "days_to_",
            "outcome",
            "followup",
            "fu_",
            "censor",
            "rn_any",
            "mrn",
            "id_",
            "_id",
            "identifier",
        ),
    ),
    "survival": LeakageProfile(
        (*_METADATA_COLUMNS, "y", "death"),
        (
            "days_to_death",
            "cause_of_death",
            "follow_up",
            "followup",
            "_fu",
            "label_",
            "y_",
            "oof",
            "auc",
            "subseq_",
            "kps_last",
            "rn_any_ever",
        ),
    ),
    "scoring": LeakageProfile(
        (
            *_METADATA_COLUMNS,
            PATIENT_ID,
            SESSION_ID,
            *DEATH_LABELS,
            *NECROSIS_LABELS,
            DEATH_DAY,
            FOLLOW_UP,
        )
    ),
}


@dataclass(frozen=True)
class ColumnQualityRule:
    """Criteria for dropping sparse or constant columns before training. All-null columns are always dropped."""

    min_filled_share: float = 0.0
    sparse_from_null_share: float = 1.0
    drop_constant: bool = True


COLUMN_QUALITY_RULES = {
    "survival": ColumnQualityRule(min_filled_share=0.05),
    "extended": ColumnQualityRule(sparse_from_null_share=0.995),
    "necrosis": ColumnQualityRule(drop_constant=False),
}
