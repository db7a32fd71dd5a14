"""The churn data contract: column names, domains, feature order and default limits.

Operators take these as arguments, so another binary-classification dataset can bring
its own spec; the churn preset below is the worked example.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Raw columns every landed file must carry, in their standard header order.
REQUIRED_RAW_COLUMNS: tuple[str, ...] = (
    "customerID",
    "SeniorCitizen",
    "tenure",
    "Contract",
    "InternetService",
    "PaymentMethod",
    "TechSupport",
    "PaperlessBilling",
    "MonthlyCharges",
    "TotalCharges",
    "Churn",
)

KEY = "customerID"
LABEL_SOURCE = "Churn"
LABEL = "churn_label"
PROBABILITY = "churn_probability"
PREDICTION = "churn_prediction"

# Canonical spellings of the contract term, keyed by their upper-case form.
CONTRACT_DOMAIN: dict[str, str] = {
    "MONTH-TO-MONTH": "Month-to-month",
    "ONE YEAR": "One year",
    "TWO YEAR": "Two year",
}

# Model features, in the order the model's coefficients use.
FEATURES: tuple[str, ...] = (
    "SeniorCitizen",
    "tenure",
    "MonthlyCharges",
    "TotalCharges",
    "avg_monthly_spend",
    "spend_delta",
    "is_month_to_month",
    "is_fiber",
    "is_echeck",
    "has_tech_support",
    "is_paperless",
)

# Indicator features: (feature, source column, value that sets it to 1).
FLAG_SPECS: tuple[tuple[str, str, str], ...] = (
    ("is_month_to_month", "Contract", "Month-to-month"),
    ("is_fiber", "InternetService", "Fiber optic"),
    ("is_echeck", "PaymentMethod", "Electronic check"),
    ("has_tech_support", "TechSupport", "Yes"),
    ("is_paperless", "PaperlessBilling", "Yes"),
)

# Right-closed tenure buckets: (upper bound in months, label); the last label takes the rest.
TENURE_BUCKETS: tuple[tuple[int, str], ...] = ((6, "0-6m"), (24, "7-24m"), (48, "25-48m"))
TENURE_BUCKET_REST = "49m+"

# Lineage columns that Bronze stamps and Silver/Gold carry.
LINEAGE_COLUMNS: tuple[str, ...] = ("_batch_id", "_job_run_id", "_source_file", "_ingest_ts")

ENVIRONMENTS = ("dev", "prod")
INPUT_ROLES = ("training", "scoring")
MODEL_ALIASES = ("staging", "production")
CANDIDATES = ("logreg_baseline", "gradient_boosting")
BATCH_ID_PATTERN = r"[A-Za-z0-9_.-]+"
PROMOTE_TOKEN = "PROMOTE"


@dataclass(frozen=True)
class ReleaseLimits:
    """Floors a new model must meet on its test split before it may be staged."""

    min_roc_auc: float = 0.75
    min_average_precision: float = 0.55
    min_f1: float = 0.55
    max_auc_regression: float = 0.01


@dataclass(frozen=True)
class MonitoringLimits:
    """Floors and the drift ceiling a scored, labelled batch is held to."""

    min_accuracy: float = 0.70
    min_f1: float = 0.55
    min_roc_auc: float = 0.70
    min_average_precision: float = 0.50
    max_feature_shift: float = 1.0


@dataclass(frozen=True)
class TrainingConfig:
    """Split, regularisation and boosting settings of the two candidates."""

    seed: int = 42
    test_fraction: float = 0.2
    validation_fraction: float = 0.25
    logistic_c: float = 1.0
    logistic_max_iter: int = 1000
    trees: int = 200
    tree_depth: int = 3
    learning_rate: float = 0.1
    decision_threshold: float = 0.5
    features: tuple[str, ...] = field(default=FEATURES)


def model_name_for(environment: str) -> str:
    """Registered model name of the churn preset in one environment."""
    return f"ml_{environment}.churn.churn_classifier"


def alias_for(environment: str) -> str:
    """Alias that scores an environment: prod uses production, dev uses staging."""
    return "production" if environment == "prod" else "staging"
