"""Column roles and canonical spellings of the telecom churn tables.

Operators take column names as arguments; this module holds the churn preset
that the jobs in ``plans`` pass to them.
"""

ID = "customer_id"
LABEL = "churn"

# Canonical spellings of each text column of the churn tables.
CANONICAL_VALUES = {
    "gender": ["Male", "Female"],
    "partner": ["Yes", "No"],
    "dependents": ["Yes", "No"],
    "phone_service": ["Yes", "No"],
    "multiple_lines": ["Yes", "No", "No phone service"],
    "internet_service": ["DSL", "Fiber optic", "No"],
    "online_security": ["Yes", "No", "No internet service"],
    "online_backup": ["Yes", "No", "No internet service"],
    "device_protection": ["Yes", "No", "No internet service"],
    "tech_support": ["Yes", "No", "No internet service"],
    "streaming_tv": ["Yes", "No", "No internet service"],
    "streaming_movies": ["Yes", "No", "No internet service"],
    "contract": ["Month-to-month", "One year", "Two year"],
    "paperless_billing": ["Yes", "No"],
    "payment_method": ["Electronic check", "Mailed check", "Bank transfer (automatic)", "Credit card (automatic)"],
    "churn": ["Yes", "No"],
}

# The six add-on service columns that depend on an internet line.
ADDON_SERVICES = ["online_security", "online_backup", "device_protection", "tech_support",
                  "streaming_tv", "streaming_movies"]
# Columns whose "No internet service" / "No phone service" level means plain "No".
COLLAPSED_SERVICES = ["multiple_lines"] + ADDON_SERVICES
# Yes/No columns recoded to 1/0 by cleaning.
YES_NO_FLAGS = ["partner", "dependents", "phone_service", "paperless_billing", "churn"]
# Text columns that stay categorical after cleaning.
CATEGORICAL = ["gender", "multiple_lines", "internet_service"] + ADDON_SERVICES + ["contract", "payment_method"]
NUMERIC = ["senior_citizen", "tenure", "monthly_charges", "total_charges"]
# The eight core services checked for retention offers, in reporting order.
CORE_SERVICES = ["phone_service", "internet_service", "online_security", "online_backup",
                 "device_protection", "tech_support", "streaming_tv", "streaming_movies"]
# Values that mean a service is not held.
NOT_HELD = ["no", "none", "nan", "no internet service", "no phone service"]

# Column order of the cleaned customer table.
CLEAN_COLUMNS = ["customer_id", "gender", "senior_citizen", "partner", "dependents", "tenure",
                 "phone_service", "multiple_lines", "internet_service", "online_security",
                 "online_backup", "device_protection", "tech_support", "streaming_tv",
                 "streaming_movies", "contract", "paperless_billing", "payment_method",
                 "monthly_charges", "total_charges", "churn"]

# Risk tiers: lower bounds (inclusive) and the recommended action of each tier.
RISK_HIGH = 0.7
RISK_MEDIUM = 0.4
TIER_ACTIONS = {"high": "retention_offer", "medium": "engagement_campaign", "low": "maintain_service"}
