"""Accepted spellings of every categorical and flag column.

Each mapping goes from the standard output label to the lower-cased inputs that
produce it.  Values outside a mapping fall to the column's "blank" or "other"
label, listed beside it.
"""

from __future__ import annotations

# Country codes and the lower-cased spellings accepted for each.
COUNTRY = {
    "DE": ["de", "germany"],
    "FR": ["fr", "france"],
    "UK": ["uk", "united kingdom"],
    "NL": ["nl", "netherlands"],
    "PL": ["pl", "poland"],
    "IT": ["it", "italy"],
}
COUNTRY_BLANK = "UNKNOWN"
COUNTRY_OTHER = "OTHER"

# Acquisition channels; plain "instagram" is deliberately not a synonym.
MARKETING_CHANNEL = {
    "instagram": ["instagram ads", "insta_ads", "insta"],
    "google": ["google", "google_ads"],
    "linkedin": ["linkedin", "linkedin ads"],
    "unknown": ["unkwn", "unknown"],
}
MARKETING_CHANNEL_BLANK = "unknown"
MARKETING_CHANNEL_OTHER = "other"

# Plan types are accepted only under their own names.
PLAN_TYPE = {
    "pro": ["pro"],
    "basic": ["basic"],
    "enterprise": ["enterprise"],
    "starter": ["starter"],
}
PLAN_TYPE_BLANK = "unknown"
PLAN_TYPE_OTHER = "unknown"

# Student status; single letters t and f are not accepted here.
IS_STUDENT = {
    "student": ["yes", "y", "1", "true"],
    "not_student": ["no", "n", "0", "false"],
}
IS_STUDENT_BLANK = "unknown"
IS_STUDENT_OTHER = "unknown"

# Subscription status; the spelling "canceled" is not accepted.
STATUS = {
    "active": ["active"],
    "cancelled": ["cancelled"],
    "churned": ["churned"],
}
STATUS_BLANK = "unknown"
STATUS_OTHER = "other"

# Cancellation reasons; "n/a" means no reason was given.
CANCELLATION_REASON = {
    "unknown": ["n/a"],
    "high_price": ["too expensive"],
    "low_usage": ["lack of use"],
    "competition": ["switched to competitor"],
    "technical_issues": ["technical issues"],
    "other": ["other"],
}
CANCELLATION_REASON_BLANK = "unknown"
CANCELLATION_REASON_OTHER = "other"

# Payment methods.
PAYMENT_METHOD = {
    "paypal": ["paypal"],
    "credit_card": ["credit_card", "credit card", "cc"],
    "bank_transfer": ["bank_transfer", "bank transfer"],
}
PAYMENT_METHOD_BLANK = "unknown"
PAYMENT_METHOD_OTHER = "other"

# Three-state flags (late payment, mobile user): lower-cased tokens.
FLAG_TRUE_TOKENS = ["1", "true", "t", "yes", "y"]
FLAG_FALSE_TOKENS = ["0", "false", "f", "no", "n"]
FLAG_TRUE = "TRUE"
FLAG_FALSE = "FALSE"
FLAG_UNKNOWN = "UNKNOWN"

# Supplied churn flags, matched case-sensitively after trimming.
CHURN_FLAG_ONE = ["1", "true", "yes", "y"]
CHURN_FLAG_ZERO = ["0", "false", "no", "n"]

# Currency codes are an open vocabulary; blank becomes this code.
CURRENCY_BLANK = "UNKNOWN"
