"""Business rules of the cleansing layer: code lists, bounds and defaults."""

from __future__ import annotations

import datetime as dt

# Label for values that cannot be decoded or are missing.
UNKNOWN = "n/a"

# Default load stamp: one value per run, used for dwh_create_date and for
# every "not after today" rule.
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)

# Code lists: trimmed, upper-cased raw code -> label.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# Country aliases: other values pass through trimmed, case kept.
COUNTRY = {"DE": "Germany", "US": "United States", "USA": "United States"}

# Prefix some ERP customer numbers carry in front of the CRM number.
ERP_CUSTOMER_PREFIX = "NAS"

# Raw integer dates are yyyyMMdd; plausible ones lie within these bounds.
INT_DATE_MIN = 19000101
INT_DATE_MAX = 20500101

# Birth dates before this day are implausible.
BIRTHDATE_MIN = dt.date(1924, 1, 1)

# Age bands for customer reports: (label, lowest age, highest age or None).
AGE_BANDS = (
    ("under 25", None, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55-64", 55, 64),
    ("65 and over", 65, None),
)
AGE_UNKNOWN = "unknown"
