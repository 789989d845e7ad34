"""Validation rules for raw statements and label file lines."""

from riskpanel.layout import CUSTOMER, DATE

# A cast alone would accept padding, short fields and trailing times, so validate the format too.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

PARSED_DATE = f"if({DATE} RLIKE r'{_DATE_PATTERN}', try_cast({DATE} AS date), NULL)"

IS_VALID = (
    f"({CUSTOMER} IS NOT NULL AND {CUSTOMER} <> '' AND {PARSED_DATE} IS NOT NULL)"
)

# The first validation rule a statement fails, or null if it is valid.
REJECTION_REASON = f"""CASE
    WHEN coalesce({CUSTOMER}, '') = '' THEN 'missing_customer'
    WHEN coalesce(string({DATE}), '') = '' THEN 'missing_date'
    WHEN {PARSED_DATE} IS NULL THEN 'bad_date'
END"""

# Label file patterns. Lines may end in one carriage return, and data fields may be quoted.
BLANK_LINE_PATTERN = r"\A\r?\z"
HEADER_LINE_PATTERN = r"\Acustomer_ID,target\r?\z"
LABEL_LINE_PATTERN = r'\A("?)([0-9a-f]{64})\1,("?)([01])\3\r?\z'
LABEL_LINE_CUSTOMER_GROUP = 2
LABEL_LINE_TARGET_GROUP = 4
