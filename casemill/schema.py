"""Column lists, label constants and input schemas for the case model."""

UNKNOWN = "Unknown"
RESOLVED = "Resolved"

# The sheet of open cases. It duplicates rows from the monthly sheets, so loads exclude it by default.
UNRESOLVED_SHEET = "Unresolved"
EXCLUDED_SHEETS = (UNRESOLVED_SHEET,)

# Case sheet columns: the caller's phone number, caller details and complaint details.
CALLER_DETAILS = ("name", "gender", "date_of_birth", "account_type", "branch")
COMPLAINT_DETAILS = (
    "location",
    "region",
    "log_date",
    "complaint_source",
    "nature_of_complaint",
    "subject",
    "details_of_complaint",
    "comment",
    "updates",
    "status",
    "turnaround_time",
    "resolution_date",
    "reason_for_reversal_request",
    "assign",
    "name_of_cc_rep",
)
CASE_COLUMNS = ("number", *CALLER_DETAILS, *COMPLAINT_DETAILS)

# Optional map column in which staging preserves the values of any other columns, keyed by normalized header name.
EXTRA = "extra"

# Natural key of a case, since sheets have no case ID. Rows that match on these cleaned columns are the same case.
CASE_KEY = ("number", "log_date", "subject", "details_of_complaint")

# Columns that uniquely identify a row. Which are populated depends on how the row was loaded; the rest are null.
ROW_KEY_COLUMNS = ("record_id", "complaint_id", "row_id", "file_id", "row_no")

# Column order of the two model tables.
CUSTOMER_COLUMNS = (
    "customer_id",
    "profile_id",
    "name",
    "number",
    "number2",
    "gender",
    "date_of_birth",
    "account_type",
    "branch",
)
COMPLAINT_COLUMNS = (
    "customer_id",
    "profile_id",
    "number",
    "number2",
    "location",
    "region",
    "complaint_source",
    "nature_of_complaint",
    "subject",
    "details_of_complaint",
    "comment",
    "updates",
    "status",
    "log_date",
    "turnaround_time",
    "resolution_date",
    "reason_for_reversal_request",
    "assign",
    "name_of_cc_rep",
)

# Model columns not listed here are strings.
COLUMN_TYPES = {
    "date_of_birth": "date",
    "log_date": "date",
    "resolution_date": "date",
    "turnaround_time": "bigint",
}

SHEET_FILES_SCHEMA = "file_id bigint, workbook string, sheet string, content string"
CASE_ROWS_SCHEMA = "row_id bigint, sheet string, entered_at timestamp, " + ", ".join(
    f"{name} string" for name in CASE_COLUMNS
)
COMPLAINT_RECORDS_SCHEMA = "complaint_id bigint, " + ", ".join(
    f"{name} {COLUMN_TYPES.get(name, 'string')}" for name in COMPLAINT_COLUMNS
)
