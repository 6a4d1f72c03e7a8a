"""Field names and schemas shared across jobs."""

from collections.abc import Iterable

ORDER_ID = "order_id"
NAME_FIELDS = ("first_name", "last_name")
KEY_FIELDS = (ORDER_ID, *NAME_FIELDS)

# The standard intake template, in report order. Every field is a nullable string.
FIELDS = tuple("""
    order_id collection_date test_result test_location test_date patient_id patient_type school
    grade_department classroom student_employee_id first_name last_name date_of_birth phone email
    authorized home_state zip street_1 city street_2 gender ethnicity ins_plan ins_id state_id ssn
    p_first p_last height weight relation diagnosis_code conditions responder exposure
    recent_treatment quarantine_care tested_before symptoms
    """.split())


def exclude_fields(fields: Iterable[str], *excluded: str) -> list[str]:
    """Return the fields not in ``excluded``, preserving their order."""
    return [field for field in fields if field not in excluded]


def build_string_schema(fields: Iterable[str]) -> str:
    """Build a DDL schema that declares every field as a string."""
    return ", ".join(f"`{field}` string" for field in fields)


RECORD_SCHEMA = f"sheet_seq bigint, row_no bigint, received_at timestamp, {build_string_schema(FIELDS)}"
REQUEST_SCHEMA = (
    "list_id bigint, line_no bigint, requested_at timestamp, line_text string"
)
MANIFEST_SCHEMA = "entry_id bigint, received_at timestamp, order_id string, first_name string, last_name string"
LAB_RESULT_SCHEMA = (
    "entry_id bigint, received_at timestamp, tube_number string, outcome string"
)
