"""Classification of state codes and prescriber specialties.

The value lists below are the warehouse's fixed classification tables.
Matching is exact text: no trimming and no case folding, so ``ca`` or
``Internal Medicine `` fall through to the default label.  Each classifier
is available both as a Spark ``Column`` and as SQL text, so DataFrame code
and SQL views share one definition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER_STATE = "Other / Territory / Unknown"
DEFAULT_SPECIALTY_GROUP = "Specialist"

# The 50 US states: postal code and English name.  DC and territories are
# deliberately absent and get OTHER_STATE as their name.
STATE_NAMES: dict[str, str] = {
    "AL": "Alabama", "AK": "Alaska", "AZ": "Arizona", "AR": "Arkansas",
    "CA": "California", "CO": "Colorado", "CT": "Connecticut", "DE": "Delaware",
    "FL": "Florida", "GA": "Georgia", "HI": "Hawaii", "ID": "Idaho",
    "IL": "Illinois", "IN": "Indiana", "IA": "Iowa", "KS": "Kansas",
    "KY": "Kentucky", "LA": "Louisiana", "ME": "Maine", "MD": "Maryland",
    "MA": "Massachusetts", "MI": "Michigan", "MN": "Minnesota", "MS": "Mississippi",
    "MO": "Missouri", "MT": "Montana", "NE": "Nebraska", "NV": "Nevada",
    "NH": "New Hampshire", "NJ": "New Jersey", "NM": "New Mexico", "NY": "New York",
    "NC": "North Carolina", "ND": "North Dakota", "OH": "Ohio", "OK": "Oklahoma",
    "OR": "Oregon", "PA": "Pennsylvania", "RI": "Rhode Island", "SC": "South Carolina",
    "SD": "South Dakota", "TN": "Tennessee", "TX": "Texas", "UT": "Utah",
    "VT": "Vermont", "VA": "Virginia", "WA": "Washington", "WV": "West Virginia",
    "WI": "Wisconsin", "WY": "Wyoming",
}

# Census regions by postal code.  DC belongs to the South.
REGIONS: list[tuple[str, list[str]]] = [
    ("Northeast", ["CT", "ME", "MA", "NH", "RI", "VT", "NJ", "NY", "PA"]),
    ("Midwest", ["IL", "IN", "MI", "OH", "WI", "IA", "KS", "MN", "MO", "NE", "ND", "SD"]),
    ("South", ["DE", "FL", "GA", "MD", "NC", "SC", "VA", "DC", "WV", "AL", "KY", "MS",
               "TN", "AR", "LA", "OK", "TX"]),
    ("West", ["AZ", "CO", "ID", "MT", "NV", "NM", "UT", "WY", "AK", "CA", "HI", "OR", "WA"]),
]

# Specialty groups and their member specialties, exact text.  Facility
# types and dental types both fall in "Other"; anything unlisted is
# DEFAULT_SPECIALTY_GROUP.
SPECIALTY_GROUPS: list[tuple[str, list[str]]] = [
    ("Primary Care", [
        "Internal Medicine", "Family Medicine", "Family Practice", "General Practice",
        "Geriatric Medicine", "Hospitalist", "Pediatric Medicine", "Pediatrics",
    ]),
    ("Advanced Practice", [
        "Nurse Practitioner", "Physician Assistant", "Certified Clinical Nurse Specialist",
        "Certified Nurse Midwife", "Certified Registered Nurse Anesthetist (CRNA)",
        "Registered Nurse", "Licensed Practical Nurse", "Licensed Vocational Nurse",
        "Midwife", "Midwife, Lay", "Anesthesiology Assistant",
    ]),
    ("Behavioral Health", [
        "Psychiatry", "Psychiatry & Neurology", "Geriatric Psychiatry", "Neuropsychiatry",
        "Psychologist", "Psychologist, Clinical", "Clinical Neuropsychologist",
        "Licensed Clinical Social Worker", "Licensed Professional Counselor",
        "Marriage and Family Therapist", "Counselor", "Social Worker", "Behavior Analyst",
        "Community/Behavioral Health", "Peer Specialist", "Psychoanalyst",
        "Substance Abuse Rehabilitation Facility",
    ]),
    ("Oncology", [
        "Medical Oncology", "Hematology-Oncology", "Gynecological Oncology",
        "Radiation Oncology", "Surgical Oncology", "Hematology",
        "Hematopoietic Cell Transplantation and Cellular Therapy",
    ]),
    ("Unknown", [
        "Unknown Supplier/Provider Specialty", "Undefined Physician type", "Unknown",
    ]),
    ("Other", [
        # facilities and organisations
        "Ambulatory Surgical Center", "Clinic or Group Practice", "Clinic/Center",
        "General Acute Care Hospital", "Health Maintenance Organization", "Hospital",
        "Home Health", "Hospice and Palliative Care",
        "Independent Diagnostic Testing Facility (IDTF)", "Local Education Agency (LEA)",
        "Other Clinic/Center", "Pharmacy", "Preferred Provider Organization",
        "Public Health or Welfare Agency",
        "Residential Treatment Facility, Physical Disabilities", "Skilled Nursing Facility",
        "Program of All-Inclusive Care for the Elderly (PACE) Provider Organization",
        "Exclusive Provider Organization",
        # dental
        "Dental Assistant", "Dental Hygienist", "Dental Laboratory Technician",
        "Dental Therapist", "Dentist", "Denturist", "Advanced Practice Dental Therapist",
        "Maxillofacial Surgery", "Oral & Maxillofacial Surgery", "Oral Medicinist",
        "Oral Surgery (Dentist only)",
    ]),
]


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def state_name_sql(code: str) -> str:
    """SQL CASE giving the state name of the code column ``code``.

    A NULL code stays NULL; any other unlisted code gets OTHER_STATE."""
    arms = " ".join(f"WHEN {_sql_text(k)} THEN {_sql_text(v)}" for k, v in STATE_NAMES.items())
    return f"CASE WHEN {code} IS NULL THEN NULL ELSE (CASE {code} {arms} ELSE {_sql_text(OTHER_STATE)} END) END"


def region_sql(code: str) -> str:
    """SQL CASE giving the census region of the code column ``code``."""
    arms = " ".join(
        f"WHEN {code} IN ({', '.join(_sql_text(c) for c in codes)}) THEN {_sql_text(region)}"
        for region, codes in REGIONS
    )
    return f"CASE WHEN {code} IS NULL THEN NULL {arms} ELSE {_sql_text(OTHER_STATE)} END"


def specialty_group_sql(specialty: str) -> str:
    """SQL CASE giving the specialty group of the column ``specialty``."""
    arms = " ".join(
        f"WHEN {specialty} IN ({', '.join(_sql_text(s) for s in members)}) THEN {_sql_text(group)}"
        for group, members in SPECIALTY_GROUPS
    )
    return f"CASE WHEN {specialty} IS NULL THEN NULL {arms} ELSE {_sql_text(DEFAULT_SPECIALTY_GROUP)} END"


def state_name(code: str) -> Column:
    """State name of a state-code column; NULL for a NULL code."""
    return F.expr(state_name_sql(code))


def region(code: str) -> Column:
    """Census region of a state-code column; NULL for a NULL code."""
    return F.expr(region_sql(code))


def specialty_group(specialty: str) -> Column:
    """Specialty group of a specialty column; NULL for a NULL specialty."""
    return F.expr(specialty_group_sql(specialty))


def brand_generic(brand: str, generic: str) -> Column:
    """``Generic`` when both drug names are non-null and exactly equal, else ``Brand``."""
    b, g = F.col(brand), F.col(generic)
    return F.when(b.isNotNull() & g.isNotNull() & (b == g), F.lit("Generic")).otherwise(F.lit("Brand"))


def sql_functions() -> dict[str, tuple[str, str]]:
    """Parameters and body of the SQL functions that classify single values.

    They never give NULL: a missing state code counts as an unlisted one, and a
    missing specialty as ``Unknown``, which is what the fact says for it."""
    other = _sql_text(OTHER_STATE)
    return {
        "state_name": ("code STRING", f"COALESCE({state_name_sql('code')}, {other})"),
        "state_region": ("code STRING", f"COALESCE({region_sql('code')}, {other})"),
        "specialty_group": ("specialty STRING", f"COALESCE({specialty_group_sql('specialty')}, 'Unknown')"),
        "brand_generic": ("brand STRING, generic STRING", "CASE WHEN brand = generic THEN 'Generic' ELSE 'Brand' END"),
    }
