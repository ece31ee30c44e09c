"""Column layouts of the raw prescriber table, its source files and the
hospital measure table."""

from __future__ import annotations


# The 23 columns of the raw prescriber-by-drug table, in table order, with
# their Spark SQL types.  The source CSV files carry the last 22 of them.
RAW_COLUMNS: list[tuple[str, str]] = [
    ("report_year", "int"),
    ("prscrbr_npi", "string"),
    ("prscrbr_last_org_name", "string"),
    ("prscrbr_first_name", "string"),
    ("prscrbr_city", "string"),
    ("prscrbr_state_abrvtn", "string"),
    ("prscrbr_state_fips", "string"),
    ("prscrbr_type", "string"),
    ("prscrbr_type_src", "string"),
    ("brnd_name", "string"),
    ("gnrc_name", "string"),
    ("tot_clms", "bigint"),
    ("tot_30day_fills", "double"),
    ("tot_day_suply", "bigint"),
    ("tot_drug_cst", "double"),
    ("tot_benes", "bigint"),
    ("ge65_sprsn_flag", "string"),
    ("ge65_tot_clms", "bigint"),
    ("ge65_tot_30day_fills", "double"),
    ("ge65_tot_drug_cst", "double"),
    ("ge65_tot_day_suply", "bigint"),
    ("ge65_bene_sprsn_flag", "string"),
    ("ge65_tot_benes", "bigint"),
]

# What each raw column holds, stored as column comments of the raw table.
RAW_COMMENTS: dict[str, str] = {
    "report_year": "Year of the published file the row was loaded from",
    "prscrbr_npi": "National provider identifier of the prescriber",
    "prscrbr_last_org_name": "Prescriber last name or organization name",
    "prscrbr_first_name": "Prescriber first name",
    "prscrbr_city": "Prescriber city",
    "prscrbr_state_abrvtn": "Prescriber state code",
    "prscrbr_state_fips": "Prescriber state FIPS code",
    "prscrbr_type": "Prescriber specialty",
    "prscrbr_type_src": "Source of the specialty",
    "brnd_name": "Brand name of the drug",
    "gnrc_name": "Generic name of the drug",
    "tot_clms": "Claims, including refills",
    "tot_30day_fills": "Standardized 30-day fills",
    "tot_day_suply": "Days supplied",
    "tot_drug_cst": "Total drug cost paid, in dollars",
    "tot_benes": "Beneficiaries, suppressed when under 11",
    "ge65_sprsn_flag": "Suppression flag of the 65 and over figures",
    "ge65_tot_clms": "Claims for beneficiaries 65 and over",
    "ge65_tot_30day_fills": "30-day fills for beneficiaries 65 and over",
    "ge65_tot_drug_cst": "Drug cost for beneficiaries 65 and over",
    "ge65_tot_day_suply": "Days supplied for beneficiaries 65 and over",
    "ge65_bene_sprsn_flag": "Suppression flag of the 65 and over beneficiaries",
    "ge65_tot_benes": "Beneficiaries 65 and over",
}

RAW_NAMES: list[str] = [name for name, _ in RAW_COLUMNS]
SOURCE_NAMES: list[str] = RAW_NAMES[1:]
RAW_TYPES: dict[str, str] = dict(RAW_COLUMNS)

# Whole-number measures and floating-point measures of the raw table.
COUNT_COLUMNS: list[str] = [n for n, t in RAW_COLUMNS if t == "bigint"]
AMOUNT_COLUMNS: list[str] = [n for n, t in RAW_COLUMNS if t == "double"]

RAW_DDL = ", ".join(f"{n} {t}" for n, t in RAW_COLUMNS)
# The 18 columns of the typed hospital measure table.
HOSPITAL_COLUMNS: list[tuple[str, str]] = [
    ("facility_id", "string"),
    ("facility_name", "string"),
    ("address", "string"),
    ("city_town", "string"),
    ("state", "string"),
    ("zip_code", "string"),
    ("county_parish", "string"),
    ("telephone_number", "string"),
    ("measure_id", "string"),
    ("measure_name", "string"),
    ("compared_to_national", "string"),
    ("denominator", "bigint"),
    ("score", "string"),
    ("lower_estimate", "double"),
    ("higher_estimate", "double"),
    ("footnote", "string"),
    ("start_date", "date"),
    ("end_date", "date"),
]
HOSPITAL_NAMES: list[str] = [n for n, _ in HOSPITAL_COLUMNS]
