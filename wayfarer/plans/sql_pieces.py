"""Shared DuckDB SQL pieces of the queries that state each job's expected result.

The tables are visible as views under their own names (arrival_records, ...).
Each job module composes these pieces into one self-contained query per job.
"""

# Typed staging arrivals, the fact and the visa dimension, as CTE bodies.
STAGED_ARRIVALS = """
  SELECT CAST(cicid AS BIGINT) AS id, CAST(i94yr AS INTEGER) AS year,
         CAST(i94mon AS INTEGER) AS month, CAST(i94res AS INTEGER) AS country_code,
         i94port AS city_code, CAST(arrdate AS INTEGER) AS arrival_date,
         CAST(i94mode AS INTEGER) AS travel_mode, i94addr AS state,
         CAST(i94bir AS INTEGER) AS age, CAST(i94visa AS INTEGER) AS travel_purpose,
         gender, fltno AS flight_no, CAST(admnum AS BIGINT) AS admission_number,
         visatype AS visa_type, dtaddto AS visa_expiration
  FROM arrival_records
"""

FACT = """
  SELECT DISTINCT id AS immigration_id, year, month, country_code, city_code,
         arrival_date, travel_mode, state, age, gender, flight_no
  FROM staged
  WHERE id IS NOT NULL AND city_code IS NOT NULL AND country_code IS NOT NULL
"""

VISA = """
  SELECT DISTINCT id AS visa_id, travel_purpose, admission_number, visa_type,
         visa_expiration
  FROM staged
  WHERE id IS NOT NULL AND visa_type IS NOT NULL AND admission_number IS NOT NULL
"""

FACT_CTES = f"WITH staged AS ({STAGED_ARRIVALS}), fact AS ({FACT}), visa AS ({VISA})"


def sas_day(expr: str) -> str:
    """SQL for the date of a SAS day number."""
    return f"(DATE '1960-01-01' + CAST({expr} AS INTEGER))"


def expiry_day(expr: str) -> str:
    """SQL for admitted-until text read strictly as MMddyyyy."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') "
        f"THEN CAST(try_strptime({expr}, '%m%d%Y') AS DATE) END)"
    )


def deduped_records() -> str:
    """CTE body: arrival records with exact duplicate rows removed."""
    return "SELECT DISTINCT * FROM arrival_records"
