"""Table descriptions, held as data.

Every rename, type, required column and key of the warehouse lives here, so the
generic operators in `operators/` can stage, build and check any of the tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Decoded arrival record field -> staging name, in staging order.  The country
# code comes from the country of residence (i94res), not of citizenship.
ARRIVAL_RENAMES: tuple[tuple[str, str], ...] = (
    ("cicid", "id"),
    ("i94yr", "year"),
    ("i94mon", "month"),
    ("i94res", "country_code"),
    ("i94port", "city_code"),
    ("arrdate", "arrival_date"),
    ("i94mode", "travel_mode"),
    ("i94addr", "state"),
    ("i94bir", "age"),
    ("i94visa", "travel_purpose"),
    ("gender", "gender"),
    ("fltno", "flight_no"),
    ("admnum", "admission_number"),
    ("visatype", "visa_type"),
    ("dtaddto", "visa_expiration"),
)

# Typed staging schema of an arrival (15 fields).
ARRIVAL_STAGING_TYPES: tuple[tuple[str, str], ...] = (
    ("id", "bigint"),
    ("year", "int"),
    ("month", "int"),
    ("country_code", "int"),
    ("city_code", "string"),
    ("arrival_date", "int"),
    ("travel_mode", "int"),
    ("state", "string"),
    ("age", "int"),
    ("travel_purpose", "int"),
    ("gender", "string"),
    ("flight_no", "string"),
    ("admission_number", "bigint"),
    ("visa_type", "string"),
    ("visa_expiration", "string"),
)

STAGING_FIELDS: tuple[str, ...] = tuple(n for n, _ in ARRIVAL_STAGING_TYPES)

# Every field of a decoded arrival record file, in file order, with its type.
ARRIVAL_RECORD_SCHEMA = (
    "cicid double, i94yr double, i94mon double, i94cit double, i94res double, "
    "i94port string, arrdate double, i94mode double, i94addr string, depdate double, "
    "i94bir double, i94visa double, count double, dtadfile string, visapost string, "
    "occup string, entdepa string, entdepd string, entdepu string, matflag string, "
    "biryear double, dtaddto string, gender string, insnum string, airline string, "
    "admnum double, fltno string, visatype string"
)

# Temperature extract header -> staging name.
TEMPERATURE_RENAMES: tuple[tuple[str, str], ...] = (
    ("dt", "date"),
    ("AverageTemperature", "ave_temp"),
    ("City", "city"),
    ("Country", "country"),
    ("Latitude", "latitude"),
    ("Longitude", "longitude"),
)

TEMPERATURE_STAGING_TYPES: tuple[tuple[str, str], ...] = (
    ("date", "date"),
    ("ave_temp", "decimal(18,6)"),
    ("city", "string"),
    ("country", "string"),
    ("latitude", "string"),
    ("longitude", "string"),
)

# Demographics column -> staging name.  The table form of the extract uses
# snake_case names; the CSV form uses the census headers in CSV_DEMOGRAPHICS_HEADERS.
DEMOGRAPHICS_RENAMES: tuple[tuple[str, str], ...] = (
    ("city_name", "city"),
    ("state", "state"),
    ("median_age", "median_age"),
    ("male_population", "male_population"),
    ("female_population", "female_population"),
    ("total_population", "total_population"),
    ("foreign_born", "foreign_born"),
    ("average_household_size", "ave_household_size"),
    ("state_code", "state_code"),
    ("race", "race"),
    ("count", "count"),
)

# Census CSV headers (with spaces and a hyphen) -> staging name.
CSV_DEMOGRAPHICS_HEADERS: tuple[tuple[str, str], ...] = (
    ("City", "city"),
    ("State", "state"),
    ("Median Age", "median_age"),
    ("Male Population", "male_population"),
    ("Female Population", "female_population"),
    ("Total Population", "total_population"),
    ("Foreign-born", "foreign_born"),
    ("Average Household Size", "ave_household_size"),
    ("State Code", "state_code"),
    ("Race", "race"),
    ("Count", "count"),
)

DEMOGRAPHICS_STAGING_TYPES: tuple[tuple[str, str], ...] = (
    ("city", "string"),
    ("state", "string"),
    ("median_age", "decimal(18,6)"),
    ("male_population", "bigint"),
    ("female_population", "bigint"),
    ("total_population", "bigint"),
    ("foreign_born", "bigint"),
    ("ave_household_size", "decimal(18,6)"),
    ("state_code", "string"),
    ("race", "string"),
    ("count", "bigint"),
)


@dataclass(frozen=True)
class StarSpec:
    """One star table: where it comes from, what it keeps and how it is keyed."""

    name: str
    columns: tuple[tuple[str, str], ...]  # (output name, source expression name)
    required: tuple[str, ...]  # staging columns that must be non-null
    key: str
    hash_parts: tuple[str, ...] = field(default=())  # parts of an MD5 surrogate key

    @property
    def output_names(self) -> list[str]:
        return [out for out, _ in self.columns]


IMMIGRATION = StarSpec(
    name="immigration",
    columns=(
        ("immigration_id", "id"),
        ("year", "year"),
        ("month", "month"),
        ("country_code", "country_code"),
        ("city_code", "city_code"),
        ("arrival_date", "arrival_date"),
        ("travel_mode", "travel_mode"),
        ("state", "state"),
        ("age", "age"),
        ("gender", "gender"),
        ("flight_no", "flight_no"),
    ),
    required=("id", "city_code", "country_code"),
    key="immigration_id",
)

VISA_DETAILS = StarSpec(
    name="visa_details",
    columns=(
        ("visa_id", "id"),
        ("travel_purpose", "travel_purpose"),
        ("admission_number", "admission_number"),
        ("visa_type", "visa_type"),
        ("visa_expiration", "visa_expiration"),
    ),
    required=("id", "visa_type", "admission_number"),
    key="visa_id",
)

TEMPERATURE = StarSpec(
    name="temperature",
    columns=(
        ("temp_id", None),
        ("date", "date"),
        ("ave_temp", "ave_temp"),
        ("city", "city"),
        ("country", "country"),
        ("latitude", "latitude"),
        ("longitude", "longitude"),
    ),
    required=("date", "city", "country"),
    key="temp_id",
    hash_parts=("date", "city", "country"),
)

DEMOGRAPHICS = StarSpec(
    name="demographics",
    columns=(
        ("demo_id", None),
        ("city", "city"),
        ("state", "state"),
        ("median_age", "median_age"),
        ("male_population", "male_population"),
        ("female_population", "female_population"),
        ("total_population", "total_population"),
        ("foreign_born", "foreign_born"),
        ("ave_household_size", "ave_household_size"),
        ("state_code", "state_code"),
        ("race", "race"),
        ("count", "count"),
    ),
    required=(
        "city",
        "state",
        "state_code",
        "male_population",
        "female_population",
        "total_population",
    ),
    key="demo_id",
    hash_parts=("city", "state", "state_code"),
)

STAR_TABLES = (IMMIGRATION, VISA_DETAILS, TEMPERATURE, DEMOGRAPHICS)

# Star table DDL, in declared column order.
STAR_SCHEMAS: dict[str, str] = {
    "immigration": (
        "immigration_id bigint, year int, month int, country_code int, city_code string, "
        "arrival_date int, travel_mode int, state string, age int, gender string, "
        "flight_no string"
    ),
    "visa_details": (
        "visa_id bigint, travel_purpose int, admission_number bigint, visa_type string, "
        "visa_expiration string"
    ),
    "temperature": (
        "temp_id string, date date, ave_temp decimal(18,6), city string, country string, "
        "latitude string, longitude string"
    ),
    "demographics": (
        "demo_id string, city string, state string, median_age decimal(18,6), "
        "male_population bigint, female_population bigint, total_population bigint, "
        "foreign_born bigint, ave_household_size decimal(18,6), state_code string, "
        "race string, count bigint"
    ),
}

# Census race groups that become profile columns, with their column names.
RACE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("White", "white"),
    ("Hispanic or Latino", "hispanic_or_latino"),
    ("Black or African-American", "black_or_african_american"),
    ("Asian", "asian"),
    ("American Indian and Alaska Native", "american_indian_and_alaska_native"),
)

# Travel purposes, listed only inside a comment of the code dictionary.
VISA_PURPOSES: tuple[tuple[str, str], ...] = (
    ("1", "Business"),
    ("2", "Pleasure"),
    ("3", "Student"),
)

# Country name that the temperature extract uses for US measuring sites.
US_COUNTRY = "United States"

# Catch-all code of the address-state list.
OTHER_STATE = "99"
