"""Table schemas. CSV fields are mapped by position, so column order matters."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Schema of the daily case and death feed.
DAILY_DEATHS = build_schema(
    iso_code=TEXT,
    continent=TEXT,
    location=TEXT,
    date=TIMESTAMP,
    population=LONG,
    total_cases=LONG,
    new_cases=LONG,
    new_cases_smoothed=DOUBLE,
    total_deaths=LONG,
    new_deaths=LONG,
    new_deaths_smoothed=DOUBLE,
    total_cases_per_million=DOUBLE,
    new_cases_per_million=DOUBLE,
    new_cases_smoothed_per_million=DOUBLE,
    total_deaths_per_million=DOUBLE,
    new_deaths_per_million=DOUBLE,
    new_deaths_smoothed_per_million=DOUBLE,
    reproduction_rate=DOUBLE,
    icu_patients=LONG,
    icu_patients_per_million=DOUBLE,
    hosp_patients=LONG,
    hosp_patients_per_million=DOUBLE,
    weekly_icu_admissions=DOUBLE,
    weekly_icu_admissions_per_million=DOUBLE,
    weekly_hosp_admissions=DOUBLE,
    weekly_hosp_admissions_per_million=DOUBLE,
)

# Schema of the daily testing and vaccination feed.
DAILY_VACCINATIONS = build_schema(
    iso_code=TEXT,
    continent=TEXT,
    location=TEXT,
    date=TIMESTAMP,
    new_tests=LONG,
    total_tests=LONG,
    total_tests_per_thousand=DOUBLE,
    new_tests_per_thousand=DOUBLE,
    new_tests_smoothed=LONG,
    new_tests_smoothed_per_thousand=DOUBLE,
    positive_rate=DOUBLE,
    tests_per_case=DOUBLE,
    tests_units=TEXT,
    total_vaccinations=LONG,
    people_vaccinated=LONG,
    people_fully_vaccinated=LONG,
    new_vaccinations=LONG,
    new_vaccinations_smoothed=LONG,
    total_vaccinations_per_hundred=DOUBLE,
    people_vaccinated_per_hundred=DOUBLE,
    people_fully_vaccinated_per_hundred=DOUBLE,
    new_vaccinations_smoothed_per_million=LONG,
    stringency_index=DOUBLE,
    population_density=DOUBLE,
    median_age=DOUBLE,
    aged_65_older=DOUBLE,
    aged_70_older=DOUBLE,
    gdp_per_capita=DOUBLE,
    extreme_poverty=DOUBLE,
    cardiovasc_death_rate=DOUBLE,
    diabetes_prevalence=DOUBLE,
    female_smokers=DOUBLE,
    male_smokers=DOUBLE,
    handwashing_facilities=DOUBLE,
    hospital_beds_per_thousand=DOUBLE,
    life_expectancy=DOUBLE,
    human_development_index=DOUBLE,
)

# Daily report fields included in a revision record.
_REPORT_FIELDS = dict(
    continent=TEXT,
    location=TEXT,
    date=TIMESTAMP,
    population=LONG,
    total_cases=LONG,
    new_cases=LONG,
    total_deaths=LONG,
    new_deaths=LONG,
)
REPORT_COLUMNS = tuple(_REPORT_FIELDS)

DAILY_REVISIONS = build_schema(
    revision_id=LONG, issued_at=TIMESTAMP, change_kind=TEXT, **_REPORT_FIELDS
)

COVERAGE = build_schema(
    continent=TEXT,
    location=TEXT,
    count_of_fully_vaccinated=LONG,
    population=LONG,
    vaccinated_percentage=DOUBLE,
)

# Columns of the property sale feed, all staged as strings.
STAGING_COLUMNS = (
    "uniqueid",
    "parcelid",
    "landuse",
    "propertyaddress",
    "saledate",
    "saleprice",
    "legalreference",
    "soldasvacant",
    "ownername",
    "owneraddress",
    "acreage",
    "taxdistrict",
    "landvalue",
    "buildingvalue",
    "totalvalue",
    "yearbuilt",
    "bedrooms",
    "fullbath",
    "halfbath",
)
_STAGING_FIELDS = dict.fromkeys(STAGING_COLUMNS, TEXT)

HOUSING_STAGING = build_schema(**_STAGING_FIELDS)

HOUSING_CHANGES = build_schema(
    change_id=LONG, changed_at=TIMESTAMP, change_kind=TEXT, **_STAGING_FIELDS
)

# Final sales schema. The cleaned table has the same columns, with numeric values still as strings.
FINAL_SALES = build_schema(
    uniqueid=TEXT,
    parcelid=TEXT,
    property_address=TEXT,
    property_city=TEXT,
    landuse=TEXT,
    saledate=DATE,
    saleprice=LONG,
    legalreference=TEXT,
    soldasvacant=TEXT,
    ownername=TEXT,
    owner_address=TEXT,
    owner_city=TEXT,
    owner_state=TEXT,
    acreage=DOUBLE,
    landvalue=LONG,
    buildingvalue=LONG,
    totalvalue=LONG,
    yearbuilt=LONG,
    bedrooms=LONG,
    fullbath=LONG,
    halfbath=LONG,
)
CLEANED_COLUMNS = tuple(FINAL_SALES.names)

# Raw input text files, one row per line. Line numbers start at 1.
LINES = build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT)
