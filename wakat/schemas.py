"""Column sets, types and fixed vocabularies of the posting layers."""

from __future__ import annotations

from pyspark.sql import types as T

# Staging layer: the posting fields as delivered, untrimmed and uncast.
STAGING_COLUMNS = [
    "job_id", "job_title", "job_description", "company_name", "voivodeship", "city",
    "location_full", "salary_min", "salary_max", "job_url", "contract_type",
    "category_label", "category_tag", "created_at", "loaded_at",
]

STAGING_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("job_description", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("voivodeship", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("location_full", T.StringType()),
    T.StructField("salary_min", T.DoubleType()),
    T.StructField("salary_max", T.DoubleType()),
    T.StructField("job_url", T.StringType()),
    T.StructField("contract_type", T.StringType()),
    T.StructField("category_label", T.StringType()),
    T.StructField("category_tag", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# Silver layer: cleansed and typed.
SILVER_COLUMNS = [
    "job_id", "job_title", "job_description", "company_name", "voivodeship", "city",
    "salary_min", "salary_max", "job_url", "category_label", "category_tag",
    "created_at", "loaded_at",
]

SALARY_TYPE = T.DecimalType(12, 2)

SILVER_SCHEMA = T.StructType([
    T.StructField("job_id", T.LongType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("job_description", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("voivodeship", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("salary_min", SALARY_TYPE),
    T.StructField("salary_max", SALARY_TYPE),
    T.StructField("job_url", T.StringType()),
    T.StructField("category_label", T.StringType()),
    T.StructField("category_tag", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# History: the silver columns followed by the version bookkeeping columns.
HISTORY_COLUMNS = SILVER_COLUMNS + ["scd_id", "updated_at", "valid_from", "valid_to"]

FACT_COLUMNS = [
    "job_posting_key", "category_key", "company_key", "location_key", "date_key",
    "job_id", "job_title", "salary_min", "salary_max", "job_description", "job_url",
    "loaded_at", "created_at",
]

MART_COLUMNS = [
    "job_id", "job_title", "created_at", "company_name", "city", "voivodeship",
    "salary_min", "salary_max", "salary_avg", "category_label", "loaded_at",
]

RAW_COLUMNS = ["raw_content", "file_name", "ingested_at"]

# Maximum text lengths of the silver layer's bounded string columns
# (the narrowing each column must survive), in characters.
SILVER_TEXT_LIMITS = {
    "job_title": 255,
    "job_description": 500,
    "company_name": 128,
    "voivodeship": 64,
    "city": 64,
    "job_url": 550,
    "category_label": 128,
    "category_tag": 128,
}

# job_id is a number of at most ten digits; salaries have at most ten digits
# before the decimal point (decimal(12,2)).
MAX_ID_DIGITS = 10
MAX_SALARY_INTEGER_DIGITS = 10

# The sixteen official Polish provinces, exact spelling (precomposed Unicode).
PROVINCES = [
    "Dolnośląskie", "Kujawsko-Pomorskie", "Lubelskie", "Lubuskie", "Łódzkie",
    "Małopolskie", "Mazowieckie", "Opolskie", "Podkarpackie", "Podlaskie",
    "Pomorskie", "Śląskie", "Świętokrzyskie", "Warmińsko-Mazurskie",
    "Wielkopolskie", "Zachodniopomorskie",
]

# Text substituted for a NULL part when hashing surrogate keys, so that NULL
# and the empty string get different keys.
SURROGATE_NULL_TOKEN = "_dbt_utils_surrogate_key_null_"

# Job ids per stored silver range: a refresh rewrites only the ranges its
# updates touch.
SILVER_ID_RANGE = 1_000_000

# Postings per page of the search API.
PAGE_SIZE = 50

# Postings per landed daily envelope.
ENVELOPE_SIZE = 500

# Default regex that every job link must match: the feed's own https host.
DEFAULT_URL_PATTERN = r"^https://www\.praca\.example/"

# Source freshness thresholds, in hours.
FRESHNESS_WARN_HOURS = 12
FRESHNESS_ERROR_HOURS = 24

# Bounds of the 0.95 quantile of minimum salaries.
SALARY_QUANTILE = 0.95
SALARY_QUANTILE_LOW = 57000
SALARY_QUANTILE_HIGH = 5000000
