"""Declared schemas of the stored tables and of the derived tables.

Tables are always read with these schemas so that a run id such as
``000000000123`` never turns into a number and empty results keep their columns.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "STRING": StringType(),
    "DOUBLE": DoubleType(),
    "BOOLEAN": BooleanType(),
    "BIGINT": LongType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
}


def _schema(ddl: str) -> StructType:
    """A flat schema from ``name TYPE, ...`` text (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


FACILITIES = _schema(
    "company STRING, facility_id STRING, facility_name STRING, address STRING, city STRING, "
    "state STRING, zip STRING, latitude DOUBLE, longitude DOUBLE, source_url STRING, "
    "first_seen_at TIMESTAMP, last_seen_at TIMESTAMP, active_flag BOOLEAN, market_key STRING, "
    "msa STRING, raw_metadata STRING"
)

RAW_UNITS = _schema(
    "run_id STRING, company STRING, facility_id STRING, source_url STRING, scrape_date DATE, "
    "scrape_timestamp TIMESTAMP, raw_unit_label STRING, raw_size_text STRING, "
    "raw_feature_text STRING, raw_price_text STRING, raw_promo_text STRING, "
    "raw_availability_text STRING, raw_admin_fee_text STRING, operator_unit_id STRING, "
    "raw_metadata STRING"
)

NORMALIZED_UNITS = _schema(
    "run_id STRING, company STRING, facility_id STRING, address STRING, city STRING, state STRING, "
    "zip STRING, width_ft DOUBLE, length_ft DOUBLE, square_feet DOUBLE, "
    "normalized_size_bucket STRING, normalized_unit_type STRING, climate_controlled BOOLEAN, "
    "indoor_outdoor STRING, drive_up BOOLEAN, elevator_access BOOLEAN, first_floor BOOLEAN, "
    "upper_floor BOOLEAN, vehicle_parking BOOLEAN, parking_type STRING, web_rate_monthly DOUBLE, "
    "in_store_rate_monthly DOUBLE, standard_rate_monthly DOUBLE, online_only_rate_monthly DOUBLE, "
    "admin_fee DOUBLE, promo_text STRING, promo_type STRING, promo_flag BOOLEAN, "
    "availability_text STRING, limited_availability_flag BOOLEAN, units_left_text STRING, "
    "best_visible_price_monthly DOUBLE, price_per_sqft_month DOUBLE, source_url STRING, "
    "scrape_timestamp TIMESTAMP, scrape_date DATE, unit_key STRING, important_descriptors STRING, "
    "market_key STRING, msa STRING, raw_size_text STRING, raw_feature_text STRING, "
    "raw_price_text STRING, raw_promo_text STRING, raw_availability_text STRING"
)

CRAWL_RUNS = _schema(
    "run_id STRING, crawl_mode STRING, sample_size_per_company BIGINT, dry_run BOOLEAN, "
    "requested_at TIMESTAMP, started_at TIMESTAMP, completed_at TIMESTAMP, status STRING, "
    "facilities_discovered BIGINT, facilities_selected BIGINT, "
    "facilities_scraped_successfully BIGINT, facilities_failed BIGINT, units_scraped BIGINT, "
    "notes STRING, error_summary STRING"
)

WEEKLY_DELTAS = _schema(
    "run_id STRING, previous_run_id STRING, company STRING, facility_id STRING, unit_key STRING, "
    "current_scrape_date DATE, previous_scrape_date DATE, normalized_size_bucket STRING, "
    "normalized_unit_type STRING, market_key STRING, msa STRING, current_price DOUBLE, "
    "previous_price DOUBLE, absolute_price_change DOUBLE, percent_price_change DOUBLE, "
    "current_price_per_sqft_month DOUBLE, previous_price_per_sqft_month DOUBLE, "
    "price_per_sqft_change DOUBLE, newly_available BOOLEAN, no_longer_available BOOLEAN, "
    "promo_changed BOOLEAN, admin_fee_changed BOOLEAN, feature_changed BOOLEAN, "
    "current_promo_text STRING, previous_promo_text STRING, current_admin_fee DOUBLE, "
    "previous_admin_fee DOUBLE"
)

SITEMAP_DOCS = _schema(
    "run_id STRING, company STRING, sitemap_url STRING, fetched_at TIMESTAMP, xml STRING, error STRING"
)

LANDED_PAGES = _schema(
    "run_id STRING, company STRING, source_url STRING, rendered BOOLEAN, fetched_at TIMESTAMP, "
    "html STRING, error STRING"
)

SNAPSHOT_SUMMARY = _schema(
    "section STRING, metric STRING, dimension_value STRING, company STRING, "
    "normalized_size_bucket STRING, state STRING, value DOUBLE"
)

COVERAGE = _schema(
    "company STRING, facilities_discovered BIGINT, facilities_scraped_successfully BIGINT, "
    "total_unit_rows_scraped BIGINT, scrape_failures BIGINT"
)

FACILITY_VERSIONS = StructType([StructField("run_id", StringType()), *FACILITIES])

PUBLISHED_RUNS = _schema("run_id STRING, requested_at TIMESTAMP, version BIGINT, folder STRING")

# What was fetched for runs that wait behind the new run.
WAITING_TABLES = {
    "later_run_log": CRAWL_RUNS,
    "later_sitemap_docs": SITEMAP_DOCS,
    "later_landed_pages": LANDED_PAGES,
}

# Stored table name -> declared schema.
TABLES = {
    "crawl_run_log": CRAWL_RUNS,
    "facility_registry": FACILITIES,
    "unit_offer_history": RAW_UNITS,
    "sitemap_docs": SITEMAP_DOCS,
    "landed_pages": LANDED_PAGES,
}

RAW_COLUMNS = RAW_UNITS.fieldNames()
NORMALIZED_COLUMNS = NORMALIZED_UNITS.fieldNames()
FACILITY_COLUMNS = FACILITIES.fieldNames()
RUN_COLUMNS = CRAWL_RUNS.fieldNames()
DELTA_COLUMNS = WEEKLY_DELTAS.fieldNames()
