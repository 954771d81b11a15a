"""Raw offer rows for tests."""

from __future__ import annotations

import datetime as dt

RAW_DDL = (
    "run_id string, company string, facility_id string, source_url string, scrape_date date, "
    "scrape_timestamp timestamp, raw_unit_label string, raw_size_text string, raw_feature_text string, "
    "raw_price_text string, raw_promo_text string, raw_availability_text string, raw_admin_fee_text string, "
    "operator_unit_id string, raw_metadata string"
)


def raw_row(**kw):
    """A raw offer row with defaults for the fields a test does not set."""
    base = {
        "run_id": "0123456789ab", "company": "stowhouse", "facility_id": "1", "source_url": "u",
        "scrape_date": dt.date(2026, 3, 18), "scrape_timestamp": dt.datetime(2026, 3, 18, 12, 0),
        "raw_unit_label": None, "raw_size_text": None, "raw_feature_text": None, "raw_price_text": None,
        "raw_promo_text": None, "raw_availability_text": None, "raw_admin_fee_text": None,
        "operator_unit_id": None, "raw_metadata": "{}",
    }
    base.update(kw)
    return tuple(base[c] for c in [f.split()[0] for f in RAW_DDL.split(", ")])
