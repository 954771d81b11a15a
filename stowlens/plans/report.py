"""The tables of an analyst report on one run's offers and their changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowlens.operators import summaries as S


def report_tables(normalized: DataFrame, changed: DataFrame) -> dict[str, DataFrame]:
    """Each report table by name. Both inputs are read once per table, so they should be
    stored results: a run's normalized offers, and the delta rows that record a change."""
    offers = S.priced(normalized)
    companies, peers = S.company_summary(offers), S.peer_comparison(offers)
    return {
        "latest_snapshot_summary": S.snapshot_summary(offers),
        "company_summary": companies,
        "size_bucket_summary": S.size_bucket_summary(offers),
        "company_size_summary": S.company_size_summary(offers),
        "state_summary": S.state_summary(offers, 15),
        "msa_summary": S.msa_summary(offers, 15),
        "company_changes": S.company_changes(changed),
        "market_changes": S.market_changes(changed, 15),
        "top_movers": S.top_movers(changed, 10),
        "peer_comparison": peers,
        "takeaways": S.takeaways(companies, changed, S.top_peer_premiums(peers, 20)),
    }


def offer_coverage(normalized: DataFrame) -> DataFrame:
    """Facilities and offers of each company in a stored run."""
    return normalized.groupBy("company").agg(
        F.count_distinct("facility_id").alias("facilities"), F.count(F.lit(1)).alias("offer_rows"))
