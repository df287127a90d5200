"""One entry point per report: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the input tables as ``<name>.parquet``.  Each job reads
the tables it needs with their declared schemas and returns the report as a
lazy DataFrame; the caller decides whether to show, collect or write it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import audit, estimates, game, listings as listing_reports, players as player_reports
from marketlens.plans import buyer_return, comparables, flat_appraisal as appraisal, item_offers as offers, listing_stock, price_breaks
from marketlens.plans import price_cut_advice as price_cuts, purchases as log_reports, realty, sale_speed, suites
from marketlens.sources import ingest, new_run_dir, read_table
from marketlens.sources.listing_history import write_listing_versions
from marketlens.sources.listing_store import ListingStore
from marketlens.streaming import listings as listing_stream, purchases as purchase_stream
from marketlens.streaming.listing_activity import ListingActivity
from marketlens.streaming.runner import finish, read_table_stream


log = logging.getLogger(__name__)


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


# ------------------------------------------------------------ game: core reports

def payer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game.payer_share(*_t(spark, tables_dir, "players"))


def payer_share_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game.payer_share_by_race(*_t(spark, tables_dir, "players", "races"))


def purchase_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game.purchase_stats(*_t(spark, tables_dir, "purchases"))


def zero_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game.zero_purchases(*_t(spark, tables_dir, "purchases"))


def payer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game.payer_activity(*_t(spark, tables_dir, "players", "purchases"))


def item_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game.item_popularity(*_t(spark, tables_dir, "item_catalog", "purchases"))


def race_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game.race_activity(*_t(spark, tables_dir, "players", "purchases", "races"))


def purchase_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game.purchase_frequency(*_t(spark, tables_dir, "purchases", "players"))


# ------------------------------------------------------------ game: more reports

def race_activity_all_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game.race_activity_all_races(*_t(spark, tables_dir, "players", "purchases", "races"))


def frequency_tier_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game.frequency_tier_by_race(*_t(spark, tables_dir, "purchases", "players"))


def payer_rate_by_race_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_reports.payer_rate_by_race_id(*_t(spark, tables_dir, "players", "races"))


def payer_activity_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_reports.payer_activity_by_race(*_t(spark, tables_dir, "players", "purchases"))


def item_reach_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_reports.item_reach_by_race(*_t(spark, tables_dir, "players", "purchases"))


def top_items_per_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_reports.top_items_per_race(*_t(spark, tables_dir, "players", "purchases"))


def monthly_payer_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_reports.monthly_payer_mix(*_t(spark, tables_dir, "players", "purchases"))


def amount_profile_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_reports.amount_profile_by_item(*_t(spark, tables_dir, "purchases"))


def zero_share_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_reports.zero_share_by_item(*_t(spark, tables_dir, "purchases"))


def daily_buyer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_reports.daily_buyer_activity(*_t(spark, tables_dir, "purchases"))


def item_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_reports.item_monthly_sales(*_t(spark, tables_dir, "purchases"))


def unsold_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_reports.unsold_items(*_t(spark, tables_dir, "item_catalog", "purchases"))


def purchase_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_reports.purchase_gaps(*_t(spark, tables_dir, "purchases"))


def buyer_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_reports.buyer_cadence(*_t(spark, tables_dir, "purchases"))


def spend_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_reports.spend_tiers(*_t(spark, tables_dir, "purchases"))


def spend_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_reports.spend_concentration(*_t(spark, tables_dir, "purchases"))


def item_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_reports.item_revenue_share(*_t(spark, tables_dir, "purchases"))


def purchase_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_reports.purchase_seasonality(*_t(spark, tables_dir, "purchases"))


def micro_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_reports.micro_purchases(*_t(spark, tables_dir, "purchases"))


def duplicate_purchase_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_reports.duplicate_purchase_audit(*_t(spark, tables_dir, "purchases"))


def purchase_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_reports.purchase_arrival_lag(*_t(spark, tables_dir, "purchases"))


# ------------------------------------------------------------ listings: core reports

def listing_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return realty.listing_fences(*_t(spark, tables_dir, "flats"))


def trimmed_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return realty.trimmed_listings(*_t(spark, tables_dir, "flats"))


def trim_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return realty.trim_audit(*_t(spark, tables_dir, "flats"))


def listing_period_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return realty.listing_period_labels(*_t(spark, tables_dir, "adverts"))


def listing_duration_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return realty.listing_duration_segments(*_t(spark, tables_dir, "flats", "adverts", "cities", "place_types"))


def listing_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return realty.listing_seasonality(*_t(spark, tables_dir, "flats", "adverts", "place_types"))


def listing_seasonality_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return realty.listing_seasonality_as_written(*_t(spark, tables_dir, "flats", "adverts", "place_types"))


def settlement_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return realty.settlement_market(*_t(spark, tables_dir, "flats", "adverts", "cities"))


# ------------------------------------------------------------ listings: more reports

def mode_rooms_by_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_reports.mode_rooms_by_settlement(*_t(spark, tables_dir, "flats", "adverts", "cities"))


def unit_price_by_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_reports.unit_price_by_rooms(*_t(spark, tables_dir, "flats", "adverts", "cities", "place_types"))


def sell_speed_by_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_reports.sell_speed_by_rooms(*_t(spark, tables_dir, "flats", "adverts", "cities", "place_types"))


def layout_sell_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_reports.layout_sell_speed(*_t(spark, tables_dir, "flats", "adverts", "cities", "place_types"))


def rooms_mix_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_reports.rooms_mix_by_region(*_t(spark, tables_dir, "flats", "adverts", "cities"))


def settlement_month_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_reports.settlement_month_postings(*_t(spark, tables_dir, "flats", "adverts", "cities"))


def days_on_market_by_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_reports.days_on_market_by_settlement(*_t(spark, tables_dir, "flats", "adverts", "cities"))


def unit_price_quartiles_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_reports.unit_price_quartiles_by_region(*_t(spark, tables_dir, "flats", "adverts", "cities"))


def monthly_listing_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_reports.monthly_listing_trend(*_t(spark, tables_dir, "flats", "adverts", "place_types"))


def open_listing_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_reports.open_listing_age(*_t(spark, tables_dir, "flats", "adverts", "cities"))


def advert_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_reports.advert_price_history(*_t(spark, tables_dir, "adverts", "advert_changes"))


# ------------------------------------------------------------ estimated reports

def approx_listing_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_listing_fences(*_t(spark, tables_dir, "flats"))


def approx_item_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_item_reach(*_t(spark, tables_dir, "purchases"))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_amount_quantiles(*_t(spark, tables_dir, "purchases"))


def approx_unit_price_median_by_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_unit_price_median_by_settlement(*_t(spark, tables_dir, "flats", "adverts", "cities"))


def approx_distinct_buyers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_distinct_buyers_daily(*_t(spark, tables_dir, "purchases"))


# ------------------------------------------------------------ audit and ingest

AUDITED_TABLES = [
    "purchases", "players", "races", "item_catalog", "flats", "cities", "place_types", "adverts", "advert_changes",
]


def referential_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.referential_audit(dict(zip(AUDITED_TABLES, _t(spark, tables_dir, *AUDITED_TABLES))))


def players_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the player table (race names attached) to a new run folder and read it back."""
    out = new_run_dir(spark, "players_ingest")
    ingest.write_players(*_t(spark, tables_dir, "players", "races"), out)
    return spark.read.parquet(out)


def purchases_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean purchases and the quarantine in one pass; return the clean table."""
    out = new_run_dir(spark, "purchases_ingest")
    report = ingest.write_purchases(*_t(spark, tables_dir, "purchases"), out)
    log.info("purchases_ingest: read %d, kept %d, quarantined %d -> %s", report.read, report.kept, report.set_aside, out)
    return ingest.read_clean_purchases(spark, out)


def listings_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the joined listing table, orphan listings and flats without a listing; return the listings."""
    out = new_run_dir(spark, "listings_ingest")
    report = ingest.write_listings(*_t(spark, tables_dir, "adverts", "flats", "cities", "place_types"), out)
    log.info("listings_ingest: rows %d, listings %d, set aside %d -> %s", report.read, report.kept, report.set_aside, out)
    return ingest.read_clean_listings(spark, out)


def advert_changes_merge(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Upsert the change feed into the listings table in ``work_dir``, created if missing; return the new version.

    Running it again with the same folder and feed leaves the listings and the quarantine as they are.
    """
    store = ListingStore(spark, work_dir or new_run_dir(spark, "advert_changes_merge"))
    adverts, changes = _t(spark, tables_dir, "adverts", "advert_changes")
    store.create(adverts)
    store.apply(changes)
    return store.current()


def listing_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every listing's history and the changes of unknown listings; return the history."""
    out = new_run_dir(spark, "listing_versions")
    write_listing_versions(*_t(spark, tables_dir, "adverts", "advert_changes"), out)
    return spark.read.parquet(f"{out}/versions")


# ------------------------------------------------------------ streaming
# A stream job given the ``work_dir`` of an earlier run resumes after that run's last finished batch.

def _purchase_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_stream(spark, tables_dir, "purchases")


def stream_daily_item_revenue(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or new_run_dir(spark, "stream_daily_item_revenue")
    return purchase_stream.DAILY_ITEM_REVENUE.run_to_end(spark, _purchase_stream(spark, tables_dir), work)


def stream_race_spend(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or new_run_dir(spark, "stream_race_spend")
    job = purchase_stream.race_spend(*_t(spark, tables_dir, "players"))
    return job.run_to_end(spark, _purchase_stream(spark, tables_dir), work)


def stream_payer_activity(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or new_run_dir(spark, "stream_payer_activity")
    job = purchase_stream.payer_activity_stream(*_t(spark, tables_dir, "players"))
    return job.run_to_end(spark, _purchase_stream(spark, tables_dir), work)


def stream_hourly_arrivals(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or new_run_dir(spark, "stream_hourly_arrivals")
    return purchase_stream.HOURLY_ARRIVALS.run_to_end(spark, _purchase_stream(spark, tables_dir), work)


def stream_daily_spend_on_time(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or new_run_dir(spark, "stream_daily_spend_on_time")
    return purchase_stream.run_daily_spend_on_time(spark, _purchase_stream(spark, tables_dir), work)


def stream_top_items(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or new_run_dir(spark, "stream_top_items")
    job = purchase_stream.top_items(*_t(spark, tables_dir, "item_catalog"))
    return job.run_to_end(spark, _purchase_stream(spark, tables_dir), work)


def purchases_stream_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or new_run_dir(spark, "purchases_stream_ingest")
    finish(purchase_stream.start_purchase_ingest(_purchase_stream(spark, tables_dir), f"{work}/table", f"{work}/progress"))
    return purchase_stream.ingested_purchases(spark, f"{work}/table")


def advert_changes_stream_merge(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or new_run_dir(spark, "advert_changes_stream_merge")
    store = ListingStore(spark, f"{work}/listings")
    changes = read_table_stream(spark, tables_dir, "advert_changes")
    finish(listing_stream.start_change_merge(store, *_t(spark, tables_dir, "adverts"), changes, f"{work}/progress"))
    return store.current()


def stream_listing_activity(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    activity = ListingActivity(spark, work_dir or new_run_dir(spark, "stream_listing_activity"))
    changes = read_table_stream(spark, tables_dir, "advert_changes")
    finish(activity.start(*_t(spark, tables_dir, "adverts", "flats", "cities"), changes))
    return activity.result()


# ------------------------------------------------------------ suites and model

def game_report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suites.game_report_suite(spark, tables_dir, new_run_dir(spark, "game_report_suite"))


def realty_report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suites.realty_report_suite(spark, tables_dir, new_run_dir(spark, "realty_report_suite"))


def sale_speed_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_speed.sale_speed_model(*_t(spark, tables_dir, "flats", "adverts", "cities", "place_types"))


def sale_speed_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_speed.sale_speed_drivers(*_t(spark, tables_dir, "flats", "adverts", "cities", "place_types"))


# ------------------------------------------------------------ further reports

def price_cut_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_reports.price_cut_effect(*_t(spark, tables_dir, "flats", "adverts", "advert_changes", "cities"))


def time_to_sale_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_reports.time_to_sale_curve(*_t(spark, tables_dir, "flats", "adverts", "cities", "place_types"))


def buyer_retention_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_reports.buyer_retention_by_cohort(*_t(spark, tables_dir, "purchases"))


def item_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offers.item_offers(*_t(spark, tables_dir, "item_catalog", "purchases"))


def flat_appraisal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return appraisal.flat_appraisal(*_t(spark, tables_dir, "flats", "adverts", "cities", "place_types"))


def price_cut_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_cuts.price_cut_advice(*_t(spark, tables_dir, "relistings", "flats", "cities"))


def buyer_return_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyer_return.buyer_return_model(*_t(spark, tables_dir, "purchases"))


def comparable_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparables.comparable_listings(*_t(spark, tables_dir, "adverts", "flats", "cities"))


def listing_stock_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_stock.listing_stock_by_day(*_t(spark, tables_dir, "adverts", "advert_changes", "flats", "cities"))


def price_level_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_breaks.price_level_breaks(*_t(spark, tables_dir, "adverts", "relistings", "flats", "cities"))
