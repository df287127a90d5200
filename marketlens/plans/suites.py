"""The two analyses run end to end: raw tables in, written report tables out.

Each suite writes every report to ``<out_dir>/<report>/`` as Parquet and
returns a summary with one row per report: its name, the rows written and
where.  The counts are read back from the written tables, so a report is
computed once, by its write.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import game, realty
from marketlens.sources import read_table, reliable_checkpoint

# Two game reports share the per-player sales totals, computed once per run (see ``game_report_suite``).
GAME_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "payer_share": lambda t: game.payer_share(t["players"]),
    "payer_share_by_race": lambda t: game.payer_share_by_race(t["players"], t["races"]),
    "purchase_stats": lambda t: game.purchase_stats(t["purchases"]),
    "zero_purchases": lambda t: game.zero_purchases(t["purchases"]),
    "payer_activity": lambda t: game.payer_activity_of_totals(t["players"], t["per_player"]),
    "item_popularity": lambda t: game.item_popularity(t["item_catalog"], t["purchases"]),
    "race_activity": lambda t: game.race_activity(t["players"], t["purchases"], t["races"], t["per_player"]),
    "purchase_frequency": lambda t: game.purchase_frequency(t["purchases"], t["players"]),
}

# The listing reports share one set of fences, computed once per run (see ``realty_report_suite``).
REALTY_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "listing_duration_segments": lambda t: realty.listing_duration_segments(
        t["flats"], t["adverts"], t["cities"], t["place_types"], fences=t["fences"]
    ),
    "listing_seasonality": lambda t: realty.listing_seasonality(
        t["flats"], t["adverts"], t["place_types"], fences=t["fences"]
    ),
    "listing_seasonality_as_written": lambda t: realty.listing_seasonality_as_written(
        t["flats"], t["adverts"], t["place_types"], fences=t["fences"]
    ),
    "settlement_market": lambda t: realty.settlement_market(t["flats"], t["adverts"], t["cities"], fences=t["fences"]),
}

GAME_TABLES = ["players", "races", "purchases", "item_catalog"]
REALTY_TABLES = ["flats", "adverts", "cities", "place_types"]


def run_suite(spark: SparkSession, tables_dir: str, out_dir: str, reports: dict, tables: list[str],
              shared: Callable[[dict], dict] | None = None) -> DataFrame:
    """Write every report under ``out_dir`` and return the summary of what was written.

    ``shared`` adds inputs derived once from the tables for all reports.
    """
    loaded = {name: read_table(spark, tables_dir, name) for name in tables}
    if shared is not None:
        loaded.update(shared(loaded))
    out_dir = out_dir.rstrip("/")
    for name, build in reports.items():
        build(loaded).write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    summaries = [
        spark.read.parquet(f"{out_dir}/{name}").agg(
            F.lit(name).alias("report"),
            F.count(F.lit(1)).alias("rows"),
            F.lit(f"{out_dir}/{name}").alias("path"),
        )
        for name in reports
    ]
    return reduce(DataFrame.unionByName, summaries)


def _shared_player_totals(tables: dict) -> dict:
    # One row per buyer, far fewer than the log's rows, written once for the payer and race reports.
    return {"per_player": reliable_checkpoint(game.per_player_sales(tables["purchases"]))}


def game_report_suite(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    return run_suite(spark, tables_dir, out_dir, GAME_REPORTS, GAME_TABLES, _shared_player_totals)


def _shared_fences(tables: dict) -> dict:
    # One row, written to the shared checkpoint folder: every report's trim
    # reads it instead of recomputing the exact percentiles over the flats.
    return {"fences": reliable_checkpoint(realty.listing_fences(tables["flats"]))}


def realty_report_suite(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    return run_suite(spark, tables_dir, out_dir, REALTY_REPORTS, REALTY_TABLES, _shared_fences)
