"""Named queries: each takes a session and a folder of tables and returns a DataFrame.

A query reads the tables it needs from ``data_dir`` (``<data_dir>/<table>.parquet``)
and composes the library's operators.  Queries whose job writes tables write
them under the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from ..operators import analysis, cleaning, pricing, quality, spatial, trends
from ..operators.localities import LOCALITY_COLUMNS
from ..operators.partner_text import partner_offers
from ..session import materialize, output_path, scratch_path
from ..sources.lookups import broadcast_if_small
from . import jobs
from .market import Market


# ---------------------------------------------------------------- listings


def dedupe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listing URL: first page wins across pages, last row within a page."""
    return Market(spark, data_dir).deduped


def assign_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense listing ids 1..n in scrape (seq) order over deduplicated listings."""
    m = Market(spark, data_dir)
    return quality.assign_listing_ids(m.deduped_columns().select("url", "seq")).select("listing_id", "url", "seq")


def nearest_station_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance in km from every deduplicated listing to its nearest usable station."""
    m = Market(spark, data_dir)
    pts = m.deduped_columns("lat", "lng").select("url", "lat", "lng")
    return spatial.nearest_station_km(pts, m.stations, limits=m.settings.limits)


def infer_bedrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing bedroom counts from area (450 sq ft each, clipped to 1..6) and flag them."""
    m = Market(spark, data_dir)
    df = cleaning.infer_bedrooms(
        m.deduped_columns("area_sqft", "bhk").select("url", "area_sqft", "bhk"), m.settings.cleaning, "bhk_inferred"
    )
    return df.select("url", "area_sqft", "bhk", "bhk_inferred")


def impute_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing floors and fill them with the exact median of rows inside the price and area bands."""
    m = Market(spark, data_dir)
    rules = m.settings.cleaning
    rows = m.deduped_columns("price", "area_sqft", "floor")
    banded = cleaning.filter_area(cleaning.filter_price(rows, rules), rules).select("url", "floor")
    return cleaning.impute_floor(banded).select("url", "floor", "floor_missing")


def unit_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rent per sq ft (half-even, 1 decimal) and whether it lies in the 20..600 band."""
    m = Market(spark, data_dir)
    rules = m.settings.cleaning
    rps = cleaning.unit_price(F.col("price"), F.col("area_sqft"), rules.unit_price_decimals)
    return m.deduped_columns("price", "area_sqft").select("url", rps.alias("rent_per_sqft")).withColumn(
        "in_band", cleaning.in_band(F.col("rent_per_sqft"), rules.unit_price_min, rules.unit_price_max)
    )


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean deduplicated listings; writes the listings table and the cleaning audit."""
    m = Market(spark, data_dir)
    out = jobs.run_cleaning(m, scratch_path(spark, "clean_listings"))
    return out["listings"]


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, out, out of band and imputed per cleaning step, with ranges and the floor fill."""
    m = Market(spark, data_dir)
    return cleaning.cleaning_audit(m.deduped_columns("price", "area_sqft", "bhk", "floor"), m.settings.cleaning)


def flag_solo_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark cleaned listings whose locality has exactly one listing."""
    m = Market(spark, data_dir)
    return analysis.flag_solo_localities(m.clean.select("url", "locality")).select("url", "locality", "solo_locality")


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations usable for distances: both coordinates present and non-zero."""
    m = Market(spark, data_dir)
    return m.stations


# ---------------------------------------------------------------- localities and analyses


def locality_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the localities table: counts, medians, mean distance and tier."""
    m = Market(spark, data_dir)
    out = jobs.run_localities(m, scratch_path(spark, "locality_tiers"))
    return out["localities"]


def locality_tiers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Localities per city with tiers cut at each city's own terciles."""
    from ..operators.localities import locality_tiers_by_city as by_city

    return by_city(Market(spark, data_dir).clean)


def duplicate_url_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base URLs (before the query string) seen under more than one exact URL in the scrape log."""
    m = Market(spark, data_dir)
    return quality.duplicate_url_variants(m.raw.select("url", "scraped_at"))


def rent_by_tier_and_bedrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rent and rent per sq ft per locality tier and bedroom count."""
    m = Market(spark, data_dir)
    return analysis.rent_by_tier_and_bedrooms(m.clean, m.localities)


def locality_rank_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 localities (2+ listings) by median rent per sq ft, with rank and gap to the mean."""
    return analysis.locality_rank_gap(Market(spark, data_dir).localities)


def transit_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean locality rent per sq ft near (<= 1.5 km) and far from a metro station."""
    return analysis.transit_premium(Market(spark, data_dir).localities)


def locality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number every locality 1..n by median rent per sq ft; writes the ranking table."""
    m = Market(spark, data_dir)
    out = jobs.write_and_read(analysis.locality_ranking(m.localities), scratch_path(spark, "locality_ranking"))
    return out


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the listings and localities tables."""
    m = Market(spark, data_dir)
    return analysis.table_counts({"listings": m.clean, "localities": m.localities})


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of keys, not-null, tier domain and the locality foreign key."""
    m = Market(spark, data_dir)
    return analysis.check_constraints(m.clean, m.localities)


# ---------------------------------------------------------------- raw data quality


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share per raw listings column, worst first."""
    return quality.null_profile(Market(spark, data_dir).raw)


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts of raw furnishing and locality labels before tidying."""
    return quality.category_profile(Market(spark, data_dir).deduped_columns("furnishing", "locality"))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """New listings per scrape page, running total and page price figures."""
    return quality.ingest_summary(Market(spark, data_dir).raw)


# ---------------------------------------------------------------- model


def _run(spark: SparkSession, data_dir: str):
    from .modeling import ModelRun

    return ModelRun(Market(spark, data_dir))


def leave_one_out_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median rent per sq ft of the other listings in each listing's locality."""
    from ..operators.features import leave_one_out_median as loo

    m = Market(spark, data_dir)
    return loo(m.clean.select("url", "locality", "rent_per_sqft")).select(
        "url", "locality", "rent_per_sqft", "median_rps_loo"
    )


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input rows: log rent, log area and numerics with median fills, furnishing and tier."""
    return _run(spark, data_dir).feature_table()


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the six numeric model features over all model rows."""
    from ..operators.features import standardize

    run = _run(spark, data_dir)
    cols = list(run.rules.numeric_features)
    return standardize(run.feature_table(), cols).select("url", *[f"z_{c}" for c in cols])


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator per listing and furnishing or tier level, no level dropped."""
    from ..operators.features import one_hot_long

    run = _run(spark, data_dir)
    return one_hot_long(run.feature_table(), "url", run.levels)


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validation fold of every model row from a hash of seed and URL."""
    return _run(spark, data_dir).frame.select("url", "fold")


def fit_ols_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the minimum-norm least-squares fit on all model rows; keeps the model table."""
    run = _run(spark, data_dir)
    jobs.write_and_read(run.model_table(), scratch_path(spark, "model"))
    return run.coefficients()


def cross_val_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold out-of-fold log and rupee predictions."""
    return _run(spark, data_dir).cross_val_predictions()


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold log-space R^2 and rupee MAE of the out-of-fold predictions."""
    return _run(spark, data_dir).fold_metrics()


def pooled_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled out-of-fold R^2, MAE, RMSE, in-sample R^2 and the overfitting gap."""
    return _run(spark, data_dir).pooled_metrics()


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-listing predictions table; writes it."""
    out = jobs.write_and_read(_run(spark, data_dir).residuals(), scratch_path(spark, "predictions"))
    return out


def priced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-listing pricing verdicts; writes the priced listings table."""
    return jobs.write_and_read(_run(spark, data_dir).priced(), scratch_path(spark, "priced_listings"))


def price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model coefficients as percent effects; writes the coefficients table."""
    return jobs.write_and_read(_run(spark, data_dir).drivers(), scratch_path(spark, "coefficients")).orderBy(
        F.abs(F.col("coef_log")).desc(), F.col("feature").asc()
    )


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest absolute out-of-fold errors."""
    return pricing.worst_predictions(_run(spark, data_dir).scored)


def top_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 dearest localities with at least two listings."""
    m = Market(spark, data_dir)
    return analysis.top_localities(analysis.locality_ranking(m.localities))


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest model effects, from most negative to most positive."""
    return pricing.top_drivers(_run(spark, data_dir).drivers())


def comparison_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted-against-actual points with the shared axis bound."""
    return pricing.comparison_series(_run(spark, data_dir).priced())


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, mean rent, furnishing and verdict mix per tier and bedrooms."""
    return pricing.segment_summary(_run(spark, data_dir).priced())


def pricing_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatic review or manual pricing route per priced listing."""
    run = _run(spark, data_dir)
    return pricing.pricing_triage(run.priced(), run.m.localities, run.m.settings.triage)


def model_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline model figures; writes the metrics table."""
    return jobs.write_and_read(_run(spark, data_dir).kpis(), scratch_path(spark, "model_metrics"))


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the all-rows model as a table of fills, means, scales and coefficients."""
    return jobs.write_and_read(_run(spark, data_dir).model_table(), output_path(spark, data_dir, "model"))


# ---------------------------------------------------------------- pages and partner feed


def normalize_listing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed price, unit, bedrooms, area, floors and furnishing from partner free text."""
    from ..operators.partner_text import normalize_listing_text as norm

    return norm(Market(spark, data_dir).table("listing_texts"))


def load_typed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner listings loaded into typed columns."""
    from ..operators.partner_text import load_typed_listings as load

    return load(Market(spark, data_dir).table("listing_texts"))


# ---------------------------------------------------------------- geo


def rent_by_furnishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rent per furnishing state, tier and bedrooms."""
    m = Market(spark, data_dir)
    return analysis.rent_by_furnishing(m.clean, m.localities)


def bedroom_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped listings per city and bedroom count."""
    return analysis.bedroom_mix(Market(spark, data_dir).deduped)


def fold_error_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and deviation over the folds of the model's error in rupees."""
    return pricing.fold_error_spread(fold_metrics(spark, data_dir))


def model_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold error by bedroom count and single-listing locality."""
    return pricing.error_by_segment(_run(spark, data_dir).residuals())


# ---------------------------------------------------------------- distribution summaries


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin equal-width histogram of cleaned rents."""
    from ..operators.summaries import histogram

    return histogram(Market(spark, data_dir).clean, "price", 30).orderBy("bin")


def log_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """40-bin histograms of cleaned rents and of ln(1 + rent)."""
    from ..operators.summaries import histogram

    clean = Market(spark, data_dir).clean
    a = histogram(clean, "price", 40, "price")
    b = histogram(clean.select(F.log1p(F.col("price").cast("double")).alias("log_price")), "log_price", 40, "log_price")
    return a.unionByName(b).orderBy("series", "bin")


def price_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density of cleaned rents on 200 points, scaled to 30-bin counts."""
    from ..operators.summaries import density_curve

    return density_curve(Market(spark, data_dir).clean, "price", 200, 30)


def box_stats_by_bedrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of cleaned rents per bedroom count."""
    from ..operators.summaries import box_stats

    return box_stats(Market(spark, data_dir).clean, "bhk", "price")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of rent, area, bedrooms, floor, distance and locality median rent."""
    from ..operators.summaries import correlation_matrix as corr

    m = Market(spark, data_dir)
    df = m.clean.join(broadcast_if_small(m.localities.select("locality", "median_rent")), "locality", "left")
    return corr(df, ["price", "area_sqft", "bhk", "floor", "metro_km", "median_rent"])


# ---------------------------------------------------------------- approximate aggregates


def approx_locality_rent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate rent-per-sq-ft percentiles per city and locality over the whole scrape log."""
    from ..operators.approx import approx_locality_rent_quantiles as q

    return q(Market(spark, data_dir).raw)


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct listing URLs per city and scrape month."""
    from ..operators.approx import approx_distinct_listings as q

    return q(Market(spark, data_dir).raw)


# ---------------------------------------------------------------- history tables


def listing_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state per URL after merging every scrape batch into a persistent table."""
    from ..operators.history import upsert_latest

    return upsert_latest(spark, output_path(spark, data_dir, "listings_current"), Market(spark, data_dir).raw)


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of unchanged asked price per URL, merged into a persistent history table."""
    from ..operators.history import merge_price_history

    return merge_price_history(spark, output_path(spark, data_dir, "price_history"), Market(spark, data_dir).raw)


# ---------------------------------------------------------------- streaming


def _stream_dirs(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    root = output_path(spark, data_dir, f"stream_{name}")
    return f"{root}/checkpoint", f"{root}/out"


def stream_listing_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing URL once, at its first sighting, from a checkpointed stream of raw listings."""
    from ..sources.tables import table_path
    from ..streaming import jobs as sj

    ck, out = _stream_dirs(spark, data_dir, "first_seen")
    return sj.first_seen(spark, table_path(data_dir, "raw_listings"), ck, out)


def stream_listing_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Banded raw rows with unit price and station distance, appended as they stream in."""
    from ..sources.tables import table_path
    from ..streaming import jobs as sj

    m = Market(spark, data_dir)
    ck, out = _stream_dirs(spark, data_dir, "enrichment")
    return sj.enrich(spark, table_path(data_dir, "raw_listings"), m.stations, ck, out, m.settings)


def stream_card_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing cards extracted from pages as they land, through a checkpointed stream."""
    from ..sources.tables import table_path
    from ..streaming import jobs as sj

    ck, out = _stream_dirs(spark, data_dir, "cards")
    return sj.card_extraction(spark, table_path(data_dir, "listing_pages"), ck, out)


def stream_daily_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct URLs and mean rent per city and scrape day from an event-time stream."""
    from ..sources.tables import table_path
    from ..streaming import jobs as sj

    ck, out = _stream_dirs(spark, data_dir, "daily_counts")
    return sj.daily_city_counts(spark, table_path(data_dir, "raw_listings"), ck, out)


# ---------------------------------------------------------------- whole jobs


def rent_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the modelling job and list the tables it wrote with their row counts."""
    m = Market(spark, data_dir)
    return jobs.summary(spark, jobs.run_model(m, scratch_path(spark, "rent_model")))


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every table in order (resumable per stage) and list what was written."""
    from .refresh import end_to_end_refresh as refresh

    return refresh(Market(spark, data_dir), output_path(spark, data_dir, "refresh"))


def locality_monthly_rent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median rent per sq ft of each locality and month, and its change from the month before."""
    m = Market(spark, data_dir)
    return trends.monthly_rent_trend(m.raw, m.settings.cleaning)


def cross_source_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and median rent per sq ft of each locality in the scrape and in the partner feed."""
    m = Market(spark, data_dir)
    partner = trends.priced_per_sqft(partner_offers(m.table("listing_texts")), m.settings.cleaning)
    return trends.compare_sources(m.clean, partner)


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the rent model on each month's listings when fitted on earlier months alone."""
    from ..operators.backtest import monthly_backtest as backtest

    m = Market(spark, data_dir)
    return backtest(m.clean, m.settings)
