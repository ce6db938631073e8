"""Lazily built datasets of one market run, shared by the named queries and jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT, Settings
from ..operators import cleaning, dedupe, localities
from ..session import materialize
from ..sources.tables import read_table, usable_stations


class Market:
    """Input tables of one data folder and the derived tables every job starts from.

    Each property is a lazy DataFrame built once per instance; nothing runs
    until an action or a write.
    """

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings

    def use(self, **tables: DataFrame) -> "Market":
        """Replace derived tables (e.g. ``clean``, ``localities``) with stored ones."""
        for name, df in tables.items():
            self.__dict__[name] = df
        return self

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def raw(self) -> DataFrame:
        return self.table("raw_listings")

    @cached_property
    def stations(self) -> DataFrame:
        return usable_stations(self.table("metro_stations"))

    @cached_property
    def deduped(self) -> DataFrame:
        return dedupe.dedupe_listings(self.raw)

    def deduped_columns(self, *cols: str) -> DataFrame:
        """Deduplicated listings carrying only ``cols`` (plus the keys that decide the winner).

        The winner's row travels through the shuffle as one struct, which
        Catalyst cannot prune, so queries that need a few columns project
        first and the scan and the shuffle carry only those.
        """
        keep = ["url", "scrape_page", "seq"] + [c for c in cols if c not in ("url", "scrape_page", "seq")]
        return dedupe.dedupe_listings(self.raw.select(*keep))

    def cleaned(self) -> DataFrame:
        """Cleaned listings as a plan, for a job that writes them itself."""
        return cleaning.clean_listings(
            self.deduped, self.stations, self.settings.cleaning, self.settings.limits, materialize
        )

    @cached_property
    def clean(self) -> DataFrame:
        """Cleaned listings, checkpointed: nearly every later table reads them."""
        return materialize(self.cleaned())

    @cached_property
    def localities(self) -> DataFrame:
        """The localities table, checkpointed (one row per locality)."""
        return materialize(localities.locality_tiers(self.clean, self.settings.tiers))
