"""The scoring chain shared by the metrics job and its reports."""

from __future__ import annotations

import dataclasses
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from freightdesk.operators import delivery, positions, scoring
from freightdesk.session import use_utc
from freightdesk.settings import DEFAULT, JobSettings
from freightdesk.sources.tables import read_table


@dataclasses.dataclass
class Tables:
    """Lazy handles on the landed tables of one folder."""

    spark: SparkSession
    tables_dir: str

    def __post_init__(self) -> None:
        use_utc(self.spark)

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def reps(self) -> DataFrame:
        return self._read("reps")

    @cached_property
    def movements(self) -> DataFrame:
        return self._read("movements")

    @cached_property
    def callins(self) -> DataFrame:
        return self._read("callins")

    @cached_property
    def toggles(self) -> DataFrame:
        return self._read("toggles")

    @cached_property
    def pool_polls(self) -> DataFrame:
        return self._read("pool_polls")

    @cached_property
    def assignment_log(self) -> DataFrame:
        return self._read("assignment_log")


@dataclasses.dataclass
class Scoring:
    """Intermediate results of one metrics run, built lazily and shared."""

    tables: Tables
    settings: JobSettings = DEFAULT

    @cached_property
    def facts(self) -> DataFrame:
        """delivery facts: one row per distinct delivered load."""
        return delivery.delivery_facts(self.tables.movements, self.settings)

    @cached_property
    def facts_with_copies(self) -> DataFrame:
        """delivery facts per landed row: repeated copies of a load not yet removed."""
        return delivery.delivery_facts(self.tables.movements, self.settings, dedupe=False)

    @cached_property
    def window_loads(self) -> DataFrame:
        """Distinct scorable loads inside the window."""
        return delivery.loads_in_window(self.facts)

    @cached_property
    def scored(self) -> DataFrame:
        """Each rep's capped in-window loads (user_id, id, rank, arrival, appointment, on_time).

        Built from the rows with copies: the cap removes them in the
        dispatcher partitioning, so the movements are never shuffled by id.
        """
        return delivery.latest_loads_per_rep(
            delivery.loads_in_window(self.facts_with_copies), self.tables.reps, self.settings.max_loads_per_rep
        )

    @cached_property
    def scored_positions(self) -> DataFrame:
        """Scored loads with last position, tracked and has_callins."""
        return positions.attach_positions(self.scored, self.tables.callins)

    @cached_property
    def counters(self) -> DataFrame:
        return scoring.rep_counters(self.scored_positions)

    @cached_property
    def refreshed(self) -> DataFrame:
        """The refreshed rep records: one per stored rep."""
        return scoring.refreshed_reps(self.tables.reps, self.counters, self.settings)


def scoring_for(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT) -> Scoring:
    return Scoring(Tables(spark, tables_dir), settings)
