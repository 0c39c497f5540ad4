"""Access to a folder of input tables and the cleaned views that jobs read from it."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import feeds
from marquee.operators.calendar import Calendar
from marquee.operators.comparison import FactTables, compare_film
from marquee.operators.keys import union_missing_keys
from marquee.operators.roster import Roster, active_cinemas, get_cinema_links
from marquee.operators.screenings import (
    get_valid_screenings,
    compute_export_checksums,
    is_export_of,
    is_film,
    parse_landed_screenings,
    played,
    collect_valid_run_dates,
)
from marquee.operators.states import screening_states
from marquee.sinks.files import Folder
from marquee.sinks.table import Table, Warehouse
from marquee.sources.database import Database
from marquee.sources.tables import fingerprint_table_files, read_table

RunDates = Sequence[date] | None

MASTER_TABLES = ("own_cinemas", "competitor_links", "session_baselines", "date_rules")


class ExportChanges(NamedTuple):
    """An incremental load: raw `rows`, the `days` they overwrite, and `notes` metadata to save."""

    rows: DataFrame
    days: list[date]
    notes: dict


@dataclass(frozen=True)
class Dataset:
    """Lazy views of the tables in `folder`. Passing None for `run_dates` selects all dates.

    If the load jobs have used `folder` as their warehouse, the views read their output with
    partition pruning, provided the raw tables' files have not changed since the load.

    If `warehouse` is set, the views also include landed files ingested there by the morning runs.
    If `database` is set, the `MASTER_TABLES` are read from it.
    """

    spark: SparkSession
    folder: str
    warehouse: str | None = None
    database: Database | None = None

    def table(self, name: str) -> DataFrame:
        if self.database and name in MASTER_TABLES:
            return self.database.read_input(self.spark, name)
        return read_table(self.spark, self.folder, name)

    def has(self, name: str) -> bool:
        return Folder(self.spark, self.folder).has(f"{name}.parquet")

    def stamp(self, *names: str) -> str:
        """Return a fingerprint that changes when a table file is added, removed or rewritten."""
        return fingerprint_table_files(self.spark, self.folder, *names)

    def history(self) -> DataFrame:
        """Return the warehouse's snapshots (a superset of the input's), or else the input's."""
        stored_table = self._stored("report_history")
        return stored_table.read() if stored_table else self.table("report_history")

    def screenings(self, run_dates: RunDates = None) -> DataFrame:
        """Return screenings, preferring landed files over raw rows for each date and cinema."""
        landed_table = self._stored("landed_exports")
        if not landed_table:
            return self._input_screenings(run_dates)
        landed_df = parse_landed_screenings(landed_table.read(run_dates))
        if not self.has("screening_exports"):
            return landed_df
        input_df = self._input_screenings(run_dates)
        return union_missing_keys(
            landed_df, input_df, ["fetch_date", "vista_cinema_name"]
        )

    def played(self) -> DataFrame:
        return played(self.screenings())

    def states(self, without: Sequence[str] = ()) -> DataFrame:
        """Return the screening states of the input exports, excluding the columns in `without`."""
        if loaded_table := self._up_to_date("screening_states", "screening_exports"):
            return loaded_table.read().drop(*without)
        return screening_states(self._input_screenings(None), without)

    def export_dates(self) -> list[date]:
        """Return the run dates whose input export has at least one valid row."""
        table = self._up_to_date("screenings", "screening_exports")
        return (
            table.days()
            if table
            else collect_valid_run_dates(self.table("screening_exports"))
        )

    def export_changes(self, table: Table) -> ExportChanges:
        """Return exports added or changed since `table` was loaded, plus unrecognized files.

        Dates removed from the raw table are not treated as changes, so old exports can be archived.
        """
        fingerprint = self.stamp("screening_exports")
        raw_df = self.table("screening_exports")
        if table.notes.get("input") == fingerprint:
            return ExportChanges(raw_df.filter("false"), [], table.notes)
        previous = table.notes.get("checksums", {})
        current = compute_export_checksums(raw_df)
        is_unchanged = {
            date.fromisoformat(day): previous.get(day) == checksum
            for day, checksum in current.items()
        }
        return ExportChanges(
            raw_df.filter(~is_export_of(filter(is_unchanged.get, is_unchanged))),
            [day for day in is_unchanged if not is_unchanged[day]],
            {"input": fingerprint, "checksums": previous | current},
        )

    def deliveries(
        self,
        sheet: feeds.SheetSpec,
        run_dates: RunDates = None,
        film: str | None = None,
    ) -> DataFrame:
        """Return valid feed rows for tracked competitors, without deduplicating by key."""
        feed_df = feeds.filter_raw_feed(self.table(sheet.feed_table), run_dates, film)
        return feeds.get_valid_deliveries(
            feed_df, self.table("competitor_links"), sheet
        )

    def competitor_films(
        self, run_dates: RunDates = None, film: str | None = None
    ) -> DataFrame:
        return self._competitors(feeds.FILM_SHEET, run_dates, film)

    def competitor_totals(self, run_dates: RunDates = None) -> DataFrame:
        return self._competitors(feeds.TOTAL_SHEET, run_dates, None)

    def active_cinemas(self) -> DataFrame:
        return active_cinemas(self.table("own_cinemas"))

    def active_links(self) -> DataFrame:
        return get_cinema_links(self.active_cinemas(), self.table("competitor_links"))

    def roster(self) -> Roster:
        return Roster.build(
            self.table("own_cinemas"),
            self.table("competitor_links"),
            self.table("session_baselines"),
        )

    def calendar(self, run_dates: RunDates = None) -> Calendar:
        return Calendar(self.table("date_rules"), run_dates)

    def facts(self, run_dates: RunDates = None, film: str | None = None) -> FactTables:
        return FactTables(
            self.screenings(run_dates),
            self.competitor_films(run_dates, film),
            self.competitor_totals(run_dates),
        )

    def comparison(self, film: str, run_dates: Sequence[date]) -> DataFrame:
        """Return the film's comparison for the given run dates, with unrounded box office."""
        facts = self.facts(run_dates, film)
        return compare_film(self.roster(), self.calendar(run_dates), facts, film)

    def _input_screenings(self, run_dates: RunDates) -> DataFrame:
        if loaded_table := self._up_to_date("screenings", "screening_exports"):
            return loaded_table.read(run_dates)
        exports_df = self.table("screening_exports")
        if run_dates is not None:
            exports_df = exports_df.filter(is_export_of(run_dates))
        return get_valid_screenings(exports_df)

    def _competitors(
        self, sheet: feeds.SheetSpec, run_dates: RunDates, film: str | None
    ) -> DataFrame:
        def read_filtered(table: Table) -> DataFrame:
            df = table.read(run_dates).drop("workbook_id")
            return df if film is None else df.filter(is_film(film))

        stored_table = self._stored(sheet.stored_table)
        if stored_table and not self.has(sheet.feed_table):
            return read_filtered(stored_table)
        if loaded_table := self._up_to_date(
            sheet.stored_table, sheet.feed_table, "competitor_links"
        ):
            df = feeds.filter_tracked_competitors(
                read_filtered(loaded_table), self.table("competitor_links")
            )
        else:
            df = feeds.get_first_deliveries(
                self.deliveries(sheet, run_dates, film), sheet
            )
        return (
            union_missing_keys(read_filtered(stored_table), df, sheet.key)
            if stored_table
            else df
        )

    def _stored(self, name: str) -> Table | None:
        table = self.warehouse and Warehouse(self.spark, self.warehouse).table(name)
        return table if table and table.exists else None

    def _up_to_date(self, name: str, *input_tables: str) -> Table | None:
        table = Warehouse(self.spark, self.folder).table(name)
        fingerprint = table.notes.get("input")
        return (
            table if fingerprint and fingerprint == self.stamp(*input_tables) else None
        )
