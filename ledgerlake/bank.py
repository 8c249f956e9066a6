"""Current and point-in-time views of the bank's cleaned tables, used by marts and reports."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.defaults import BASE_CURRENCY, REPORTING_DATE
from ledgerlake.functions.utc import end_of_day
from ledgerlake.lake import Lake, is_lake
from ledgerlake.operators.cleansing import clean_changes, has_key_and_timestamp
from ledgerlake.operators.fx import Rates
from ledgerlake.operators.history import get_current_rows, get_rows_as_of
from ledgerlake.operators.merge import HistoryTable, KeyedTable
from ledgerlake.operators.ranking import latest_per_key
from ledgerlake.sinks.scratch import materialize
from ledgerlake.sources.export import Export
from ledgerlake.tables import CHANGE_ORDER, TABLES


class Bank:
    """Views computed on demand from bronze logs. `read_log` returns a table's log by name."""

    def __init__(
        self, read_log: Callable[[str], DataFrame], run_date: date = REPORTING_DATE
    ):
        self.log = read_log
        self.run_date = run_date

    def changes(self, name: str) -> DataFrame:
        """Return all cleaned changes for a table, including deletes and duplicates."""
        return clean_changes(self.log(name), TABLES[name], self.run_date)

    def current(self, name: str) -> DataFrame:
        return get_current_rows(self.changes(name), [TABLES[name].silver_key])

    def as_of(self, name: str, timestamp: datetime) -> DataFrame:
        return get_rows_as_of(self.changes(name), [TABLES[name].silver_key], timestamp)

    def latest_as_stored(self, name: str) -> DataFrame:
        """Return the latest raw bronze row for each id, which may be a delete."""
        valid_df = self.log(name).filter(has_key_and_timestamp("id"))
        order_by = [column for column in CHANGE_ORDER if column in valid_df.columns]
        return latest_per_key(valid_df, ["id"], order_by).drop("cdc_priority")

    def devices(self) -> DataFrame:
        """Return the latest current device per id, since the table is keyed by fingerprint."""
        devices_with_id = self.current("device").filter(F.col("id").isNotNull())
        return latest_per_key(devices_with_id, ["id"], CHANGE_ORDER)

    def rates(self, base: str = BASE_CURRENCY) -> Rates:
        return Rates.from_table(self.current("exchange_rate"), base)

    def at_close_of(self, day: date) -> "Bank":
        """Return a point-in-time view as of the end of `day` in UTC."""
        return _PointInTimeBank(self, day)

    def remembering(self, **columns: Sequence[str]) -> "Bank":
        """Return a bank that caches the given `columns` of each named table's current rows."""
        cached_tables = {
            name: materialize(self.current(name).select(*column_names), name)
            for name, column_names in columns.items()
            if not self._loaded(name)
        }
        return _CachedBank(self, cached_tables)

    def _loaded(self, name: str) -> KeyedTable | None:
        """Return the silver table that holds the current rows, if there is one."""
        return None


class LakeBank(Bank):
    """Bank views read from a lake's silver tables to avoid recomputation.

    A table not yet loaded into silver falls back to bronze instead of being treated as empty.
    """

    def __init__(self, lake: Lake, run_date: date = REPORTING_DATE):
        super().__init__(lake.log, run_date)
        self._lake = lake

    def changes(self, name: str) -> DataFrame:
        silver = self._loaded(name)
        return (
            silver.changes()
            if isinstance(silver, HistoryTable)
            else super().changes(name)
        )

    def current(self, name: str) -> DataFrame:
        silver = self._loaded(name)
        return silver.current() if silver else super().current(name)

    def as_of(self, name: str, timestamp: datetime) -> DataFrame:
        silver = self._loaded(name)
        if isinstance(silver, HistoryTable):
            return silver.as_of(timestamp)
        return super().as_of(name, timestamp)

    def _loaded(self, name: str) -> KeyedTable | None:
        silver = self._lake.silver(name)
        return silver if silver.store.has_partitions() else None


class _CachedBank(Bank):
    def __init__(self, source: Bank, cached_tables: Mapping[str, DataFrame]):
        super().__init__(source.log, source.run_date)
        self._source = source
        self._current = cached_tables

    def current(self, name: str) -> DataFrame:
        return (
            self._current[name] if name in self._current else self._source.current(name)
        )


class _PointInTimeBank(Bank):
    def __init__(self, source: Bank, day: date):
        super().__init__(source.log, day)
        self._present = source

    def changes(self, name: str) -> DataFrame:
        changed_at = F.timestamp_millis("cdc_timestamp")
        return self._present.changes(name).filter(
            changed_at <= end_of_day(self.run_date)
        )

    def current(self, name: str) -> DataFrame:
        return self._present.as_of(name, end_of_day(self.run_date))

    def rates(self, base: str = BASE_CURRENCY) -> Rates:
        """Return the current rate table, since rate corrections apply retroactively."""
        return self._present.rates(base)


def open_bank(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> Bank:
    """Open the bank in `data_dir`, which is either a lake or a log export."""
    if is_lake(spark, data_dir):
        return LakeBank(Lake(spark, data_dir), run_date)
    export = Export(spark, data_dir)
    return Bank(lambda name: export.log(TABLES[name]), run_date)
