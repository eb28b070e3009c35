"""Ready-to-run streaming queries. Each reads ``<landing_dir>/<table>`` and updates a target in the data directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.entities import CUSTOMERS, INVOICES, PRODUCTS, Entity
from ledgerloom.plans import outputs
from ledgerloom.schemas import TABLES
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.target import Target
from ledgerloom.streaming import landing, monitors, staging
from ledgerloom.streaming.runner import AVAILABLE_NOW, Schedule, read_landing


@dataclass(frozen=True)
class Streams:
    """Streaming entry points. Each public instance method starts one query."""

    spark: SparkSession
    landing_dir: str
    data_dir: str
    schedule: Schedule = AVAILABLE_NOW
    max_files: int | None = None

    @classmethod
    def by_name(cls) -> dict[str, Callable[["Streams"], StreamingQuery]]:
        """Return the methods that start a streaming query, keyed by name."""
        return {
            name: member
            for name, member in vars(cls).items()
            if callable(member) and not name.startswith("_")
        }

    def _landed(self, table: str) -> DataFrame:
        return read_landing(
            self.spark, f"{self.landing_dir}/{table}", TABLES[table], self.max_files
        )

    def _target(self, name: str) -> Target:
        return outputs.open_output_target(self.spark, self.data_dir, name)

    def _staging(self, entity: Entity) -> Target:
        return outputs.staging(self.spark, self.data_dir, self.data_dir, entity)

    def _new_rows(self, entity: Entity) -> StreamingQuery:
        return staging.stream_new_rows(
            self._landed(entity.record_table),
            entity,
            self._staging(entity),
            self.schedule,
        )

    def responses(self) -> StreamingQuery:
        """Compact the JSON Lines files in ``responses`` into the fetch log, dropping duplicate deliveries."""
        responses_dir = f"{self.landing_dir}/responses"
        log = outputs.fetch_log(self.spark, self.data_dir)
        return landing.ingest_landed_files(
            self.spark, responses_dir, log, self.schedule
        )

    def new_products(self) -> StreamingQuery:
        """Append products with new ids to staging as their records arrive."""
        return self._new_rows(PRODUCTS)

    def new_customers(self) -> StreamingQuery:
        """Append customers with new ids to staging as their records arrive."""
        return self._new_rows(CUSTOMERS)

    def invoice_lines(self) -> StreamingQuery:
        """Append invoice lines to staging as records arrive, dropping duplicate deliveries."""
        return staging.stream_invoice_lines(
            self._landed("invoice_records"), self._staging(INVOICES), self.schedule
        )

    def current_stock(self) -> StreamingQuery:
        """Maintain the latest price and stock for each product."""
        records = self._landed("product_records")
        return staging.stream_current_stock(
            records, self._target("current_stock"), self.schedule
        )

    def extract_progress(self) -> StreamingQuery:
        """Track each extract's progress and stop reason, handling attempts that arrive out of order."""
        log = self._landed("fetch_log")
        return monitors.stream_extract_progress(
            log, self._target("extract_progress"), self.schedule
        )

    def fetch_health(self) -> StreamingQuery:
        """Maintain hourly request, throttle and error counts per entity."""
        return monitors.stream_fetch_health(
            self._landed("fetch_log"), self._target("fetch_health"), self.schedule
        )

    def daily_sales(self) -> StreamingQuery:
        """Maintain daily sales totals using the latest version of each invoice."""
        return monitors.stream_daily_sales(
            self._landed("invoice_records"), self._target("daily_sales"), self.schedule
        )

    def late_customers(self) -> StreamingQuery:
        """Track late-arriving customers, whose invoices were fetched before their customer record."""
        streams = self._landed("invoice_records"), self._landed("customer_records")
        staged = read_table(self.spark, self.data_dir, "stg_customers")
        return monitors.stream_late_customers(
            *streams, staged, self._target("late_customers"), self.schedule
        )
