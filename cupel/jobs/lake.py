"""Data lake zones and logs that the load job reads and writes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cupel import schemas
from cupel.functions.expressions import aliased_columns
from cupel.functions.reviews import HISTORY_LENGTH
from cupel.sources.dated_table import DatedTable
from cupel.sources.json_log import JsonLog
from cupel.sources.raw_zone import RawZone

LAYOUT = {
    "bronze": "bronze",
    "silver": "silver",
    "quarantine": "quarantine",
    "success_log": "logs/success",
    "failure_log": "logs/failure",
}


@dataclass(frozen=True)
class Lake:
    """The bronze, silver and quarantine zones, plus the success and failure logs."""

    bronze: RawZone
    silver: DatedTable
    quarantine: DatedTable
    success_log: JsonLog
    failure_log: JsonLog

    @classmethod
    def under(
        cls, spark: SparkSession, root: str | None = None, **overrides: str | None
    ) -> "Lake":
        """Build a lake with the default `LAYOUT` under `root`, applying any path `overrides`."""
        if unknown := overrides.keys() - LAYOUT.keys():
            raise TypeError(f"A lake has no {', '.join(sorted(unknown))}")
        under_root = [name for name in LAYOUT if not overrides.get(name)]
        if under_root and not (root and root.strip()):
            raise ValueError(
                f"A lake's path must not be empty: it has to hold {', '.join(under_root)}"
            )
        paths = {
            name: overrides.get(name) or f"{root}/{folder}"
            for name, folder in LAYOUT.items()
        }
        return cls(
            bronze=RawZone(spark, paths["bronze"]),
            silver=DatedTable(spark, paths["silver"], schemas.SILVER),
            quarantine=DatedTable(spark, paths["quarantine"], schemas.SILVER),
            success_log=JsonLog(spark, paths["success_log"], schemas.SUCCESS_REPORT),
            failure_log=JsonLog(spark, paths["failure_log"], schemas.FAILURE_REPORT),
        )

    @property
    def spark(self) -> SparkSession:
        return self.silver.spark

    def read_zones(self, dates: Sequence[str] | None = None) -> DataFrame:
        """Union silver and quarantine with a `zone` column, optionally limited to `dates`."""
        silver, quarantine = (
            table.read() if dates is None else table.read_dates(dates)
            for table in (self.silver, self.quarantine)
        )
        rejected = quarantine.selectExpr("'quarantine' AS zone", "*")
        return silver.selectExpr("'silver' AS zone", "*").unionByName(rejected)

    def summary(self) -> DataFrame:
        """Count rows, reviews, persons and history entries per zone and load date."""
        aggregations = aliased_columns(
            row_count="count(*)",
            ids="count(DISTINCT id)",
            persons="count(DISTINCT cpf)",
            history_entries="sum(entries)",
        )
        history_length = aliased_columns(entries=HISTORY_LENGTH)
        df = self.read_zones().select("zone", "odate", "id", "cpf", *history_length)
        return df.groupBy("zone", "odate").agg(*aggregations)
