"""Output sinks for the tables, reports and models that jobs produce."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tracegrade.runtime.parallel import run_concurrently
from tracegrade.runtime.storage import new_scratch_path

log = logging.getLogger(__name__)

# Standard CSV with a header. By default Spark would escape quotes with a backslash and trim whitespace.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With the default nullValue (the empty string), a quoted empty string would also be read as null.
_UNUSED_CHAR_SENTINEL = "\uffff"


@dataclass(frozen=True)
class OutputDirectory:
    """A job's output directory. Each result has its own path, which a rerun overwrites; other paths are kept."""

    spark: SparkSession
    location: str

    @classmethod
    def scratch(cls, spark: SparkSession, job_name: str) -> OutputDirectory:
        """Return a new temporary directory scoped to the application, for callers that only need the result."""
        return cls(spark, new_scratch_path(spark, job_name))

    def path(self, name: str) -> str:
        if any(part in ("", ".", "..") for part in name.split("/")):
            raise ValueError(
                f"{name!r} does not name an entry inside the output folder."
            )
        return f"{self.location.rstrip('/')}/{name}"

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write CSV with a header, encoding null as an empty field and the empty string as ``""``."""
        output_df = df.coalesce(1) if df.isLocal() else df
        output_df.write.mode("overwrite").options(**CSV_DIALECT).csv(self.path(name))
        log.info("Wrote %s", self.path(name))

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        """Read CSV output written by :meth:`write_csv`."""
        reader = self.spark.read.schema(schema).options(**CSV_DIALECT)
        return reader.csv(
            self.path(name),
            multiLine=True,
            lineSep="\n",
            nullValue=_UNUSED_CHAR_SENTINEL,
        )

    def write_parquet(self, name: str, df: DataFrame) -> DataFrame:
        """Write Parquet and return the stored table, so that downstream steps do not recompute it."""
        df.write.mode("overwrite").parquet(self.path(name))
        log.info("Wrote %s", self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def save_model(self, name: str, model: MLWritable) -> str:
        """Save a fitted or unfitted Spark ML stage and return its path."""
        model.write().overwrite().save(self.path(name))
        log.info("Saved %s", self.path(name))
        return self.path(name)

    def publish(
        self, tables: dict[str, DataFrame] | None = None, **reports: DataFrame
    ) -> None:
        """Write CSV outputs concurrently: ``tables`` under their names and ``reports`` under ``reports/``."""
        outputs = (tables or {}) | {
            f"reports/{name}": df for name, df in reports.items()
        }
        run_concurrently(
            self.spark,
            [partial(self.write_csv, name, df) for name, df in outputs.items()],
        )
