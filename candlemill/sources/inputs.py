"""Read a deployment's input tables with their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from candlemill.schemas import INPUT_SCHEMAS

# By default, a file stream ignores files a week older than its latest file, which can skip moved or synced files.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Inputs:
    """A directory that stores each input table as ``<name>.parquet``, either a single file or a directory of files."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read the table's current contents with its declared schema."""
        return self.spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def read_as_found(self, table_name: str) -> DataFrame:
        """Read the table with the schema inferred from its files, for validation against the declared schema."""
        return self.spark.read.parquet(self.path(table_name))

    def feed(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Read the raw API responses, the delivery log and the ticker universe."""
        return (
            self.read("api_responses"),
            self.read("deliveries"),
            self.read("ticker_universe"),
        )

    def stream(
        self, table_name: str, files_per_trigger: int | None = None
    ) -> DataFrame:
        """Stream the table's files, oldest first. By default, each trigger reads all new files regardless of age."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table_name]).option(
            "maxFileAge", MAX_FILE_AGE
        )
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        # The streaming file source rejects the literal path of a single file, but accepts a glob that matches it.
        return reader.parquet(self.path("{" + table_name + "}"))
