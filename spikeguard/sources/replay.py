"""Recorded polls as a live feed: a streaming source that delivers them one after another.

``record_deliveries`` stores polls in the order in which they were fetched. A delivery
holds all polls of one minute of the recording, so no poll is ever divided. The source's
offset is the number of deliveries made; a stream that restarts from its checkpoint goes on
behind the last one.

With ``wait``, delivery ``n`` falls due ``n`` intervals after the recording was stored, as
if a provider sent it then. What falls due while no stream runs is delivered at its next
start. Without ``wait`` everything is due at once. Either way each stored row comes once.
"""

from __future__ import annotations

import re
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, TimestampType

from spikeguard.functions.columns import join_small
from spikeguard.session import reliable
from spikeguard.sources.tables import INTRADAY_POLLS

DELIVERY_SECONDS = 60


def record_deliveries(polls: DataFrame, path: str) -> None:
    """Store ``polls`` at ``path`` in the order of their deliveries, with a list of the files.

    The files are cut by time and poll, so a busy minute is spread over several. Numbering
    the deliveries sorts one short row for each minute of the recording.
    """
    spark = polls.sparkSession
    minute = F.floor(F.unix_seconds("polled_ts") / F.lit(60))
    dated = polls.withColumn("_minute", F.coalesce(minute, F.lit(-1)))
    minutes = reliable(dated.select("_minute").distinct(), "poll-minutes")
    numbers = minutes.withColumn("delivery", F.row_number().over(Window.orderBy("_minute")))
    times = {f.name: F.unix_micros(f.name) for f in polls.schema.fields if isinstance(f.dataType, TimestampType)}
    order = ["delivery", "polled_ts", "poll_id", "ts"]
    numbered = join_small(dated, numbers, ["_minute"]).drop("_minute").withColumns(times)
    numbered.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{path}/polls")
    files = (
        spark.read.parquet(f"{path}/polls")
        .groupBy(F.col("_metadata.file_name").alias("file"))
        .agg(F.min("delivery").alias("first"), F.max("delivery").alias("last"))
    )
    files.withColumn("stored", F.lit(time.time())).coalesce(1).write.parquet(f"{path}/files")


def _folder(path: str) -> tuple[FileSystem, str]:
    """The file system and folder of a path as Spark writes it (``file:/folder``, ``hdfs://host/folder``)."""
    return FileSystem.from_uri(re.sub("^file:/+", "/", path))


@dataclass
class DeliveredFile(InputPartition):
    """The rows of one file that belong to the deliveries after ``start`` up to ``end``."""

    file: str
    start: int
    end: int


class PollReplayReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.interval = float(options.get("interval", DELIVERY_SECONDS))
        self.wait = options.get("wait", "true") == "true"
        system, folder = _folder(self.path)
        self.files = ds.dataset(f"{folder}/files", filesystem=system, format="parquet").to_table().to_pylist()

    def initialOffset(self) -> dict:
        return {"delivered": 0}

    def latestOffset(self) -> dict:
        due = max((f["last"] for f in self.files), default=0)
        if self.wait and self.files:
            due = min(due, int((time.time() - self.files[0]["stored"]) // self.interval) + 1)
        return {"delivered": due}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        after, upto = start["delivered"], end["delivered"]
        return [DeliveredFile(f["file"], after, upto) for f in self.files if f["first"] <= upto and f["last"] > after]

    def read(self, partition: DeliveredFile) -> Iterator[pa.RecordBatch]:
        system, folder = _folder(self.path)
        rows = ds.dataset(f"{folder}/polls/{partition.file}", filesystem=system, format="parquet")
        wanted = (ds.field("delivery") > partition.start) & (ds.field("delivery") <= partition.end)
        schema = to_arrow_schema(INTRADAY_POLLS)
        for batch in rows.to_batches(columns=schema.names, filter=wanted):
            yield batch.cast(schema)


class PollReplay(DataSource):
    """``spark.readStream.format("poll_replay")`` with the options ``path``, ``interval`` (seconds) and ``wait``."""

    @classmethod
    def name(cls) -> str:
        return "poll_replay"

    def schema(self) -> StructType:
        return INTRADAY_POLLS

    def streamReader(self, schema: StructType) -> PollReplayReader:
        return PollReplayReader(self.options)


def replay_stream(spark: SparkSession, path: str, interval: float = DELIVERY_SECONDS, wait: bool = True) -> DataFrame:
    """The polls stored at ``path`` as a stream, which every live job takes in place of the provider's."""
    spark.dataSource.register(PollReplay)
    reader = spark.readStream.format("poll_replay").option("path", path)
    return reader.option("interval", str(interval)).option("wait", str(wait).lower()).load()
