"""Cut feeds as they land: a file stream of zipped feeds, each micro-batch cut and written.

Feeds arrive as archives in a landing folder. A Structured Streaming file
source (``binaryFile``) picks up new archives; each micro-batch is unpacked
(in parallel, one archive per row), staged to Parquet and cut as one feed
collection scoped by ``feed_id``, and the cut feeds are written below
``<output>/batch=<id>/``. The stream's checkpoint records which archives
were processed; a batch that is run again after a failure overwrites its
own folder, so the result is the same.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..feed import Feed
from ..operators.cascade import Reuse
from ..plans.cuts import Cut
from ..plans.extract import run_cut
from ..sources import fs
from ..sources.archives import ARCHIVES, read_staged_feeds, unpack, write_staged


# The fixed layout of Spark's binary file source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def cut_landing_feeds(spark: SparkSession, landing: str, output: str, checkpoint: str,
                      cut: Callable[[Feed, Reuse], Cut], available_now: bool = True,
                      max_files_per_trigger: int = 100) -> StreamingQuery:
    """Start a stream that cuts every archive arriving in ``landing`` with ``cut``.

    ``available_now`` processes what is there and stops (scheduled runs);
    otherwise the stream keeps watching the folder.
    """
    arriving = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
                .option("pathGlobFilter", ARCHIVES)
                .option("maxFilesPerTrigger", max_files_per_trigger)
                .load(landing))

    def one_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        staging = write_staged(unpack(batch), fs.join(output, f"_staged/batch={batch_id}"))
        feeds = read_staged_feeds(spark, staging)
        run_cut(spark, lambda keeper: cut(feeds, keeper), fs.join(output, f"batch={batch_id}"))

    writer = arriving.writeStream.foreachBatch(one_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
