"""Reports lines that repeat a recently delivered one, while files arrive.

A stream reads the delivered lines.  What is remembered of a line is a digest of its
content, where it stood and when it came, in a folder with a partition per
micro-batch; lines older than the time span are not looked at again.  Each
micro-batch writes exactly its own partition of this memory and of the report,
so one that is run again after a stop adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH = "BATCH"
_PLACE = ("arrived_at", "file_id", "line_no")


def content_digest(columns: list[str]):
    """A digest that is equal only for rows equal in all columns; NULL differs from the empty text."""
    parts = [F.coalesce(F.concat(F.octet_length(f"`{c}`").cast("string"), F.lit(":"), F.col(f"`{c}`")), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat_ws(",", *parts), 256))


@dataclass
class ResentLines:
    """A restartable search for repeated lines.

    ``lines`` is a streaming DataFrame with ``arrived_at``, ``file_id`` and ``line_no``, which put the lines in
    order, and the ``content`` columns (text) in which repeats are equal.  Later
    micro-batches hold later files; within one, lines may come in any order.
    """

    lines: DataFrame
    content: list[str]
    memory_dir: str
    report_dir: str
    checkpoint_dir: str
    hours: int = 720

    def _read(self, spark: SparkSession, folder: str, before: int) -> DataFrame | None:
        try:
            return spark.read.parquet(folder).where(F.col(BATCH) < before)
        except Exception as err:  # nothing is written yet
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Find the repeats among one micro-batch of lines; safe to run again for the same id."""
        spark = batch.sparkSession
        new = batch.select(*_PLACE, content_digest(self.content).alias("digest"))
        self._write(new, self.memory_dir, batch_id)
        new = spark.read.parquet(self.memory_dir).where(F.col(BATCH) == batch_id).drop(BATCH)
        first = new.agg(F.min("arrived_at")).first()[0]
        if first is None:
            return
        # Copies within a file are settled there. Between files only the first and last of them count, so a
        # line that comes again and again makes a row per file in what follows.
        in_file = Window.partitionBy("digest", "file_id").orderBy("line_no")
        new = new.withColumn("earlier_line_no", F.lag("line_no").over(in_file))
        ends = new.groupBy("digest", "arrived_at", "file_id").agg(F.min("line_no").alias("line_no"), F.max("line_no").alias("last"), F.lit(True).alias("fresh"))
        memory = self._read(spark, self.memory_dir, batch_id)
        if memory is not None:
            recent = memory.where(F.col("arrived_at") >= F.lit(first) - F.make_interval(hours=F.lit(self.hours)))
            known = (recent.groupBy("digest").agg(F.max(F.struct(*_PLACE)).alias("m"))
                     .select("digest", "m.arrived_at", "m.file_id", F.col("m.line_no"), F.col("m.line_no").alias("last"), F.lit(False).alias("fresh")))
            ends = ends.unionByName(known.join(ends.select("digest").distinct(), "digest", "left_semi"))
        across = Window.partitionBy("digest").orderBy("arrived_at", "file_id")
        linked = ends.withColumn("p", F.lag(F.struct("arrived_at", "file_id", "last")).over(across)).where(
            F.col("fresh") & (F.col("p.arrived_at") >= F.col("arrived_at") - F.make_interval(hours=F.lit(self.hours))))
        found = (new.where("earlier_line_no IS NOT NULL").select("file_id", "line_no", F.col("file_id").alias("earlier_file_id"), "earlier_line_no")
                 .unionByName(linked.select("file_id", "line_no", F.col("p.file_id").alias("earlier_file_id"), F.col("p.last").alias("earlier_line_no"))))
        self._write(found, self.report_dir, batch_id)

    @staticmethod
    def _write(df: DataFrame, where: str, batch_id: int) -> None:
        (df.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(where))

    def run_available(self) -> None:
        """Process every line that has arrived and not been looked at yet, then stop."""
        query = (self.lines.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint_dir)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def report(self) -> DataFrame:
        """One row per repeat: file_id, line_no, and earlier_file_id and earlier_line_no, the last equal line before it."""
        spark = self.lines.sparkSession
        found = self._read(spark, self.report_dir, 2**62)
        if found is None:
            return spark.createDataFrame([], "file_id bigint, line_no bigint, earlier_file_id bigint, earlier_line_no bigint")
        return found.drop(BATCH)
