"""Streaming dedup of wiki records: the first film record per title id,
whatever order the records arrive in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinesift.plans import wiki as W
from cinesift.sinks.versions import batch_publisher
from cinesift.sources.records import parse_records, quarantine_records


def first_film_per_id(raw: DataFrame) -> DataFrame:
    """``imdb_id, pos``: the smallest position per id among film records.
    Works on a stream: the minimum is kept in state, so arrival order does not
    matter."""
    films = W.filter_film_records(parse_records(raw)).select("pos", W.title_id_of().alias("imdb_id"))
    return films.groupBy("imdb_id").agg(F.min("pos").alias("pos"))


def start_wiki_dedup(raw: DataFrame, target: str, quarantine_target: str, checkpoint: str,
                     available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Two queries over one record stream: the deduplicated ids, republished
    in full each batch, and the quarantine of texts that are not JSON objects,
    appended exactly once."""
    dedup, keep = first_film_per_id(raw), batch_publisher(target)

    def publish(batch: DataFrame, batch_id: int) -> None:
        keep(batch.select("pos", "imdb_id"))

    w1 = (dedup.writeStream.outputMode("complete").option("checkpointLocation", f"{checkpoint}/dedup")
          .foreachBatch(publish))
    w2 = (quarantine_records(raw).writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", f"{checkpoint}/quarantine"))
    if available_now:
        w1, w2 = w1.trigger(availableNow=True), w2.trigger(availableNow=True)
    return w1.start(), w2.start(quarantine_target)
