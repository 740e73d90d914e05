"""Streaming ratings: an exactly-once raw load and running rating counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cinesift.plans.feed import top_films, weekly_counts
from cinesift.plans.movies import rating_distribution
from cinesift.sinks.versions import batch_publisher


def start_raw_load(ratings: DataFrame, target: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Append streamed rows unchanged to the Parquet table at ``target``.

    The file sink records each committed batch in the table's metadata log
    and the checkpoint records the input consumed, so after any stop and
    restart the table (read through that log) holds every input row exactly
    as often as it occurs.  No watermark: late rows are kept.
    """
    writer = (ratings.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(target)


def start_rating_distribution(ratings: DataFrame, target: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Maintain per-film rating counts in the table at ``target``.

    Counts live in the state store of the checkpoint, so a restart continues
    from them; each micro-batch publishes a new version (see ``sinks.versions``)
    with the full current counts (one row per film, bounded by the catalogue).  Late rows count like
    any other.
    """
    counts, keep = rating_distribution(ratings), batch_publisher(target)

    def publish(batch: DataFrame, batch_id: int) -> None:
        keep(batch)

    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_weekly_top_films(feed: DataFrame, target: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the most rated films of every week up to date at ``target``; each
    micro-batch publishes a new version (see ``sinks.versions``)."""
    keep = batch_publisher(target)

    def publish(batch: DataFrame, batch_id: int) -> None:
        keep(top_films(batch))

    writer = (weekly_counts(feed).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
