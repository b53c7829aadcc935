"""The live ingest as a job: subscribe, and keep the posts table up to date until stopped.

    python -m postlake.streaming.live OUT --brokers HOST:PORT --topic posts
    python -m postlake.streaming.live OUT --folder /landing/messages

OUT receives the posts, rejects, metrics and checkpoint folders.  Started again with the
same OUT, the job goes on where it stopped.
"""

import argparse

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from postlake.session import build_session
from postlake.sources.stream import read_file_messages, read_kafka_messages
from postlake.streaming import ingest


def start(
    spark: SparkSession,
    out: str,
    folder: str | None = None,
    brokers: str | None = None,
    topic: str | None = None,
    starting_offsets: str = "latest",
    trigger: str = ingest.DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start ingesting a folder of record files, or else a topic."""
    messages = read_file_messages(spark, folder) if folder else read_kafka_messages(spark, brokers, topic, starting_offsets)
    return ingest.start_ingest(messages, ingest.IngestPaths.under(out), trigger)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("out")
    parser.add_argument("--folder", help="folder watched for Parquet files of records, instead of a topic")
    parser.add_argument("--brokers")
    parser.add_argument("--topic")
    parser.add_argument("--starting-offsets", default="latest", help="where a first start begins")
    parser.add_argument("--trigger", default=ingest.DEFAULT_TRIGGER, help="time between micro-batches")
    args = parser.parse_args()
    if not args.folder and not (args.brokers and args.topic):
        parser.error("give --folder, or --brokers and --topic")
    start(build_session("postlake-live-ingest"), **vars(args)).awaitTermination()


if __name__ == "__main__":
    main()
