"""Classify the series messages of a topic with a saved model, until stopped.

    spark-submit seriesflow/score_topic.py BROKERS INPUT_TOPIC OUTPUT_TOPIC --model PATH --checkpoint PATH

A restart with the same checkpoint goes on where the last run stopped.  With ``--folders`` the topics
are folders of message files, and BROKERS isn't used.
"""

from __future__ import annotations

import argparse

from seriesflow.operators.model import read_model
from seriesflow.session import build_session
from seriesflow.streaming.jobs import BOUNDED, score_stream, wait


def main(arguments: list[str] | None = None) -> None:
    """Run the scorer with command-line arguments."""
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("brokers", help="host:port of one or more brokers, separated by commas")
    parser.add_argument("source", help="input topic")
    parser.add_argument("sink", help="output topic")
    parser.add_argument("--model", required=True, help="folder of a saved model")
    parser.add_argument("--checkpoint", required=True, help="folder for the scorer's progress, in shared storage")
    parser.add_argument("--skip-invalid", action="store_true", help="answer invalid payloads with null instead of stopping")
    parser.add_argument("--folders", action="store_true", help="read and write folders instead of topics")
    parser.add_argument("--once", action="store_true", help="stop when all messages so far are classified")
    parser.add_argument("--keep", nargs="*", default=[], help="message columns to write beside key and value (folders only)")
    args = parser.parse_args(arguments)
    spark = build_session(app_name="score-topic")
    brokers = None if args.folders else {"kafka.bootstrap.servers": args.brokers}
    fmt = "parquet" if args.folders else "kafka"
    wait(score_stream(spark, args.source, args.sink, read_model(spark, args.model), args.checkpoint,
                      trigger=BOUNDED if args.once else None, on_invalid="null" if args.skip_invalid else "fail",
                      in_fmt=fmt, out_fmt=fmt, in_options=brokers, out_options=brokers, keep=tuple(args.keep)))


if __name__ == "__main__":
    main()
