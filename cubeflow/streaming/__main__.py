"""Command line for the streaming pipelines.

    python -m cubeflow.streaming topic --brokers HOST:9092 --topics trips-live,trips-resend --tables ROOT
    python -m cubeflow.streaming captured --messages FOLDER --tables ROOT [--available-now]
    python -m cubeflow.streaming landing --folder FOLDER --tables ROOT [--available-now]
    python -m cubeflow.streaming compact --tables ROOT [--specs-from DIR]

``--specs-from DIR`` keeps every cube in force in ``DIR/cube_specs.parquet``
instead of the two preset cubes.
"""

from __future__ import annotations

import argparse

from cubeflow.session import get_session


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="cubeflow.streaming")
    sub = p.add_subparsers(dest="source", required=True)
    topic = sub.add_parser("topic")
    topic.add_argument("--brokers", required=True)
    topic.add_argument("--topics", required=True)
    topic.add_argument("--max-offsets-per-trigger", type=int)
    captured = sub.add_parser("captured")
    captured.add_argument("--messages", required=True)
    landing = sub.add_parser("landing")
    landing.add_argument("--folder", required=True)
    compact = sub.add_parser("compact")
    compact.add_argument("--tables", required=True)
    compact.add_argument("--specs-from")
    for s in (topic, captured, landing):
        s.add_argument("--tables", required=True)
        s.add_argument("--trigger", default="5 seconds")
        s.add_argument("--available-now", action="store_true")
    for s in (topic, captured):
        s.add_argument("--on-error", choices=["quarantine", "fail"], default="quarantine")
        s.add_argument("--specs-from")
    args = p.parse_args(argv)
    spark = get_session("cubeflow-stream-" + args.source)
    if args.source == "compact":
        from cubeflow.streaming.pipeline import CUBES
        from cubeflow.streaming.tables import PipelineTables, compact_cube_table

        specs = CUBES
        if args.specs_from:
            from cubeflow.plans.config import specs_in_force

            specs = tuple(specs_in_force(spark, args.specs_from))
        for spec in specs:
            print(spec.name, compact_cube_table(spark, PipelineTables(args.tables), spec, spec.merge))
        return

    from cubeflow.sources.feed import kafka_stream, message_file_stream
    from cubeflow.streaming.landing import run_landing_pipeline
    from cubeflow.streaming.pipeline import CUBES, start_feed_pipeline
    from cubeflow.streaming.tables import PipelineTables

    if args.source == "landing":
        query = run_landing_pipeline(spark, args.folder, args.tables, args.available_now, args.trigger)
    else:
        specs = CUBES
        if args.specs_from:
            from cubeflow.plans.config import specs_in_force

            specs = tuple(specs_in_force(spark, args.specs_from))
        if args.source == "topic":
            messages = kafka_stream(spark, args.brokers, args.topics, args.max_offsets_per_trigger)
        else:
            messages = message_file_stream(spark, args.messages)
        query = start_feed_pipeline(
            messages,
            PipelineTables(args.tables),
            trigger=args.trigger,
            available_now=args.available_now,
            on_error=args.on_error,
            specs=specs,
        )
    query.awaitTermination()


if __name__ == "__main__":
    main()
