"""Command-line entry points, for ``spark-submit waveshape/cli.py <command> ...``.

Commands:

* ``train --lines PATH --out PATH [--k 300 --max-iter 20 --seed 1]``
* ``reconstruct-files --codebook PATH --lines PATH --out PATH --quarantine PATH``
* ``reconstruct-topics --codebook PATH --topics a,b --out-topic NAME --checkpoint PATH
  (--bootstrap HOST:PORT | --in-folder PATH --out PATH) --rejects PATH``
* ``publish --lines PATH --topic NAME (--bootstrap HOST:PORT | --out PATH)``
* ``ingest-frames --lines PATH --accepted PATH --quarantine PATH``
* ``retrain --lines PATH --codebook PATH --releases PATH``: releases the new codebook only if it fits better
* ``replay --lines PATH --codebook PATH --rejects PATH --checkpoint PATH (--bootstrap HOST:PORT | --out PATH)``:
  sends frame lines through ``--in-topic`` and their results to ``--out-topic``; ``--source-key`` keeps the
  lines' keys, and ``--fail-on-reject`` stops at the first line that isn't a frame

``--lines`` names a parquet table of frame lines (``file_name, line_no,
value``) or, with ``--text``, a folder of frame files.  ``--codebook`` is a
folder written by ``train`` or ``training.save_codebook``, or with ``--library
PATH`` the name of a codebook in that shape library.
"""

from __future__ import annotations

import argparse
import os
import shutil
import sys
import tempfile

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:  # started as a script: make the package importable
    sys.path.insert(0, ROOT)

from waveshape import DEFAULT_K, DEFAULT_MAX_ITER
from waveshape.plans import jobs
from waveshape.session import build_session
from waveshape.sources import frame_files, topics
from waveshape.operators import codebook as cb
from waveshape.operators import training
from waveshape.streaming import runner, topic_jobs


def _ship_package(spark) -> None:
    """Give the executors this package, so they need not have it installed."""
    archive = os.path.join(tempfile.mkdtemp(prefix="waveshape-package-"), "waveshape")
    spark.sparkContext.addPyFile(shutil.make_archive(archive, "zip", ROOT, "waveshape"))


def _codebook(spark, args):
    """A saved codebook, or the one called ``--codebook`` in the shape library ``--library``."""
    if args.library:
        return cb.codebook_from_library(spark.read.parquet(args.library), args.codebook)
    return training.load_codebook(spark, args.codebook)


def _lines(spark, args):
    if args.text:
        return frame_files.read_frame_files(spark, args.lines)
    return spark.read.schema("file_name STRING, line_no BIGINT, value STRING").parquet(args.lines)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="waveshape")
    sub = parser.add_subparsers(dest="command", required=True)

    train = sub.add_parser("train")
    train.add_argument("--lines", required=True)
    train.add_argument("--text", action="store_true")
    train.add_argument("--out", required=True)
    train.add_argument("--k", type=int, default=DEFAULT_K)
    train.add_argument("--max-iter", type=int, default=DEFAULT_MAX_ITER)
    train.add_argument("--seed", type=int, default=1)

    files = sub.add_parser("reconstruct-files")
    files.add_argument("--codebook", required=True)
    files.add_argument("--library")
    files.add_argument("--lines", required=True)
    files.add_argument("--text", action="store_true")
    files.add_argument("--out", required=True)
    files.add_argument("--quarantine", required=True)

    stream = sub.add_parser("reconstruct-topics")
    stream.add_argument("--codebook", required=True)
    stream.add_argument("--library")
    stream.add_argument("--topics", required=True)
    stream.add_argument("--out-topic", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--rejects", required=True)
    stream.add_argument("--bootstrap")
    stream.add_argument("--in-folder")
    stream.add_argument("--out")
    stream.add_argument("--available-now", action="store_true")

    publish = sub.add_parser("publish")
    publish.add_argument("--lines", required=True)
    publish.add_argument("--text", action="store_true")
    publish.add_argument("--topic", required=True)
    publish.add_argument("--bootstrap")
    publish.add_argument("--out")

    ingest = sub.add_parser("ingest-frames")
    ingest.add_argument("--lines", required=True)
    ingest.add_argument("--text", action="store_true")
    ingest.add_argument("--accepted", required=True)
    ingest.add_argument("--quarantine", required=True)

    retrain = sub.add_parser("retrain")
    retrain.add_argument("--lines", required=True)
    retrain.add_argument("--text", action="store_true")
    retrain.add_argument("--codebook", required=True)
    retrain.add_argument("--library")
    retrain.add_argument("--releases", required=True)

    replay = sub.add_parser("replay")
    replay.add_argument("--lines", required=True)
    replay.add_argument("--text", action="store_true")
    replay.add_argument("--codebook", required=True)
    replay.add_argument("--library")
    replay.add_argument("--in-topic", default="ecg-replay")
    replay.add_argument("--out-topic", default="ecg-results")
    replay.add_argument("--rejects", required=True)
    replay.add_argument("--checkpoint", required=True)
    replay.add_argument("--bootstrap")
    replay.add_argument("--out")
    replay.add_argument("--source-key", action="store_true")
    replay.add_argument("--fail-on-reject", action="store_true")

    args = parser.parse_args(argv)
    if args.command == "reconstruct-topics" and not args.bootstrap and not (args.in_folder and args.out):
        parser.error("give --bootstrap, or both --in-folder and --out")
    if args.command in ("publish", "replay") and not args.bootstrap and not args.out:
        parser.error("give --bootstrap or --out")
    spark = build_session(f"waveshape-{args.command}")
    _ship_package(spark)

    if args.command == "train":
        jobs.train_codebook(_lines(spark, args), args.out, args.k, args.max_iter, args.seed)
    elif args.command == "reconstruct-files":
        book = _codebook(spark, args)
        jobs.reconstruct_frame_files(spark, _lines(spark, args), book, args.out, args.quarantine)
    elif args.command == "reconstruct-topics":
        book = _codebook(spark, args)
        source = topics.Topic.kafka(args.bootstrap) if args.bootstrap else topics.Topic.folder(args.in_folder)
        records = topic_jobs.subscribe(topics.read_stream(spark, source, args.topics), args.topics,
                                       source.transport)
        target = topics.Topic.kafka(args.bootstrap) if args.bootstrap else None
        trigger = runner.AVAILABLE_NOW if args.available_now else runner.EVERY_SECOND
        query = topic_jobs.reconstruct(records, book, args.out or "", args.rejects, args.checkpoint,
                                       target, args.out_topic, trigger)
        query.awaitTermination()
    elif args.command == "publish":
        target = topics.Topic.kafka(args.bootstrap) if args.bootstrap else topics.Topic.folder(args.out)
        frame_files.publish_frame_lines(_lines(spark, args), target, args.topic)
    elif args.command == "retrain":
        jobs.retrain_codebook(_lines(spark, args), _codebook(spark, args), args.releases).show(truncate=False)
    elif args.command == "replay":
        source, target = (topics.Topic.kafka(args.bootstrap) if args.bootstrap else topics.Topic.folder(f"{args.out}/{name}")
                          for name in (args.in_topic, args.out_topic))
        jobs.replay_frame_lines(_lines(spark, args), _codebook(spark, args), source, args.in_topic, target, args.out_topic,
                                args.rejects, args.checkpoint, None if args.source_key else topic_jobs.RESULT_KEY, args.fail_on_reject)
    elif args.command == "ingest-frames":
        print(jobs.ingest_frame_lines(_lines(spark, args), args.accepted, args.quarantine))


if __name__ == "__main__":
    main()
