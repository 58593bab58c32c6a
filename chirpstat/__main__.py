"""Run one job or the live receiver from the command line.

    python -m chirpstat list
    python -m chirpstat run top_hashtags --base /data/campaign --out /data/reports/top --preset notebook

``run`` writes the job's DataFrame as Parquet to ``--out`` (or shows the first
rows with ``--show N``). Streaming jobs run bounded over the stored feed.

    python -m chirpstat receive --base /data/campaign --source socket:feed.example:9999 --out /data/live --preset script

``receive`` counts live text lines, from a socket or a folder of text files, until it is
stopped; with ``--once`` it ends when the input is consumed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from chirpstat.plans import archive, campaign, feed, receivers
from chirpstat.session import build_session
from chirpstat.streaming import jobs as streaming, trending
from chirpstat.streaming.receiver import receive

MODULES = (feed, archive, campaign, receivers, streaming, trending)


def available_jobs() -> dict:
    """Every public ``(spark, base, …)`` job of the plan and streaming modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_")
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="chirpstat", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--base", required=True, help="folder holding the input tables")
    run.add_argument("--out", help="folder to write the result to, as Parquet")
    run.add_argument("--preset", help="run preset (script, notebook, daily)")
    run.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    live = sub.add_parser("receive", help="run the live receiver on text lines")
    live.add_argument("--base", required=True, help="folder holding the presets and tracked entities")
    live.add_argument("--source", required=True, help="folder of text files, or socket:host:port")
    live.add_argument("--out", required=True, help="folder for everything the receiver writes; started again, it goes on from there")
    live.add_argument("--preset", default="notebook", help="run preset (script, notebook, daily)")
    live.add_argument("--once", action="store_true", help="stop when the available input is consumed")
    live.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.command == "receive":
        receive(build_session("chirpstat-receiver", master=args.master), args.base, args.source, args.out, args.preset, args.once)
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    fn = jobs[args.job]
    kwargs = {}
    if args.preset:
        if "preset" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} takes no preset")
        kwargs["preset"] = args.preset
    spark = build_session(f"chirpstat-{args.job}", master=args.master)
    result = fn(spark, args.base, **kwargs)
    if args.show:
        result.show(args.show, truncate=100)
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        parser.error("give --out or --show")
    return 0


if __name__ == "__main__":
    sys.exit(main())
