"""Command line: rank edge-list text files.

    spark-submit rankflow/cli.py INPUT OUTPUT [--text-ids] [--pad]
        [--damping 0.9] [--tol 0.01] [--max-iter 200]
        [--resume]

Writes OUTPUT/all (node TAB score, ordered by node), OUTPUT/top10,
OUTPUT/rejects, OUTPUT/trace and OUTPUT/state; an existing OUTPUT is refused.
With --resume, a run that was stopped goes on in its own OUTPUT.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rankflow", description="Rank the nodes of edge-list text files.")
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--text-ids", action="store_true", help="keep node ids as written")
    parser.add_argument("--pad", action="store_true", help="pad the top list to ten rows")
    parser.add_argument("--damping", type=float, default=0.9)
    parser.add_argument("--tol", type=float, default=0.01)
    parser.add_argument("--max-iter", type=int, default=200)
    parser.add_argument("--resume", action="store_true", help="let a stopped run finish in its output folder")
    args = parser.parse_args(argv)

    from rankflow.jobs.edge_files import run_job

    spark = SparkSession.builder.appName("rankflow").getOrCreate()
    result = run_job(
        spark,
        args.input,
        args.output,
        id_type="string" if args.text_ids else "long",
        pad=args.pad,
        resume=args.resume,
        damping=args.damping,
        tol=args.tol,
        max_iter=args.max_iter,
    )
    state = "converged" if result.converged else "stopped at the iteration cap"
    print(f"{result.node_count} nodes, {result.iterations} iterations, {state}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
