"""Command line: run one job over a folder of captured tables.

    python -m cubeflow JOB SOURCE_DIR [--show N] [--output PATH]
"""

from __future__ import annotations

import argparse

from cubeflow.plans.registry import jobs
from cubeflow.session import get_session


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="cubeflow")
    p.add_argument("job", choices=sorted(jobs()))
    p.add_argument("source_dir")
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--output", help="write the result as Parquet here instead of showing it")
    args = p.parse_args(argv)
    spark = get_session("cubeflow-" + args.job)
    df = jobs()[args.job](spark, args.source_dir)
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
