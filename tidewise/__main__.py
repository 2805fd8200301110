"""Command line: run one job over a data folder and write or show its result.

    python -m tidewise JOB DATA_DIR [--out PATH] [--master local[*]] [--show N]

``python -m tidewise --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from tidewise.plans import backtest, daily, evaluation, examples, sources, streams, thresholds, training
from tidewise.session import build_session

MODULES = [daily, thresholds, examples, evaluation, sources, training, streams, backtest]
HIDDEN = {"ExampleSet", "build_example_set", "example_set", "split_set", "baseline_trial_scores", "prepare",
          "prepare_tide", "readings_bundle", "serving_state",
          "BacktestConfig", "Fold", "backtest", "build_fold", "cut_dates", "fit_fold", "run_fold"}


def jobs() -> dict:
    found = {}
    for mod in MODULES:
        for name, fn in vars(mod).items():
            if (callable(fn) and getattr(fn, "__module__", None) == mod.__name__
                    and not name.startswith("_") and name not in HIDDEN):
                found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="tidewise", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job", nargs="?")
    p.add_argument("data_dir", nargs="?")
    p.add_argument("--out", help="write the result here as Parquet")
    p.add_argument("--master", default="local[*]")
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--list", action="store_true")
    a = p.parse_args(argv)
    table = jobs()
    if a.list or not a.job:
        print("\n".join(sorted(table)))
        return 0
    spark = build_session(a.master)
    df = table[a.job](spark, a.data_dir)
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    else:
        df.show(a.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
