"""``python -m forumspark DATA_DIR``: run the analysis scenarios and write their results."""

from __future__ import annotations

import argparse

from forumspark.plans.scenarios import SCENARIOS, run_scenarios
from forumspark.session import build_session, work_path
from forumspark.sources.tables import write_csv_report


def main() -> None:
    parser = argparse.ArgumentParser(prog="forumspark", description=run_scenarios.__doc__)
    parser.add_argument("data_dir", help="folder with the forum's Parquet tables")
    parser.add_argument("-q", "--scenario", type=int, choices=SCENARIOS, help="one scenario; all without it")
    parser.add_argument("-s", "--master", help="address of the Spark master")
    parser.add_argument("-o", "--output", help="folder for the reports; a new one under spark.checkpoint.dir without it")
    args = parser.parse_args()
    spark = build_session(master=args.master)
    output = args.output or work_path(spark, "scenarios")
    rows = run_scenarios(spark, args.data_dir, args.scenario, output)
    order = ["scenario", "result", "_Tags", "UserId"]
    write_csv_report(rows, f"{output}/scenarios", order).orderBy(*order).show(200, truncate=False)
    print(f"Reports are in {output}")


if __name__ == "__main__":
    main()
