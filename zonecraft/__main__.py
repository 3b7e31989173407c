"""Command line: run the file-to-file jobs under spark-submit or python -m.

    python -m zonecraft zone-run ROOT [--append] [--resume] [--format json|parquet]
    python -m zonecraft cleaning-run CUSTOMER_FILE ACCEL_DIR STEP_DIR OUT_DIR
    python -m zonecraft register-landing ROOT [--database NAME]
    python -m zonecraft register-zones ROOT [--database NAME] [--format json|parquet]

Cluster settings (master, memory, ``spark.checkpoint.dir``) come from
spark-submit or ``--conf key=value``.  Tables are registered in the Hive catalog,
so that they outlast the command.
"""

from __future__ import annotations

import argparse
import sys

from .session import build_session


def _confs(pairs: list[str]) -> dict[str, str]:
    out = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        out[key] = value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="zonecraft")
    parser.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    sub = parser.add_subparsers(dest="command", required=True)

    zr = sub.add_parser("zone-run", help="build the five zone tables under ROOT")
    zr.add_argument("root")
    zr.add_argument("--append", action="store_true", help="append instead of replacing")
    zr.add_argument("--resume", action="store_true", help="continue a stopped run")
    zr.add_argument("--format", default="json", choices=["json", "parquet"])

    cr = sub.add_parser("cleaning-run", help="build the three cleaned exports")
    cr.add_argument("customer_file")
    cr.add_argument("accelerometer_dir")
    cr.add_argument("step_trainer_dir")
    cr.add_argument("out_dir")

    rl = sub.add_parser("register-landing", help="register the landing folders under ROOT as tables")
    rl.add_argument("root")
    rl.add_argument("--database")

    rz = sub.add_parser("register-zones", help="register the zone tables under ROOT")
    rz.add_argument("root")
    rz.add_argument("--database")
    rz.add_argument("--format", default="json", choices=["json", "parquet"])

    args = parser.parse_args(argv)
    lasting = {"spark.sql.catalogImplementation": "hive"} if args.command.startswith("register-") else {}
    spark = build_session(app_name=f"zonecraft-{args.command}", **{**lasting, **_confs(args.conf)})

    if args.command == "zone-run":
        from .plans.zone_run import zone_run

        mode = "append" if args.append else "overwrite"
        zone_run(spark, args.root, mode=mode, resume=args.resume, fmt=args.format).show(truncate=False)
    elif args.command == "cleaning-run":
        from .plans.cleaning_run import cleaning_run

        cleaning_run(
            spark, args.customer_file, args.accelerometer_dir, args.step_trainer_dir, args.out_dir
        ).show(truncate=False)
    elif args.command == "register-landing":
        from .plans.outputs import register_landing_tables

        register_landing_tables(spark, args.root, args.database).show(truncate=False)
    elif args.command == "register-zones":
        from .plans.outputs import register_zone_tables

        register_zone_tables(spark, args.root, args.database, args.format).show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
