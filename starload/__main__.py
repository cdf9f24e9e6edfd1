"""Command-line interface; see ``python -m starload --help``."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import SparkSession

from starload.operators.structs import MAX_FIELDS
from starload.plans.folder_load import FolderLoad
from starload.plans.incremental import IncrementalLoad, is_incremental
from starload.plans.pipeline import LoadOptions, first_delivery, run_pipeline
from starload.session import build_session
from starload.streaming.loads import watch_into_star
from starload.warehouse.audit import audit_star
from starload.warehouse.catalog import Warehouse
from starload.warehouse.model import DEFAULT_KEY

JOB_PACKAGES = (
    "plans",
    "quality",
    "maintenance",
    "modelling",
    "analytics",
    "streaming",
)
STEPS = ("databases", "dimension-tables", "raw", "dimensions", "facts")


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions defined in each package's ``jobs`` module, keyed by name."""
    modules = [
        importlib.import_module(f"starload.{package}.jobs") for package in JOB_PACKAGES
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starload", description="Load Kafka log exports into a star schema."
    )
    parser.add_argument(
        "--hive", action="store_true", help="keep the catalog in the Hive metastore"
    )
    parser.add_argument(
        "--prefix", default="", help="text before the database names raw and dw"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, help_text: str, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    load = add_command(
        "load",
        _load,
        "load CSV files into a new warehouse and show 20 facts",
        "input",
        "warehouse",
    )
    load.add_argument(
        "--no-create-databases",
        action="store_true",
        help="they are in the catalog already",
    )
    load.add_argument(
        "--no-create-dimension-tables",
        action="store_true",
        help="they are prepared already",
    )

    step = add_command("step", _step, "run one step of a load, for a scheduler")
    step.add_argument("step", choices=STEPS)
    step.add_argument("warehouse")
    step.add_argument("--input", help="the CSV files; the step raw needs them")
    step.add_argument(
        "--load-no",
        type=int,
        help="make it a step of this load into an incremental warehouse",
    )

    append = add_command(
        "append",
        _append,
        "add the new CSV files to an incremental warehouse",
        "input",
        "warehouse",
    )
    append.add_argument(
        "--load-no", type=int, help="from 1, ascending; by default the next"
    )

    watch = add_command(
        "watch",
        _watch,
        "load the CSV files that appear in a folder",
        "input",
        "warehouse",
    )
    watch.add_argument(
        "--every", help="keep running and look this often, such as '1 minute'"
    )
    watch.add_argument(
        "--checkpoint",
        default="folder",
        help="its name; another folder needs another one",
    )

    verify = add_command(
        "verify", _verify, "check a stored star; fails if it breaks a rule", "warehouse"
    )
    for subparser in (load, step, append, watch, verify):
        _add_load_options(subparser)

    job = add_command("job", _job, "run a job on a folder of Parquet tables")
    job.add_argument(
        "name", choices=discover_jobs(), metavar="name", help="see the command jobs"
    )
    job.add_argument("data_dir")
    job.add_argument(
        "--output", help="a new folder for the result; without it 20 rows are shown"
    )

    subparsers.add_parser("jobs", help="list the jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "step" and args.step == "raw" and not args.input:
        parser.error("the step raw needs --input")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starload").setLevel(logging.INFO)
    args.run(
        build_session(
            settings={"spark.sql.catalogImplementation": "hive"} if args.hive else None
        ),
        args,
    )


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    read_mode = parser.add_mutually_exclusive_group()
    read_mode.add_argument(
        "--infer-schema",
        action="store_true",
        help="accept any CSV columns and keep unknown fields",
    )
    read_mode.add_argument(
        "--quarantine",
        action="store_true",
        help="set damaged records aside in raw.rejects",
    )
    parser.add_argument(
        "--max-fields",
        type=int,
        default=MAX_FIELDS,
        help="the most JSON fields to infer",
    )
    parser.add_argument(
        "--export-names",
        action="store_true",
        help="columns are named as the JSON fields",
    )
    parser.add_argument(
        "--null-keys",
        action="store_true",
        help="keys without a member are null instead of -1",
    )
    parser.add_argument(
        "--keep-origin",
        action="store_true",
        help="rows tell their file and record number",
    )


def _options(args: argparse.Namespace) -> LoadOptions:
    return LoadOptions(
        infer_schema=args.infer_schema,
        max_fields=args.max_fields,
        quarantine=args.quarantine,
        export_names=args.export_names,
        unmatched=None if args.null_keys else DEFAULT_KEY,
        keep_origin=args.keep_origin,
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    run_pipeline(
        spark,
        args.input,
        args.warehouse,
        args.prefix,
        _options(args),
        create_databases=not args.no_create_databases,
        create_dimension_tables=not args.no_create_dimension_tables,
    )


def _step(spark: SparkSession, args: argparse.Namespace) -> None:
    # Every step registers the databases because it may start with an empty catalog.
    warehouse = _warehouse(spark, args)
    options = _options(args)
    if args.load_no is None:
        load = loader = options.loader(warehouse)
        load_no = 1
    else:
        load = FolderLoad(warehouse, options)
        loader, load_no = load.loader, args.load_no

    if args.step == "dimension-tables":
        loader.create_dimension_tables()
    elif args.step == "raw" and args.load_no is None:
        loader.write_first_raw(first_delivery(loader, args.input, options))
    elif args.step == "raw":
        load.write_raw(args.input, load_no)
    elif args.step == "dimensions":
        load.fill_dimensions(load_no)
    elif args.step == "facts":
        load.fill_facts(load_no)


def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    FolderLoad(_warehouse(spark, args), _options(args)).load(args.input, args.load_no)


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _warehouse(spark, args)
    loader = _options(args).loader(warehouse)
    if is_incremental(warehouse):
        loader = replace(loader, raw_partitions=IncrementalLoad.RAW_PARTITIONS)
    findings = audit_star(loader).collect()
    for table, rule, checked, violations in findings:
        print(f"{table} {rule}: {violations} violations in {checked}")
    if any(finding.violations for finding in findings):
        raise SystemExit("the star breaks its rules")


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    load_factory = partial(FolderLoad, options=_options(args))
    watch_into_star(
        args.input, _warehouse(spark, args), load_factory, args.every, args.checkpoint
    ).awaitTermination()


def _job(spark: SparkSession, args: argparse.Namespace) -> None:
    result = discover_jobs()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.prefix).create_databases()


if __name__ == "__main__":
    main()
