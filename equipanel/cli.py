"""Build and publish the education equity index."""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from equipanel import queries, schema
from equipanel.catalog import DEFAULT_CATALOG, Catalog
from equipanel.errors import MissingInputError, SchemaError, UnreadableFileError
from equipanel.operators.name_rules import NameRules
from equipanel.operators.scoring import MIN_BUCKETS
from equipanel.plans import revise
from equipanel.plans.dashboard import Dashboard
from equipanel.plans.harmonize import audit_landing, harmonize_file
from equipanel.plans.lineage import write_lineage
from equipanel.plans.refresh import Refresh
from equipanel.plans.validate import validate_observations
from equipanel.session import get_session
from equipanel.sources.iso_countries import build_iso_country_tables
from equipanel.sources.landing import watch_landing
from equipanel.sources.outputs import overwrite_output
from equipanel.sources.store import read_store
from equipanel.streaming.job import read_parquet_stream
from equipanel.streaming.landing import LandingStream
from equipanel.streaming.observations import CoverageStream, IndexStream
from equipanel.streaming.revisions import (
    ArrivalsStream,
    BreachStream,
    CurrentValuesStream,
)

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]

_OBSERVATION_STREAMS = {"coverage": CoverageStream, "index": IndexStream}
_REVISION_STREAMS = {"values": CurrentValuesStream, "arrivals": ArrivalsStream}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("equipanel").setLevel(logging.INFO)
    try:
        args.command(get_session(args.cores), args)
    except (
        MissingInputError,
        SchemaError,
        UnreadableFileError,
        FileExistsError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def discover_queries() -> dict[str, Query]:
    """The public functions of `equipanel.queries` that take a session and a folder of tables."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(importlib.import_module(module.name))
        if inspect.isfunction(function)
        and not name.startswith("_")
        and "tables_dir" in inspect.signature(function).parameters
    }


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all four stages, resuming an interrupted run."""
    stages = dataclasses.replace(
        _build_configured_pipeline(spark, args),
        indicators_per_step=args.indicators_per_step,
    )
    stages.run(resume=not args.restart)


def _harmonize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the downloads into the observation store."""
    _build_configured_pipeline(spark, args).harmonize()


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the index from the store."""
    _build_configured_pipeline(spark, args).index()


def _coverage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the coverage matrix."""
    _build_configured_pipeline(spark, args).coverage()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the four BI extracts."""
    _build_configured_pipeline(spark, args).export()


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace one indicator in the store by a file, or by all files of a glob."""
    pipeline = _build_pipeline(spark, args)
    listed = {indicator.indicator_id: indicator for indicator in pipeline.catalog}
    if args.indicator not in listed:
        raise MissingInputError(f"The catalog does not list {args.indicator}.")
    indicator = listed[args.indicator]
    count = harmonize_file(
        spark, args.file, indicator, pipeline.store_path, pipeline.aliases
    )
    log.info("Loaded %d rows of %s.", count, args.indicator)


def _rankings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the ten most and the ten least equitable countries of a year."""
    dashboard = Dashboard.open(spark, Refresh(spark, args.data_dir).index_path)
    dashboard.top(args.year).show(truncate=False)
    dashboard.bottom(args.year).show(truncate=False)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Account for every downloaded file, under checks/."""
    checks = f"{args.data_dir}/checks"
    files = audit_landing(
        spark,
        f"{args.data_dir}/raw",
        f"{checks}/broken_files",
        _load_catalog(spark, args),
    )
    overwrite_output(files, f"{checks}/files", "audit")
    spark.read.parquet(f"{checks}/files").groupBy("status").count().orderBy(
        "status"
    ).show()


def _trace(spark: SparkSession, args: argparse.Namespace) -> None:
    """Link every score to the downloads behind it, under checks/."""
    pipeline = _build_pipeline(spark, args)
    data = args.data_dir
    lookups = (pipeline.catalog, pipeline.countries, pipeline.aliases)
    write_lineage(spark, f"{data}/raw", f"{data}/checks/index_sources", *lookups)


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split the store into clean and quarantined observations, under checks/."""
    checks = f"{args.data_dir}/checks"
    stored = read_store(spark, Refresh(spark, args.data_dir).store_path)
    validate_observations(
        stored, f"{checks}/clean", f"{checks}/quarantine", _load_catalog(spark, args)
    )


def _revise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a table of revisions into the store."""
    revisions = spark.read.schema(schema.REVISIONS_SCHEMA).parquet(args.revisions)
    store_path = Refresh(spark, args.data_dir).store_path
    if args.whole_releases:
        revise.replace_indicators(revisions, store_path)
    else:
        revise.upsert_revisions(
            revisions, store_path, f"{args.data_dir}/checks/rejected_revisions"
        )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a store under live/landing/ current as downloads land."""
    pipeline = _build_pipeline(spark, args)
    job = LandingStream(
        spark, f"{args.data_dir}/live/landing", pipeline.catalog, pipeline.aliases
    )
    job.start(
        watch_landing(spark, f"{args.data_dir}/raw"), args.every
    ).awaitTermination()


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table under live/ current from a feed of observations or revisions."""
    pipeline = _build_pipeline(spark, args)
    folder = f"{args.data_dir}/live/{args.table}"
    lookups = (pipeline.catalog, pipeline.countries)
    if args.table in _OBSERVATION_STREAMS:
        job = _OBSERVATION_STREAMS[args.table](spark, folder, *lookups)
    elif args.table in _REVISION_STREAMS:
        job = _REVISION_STREAMS[args.table](spark, folder)
    else:
        job = BreachStream(
            spark, folder, read_store(spark, pipeline.store_path), *lookups
        )
    columns = (
        schema.OBSERVATIONS_SCHEMA
        if args.table in _OBSERVATION_STREAMS
        else schema.REVISIONS_SCHEMA
    )
    job.start(
        read_parquet_stream(spark, args.feed, columns), args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    result = discover_queries()[args.name](spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=40)


def _build_pipeline(spark: SparkSession, args: argparse.Namespace) -> Refresh:
    countries, aliases = build_iso_country_tables(spark)
    if args.countries:
        countries = _read_settings(spark, args.countries)
    if args.aliases:
        own = _read_settings(spark, args.aliases).select(*aliases.columns)
        aliases = own if args.no_built_in_aliases else aliases.union(own)
    if args.all_areas:
        countries = None
    return Refresh(spark, args.data_dir, _load_catalog(spark, args), countries, aliases)


def _build_configured_pipeline(
    spark: SparkSession, args: argparse.Namespace
) -> Refresh:
    return dataclasses.replace(
        _build_pipeline(spark, args),
        years=tuple(args.years),
        min_buckets=args.min_buckets,
        weights=dict(args.weight),
        single_file=args.single_file,
        name_rules=NameRules(args.recognize_names, args.keep_names),
    )


def _load_catalog(spark: SparkSession, args: argparse.Namespace) -> Catalog:
    if args.catalog is None:
        return DEFAULT_CATALOG
    return Catalog.from_frame(_read_settings(spark, args.catalog))


def _read_settings(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".csv"):
        return spark.read.csv(path, header=True, escape='"')
    return spark.read.parquet(path)


def _weight(text: str) -> tuple[str, float]:
    bucket, weight = text.split("=")
    return bucket, float(weight)


def _build_parser() -> argparse.ArgumentParser:
    located = argparse.ArgumentParser(add_help=False)
    located.add_argument(
        "data_dir", help="holds raw/, and receives interim/ and public/"
    )

    cataloged = argparse.ArgumentParser(add_help=False, parents=[located])
    cataloged.add_argument(
        "--catalog", help="CSV or Parquet; default: the standard indicators"
    )

    with_areas = argparse.ArgumentParser(add_help=False, parents=[cataloged])
    option = with_areas.add_argument
    option("--countries", help="CSV or Parquet with country_iso3; default: ISO 3166")
    option(
        "--aliases",
        help="CSV or Parquet with alias and country_iso3; adds to those built in",
    )
    option(
        "--no-built-in-aliases",
        action="store_true",
        help="use only the given --aliases",
    )
    option("--all-areas", action="store_true", help="keep regions and other aggregates")

    staged = argparse.ArgumentParser(add_help=False, parents=[with_areas])
    option = staged.add_argument
    option(
        "--years",
        type=int,
        nargs=2,
        default=schema.INDEX_YEARS,
        metavar=("FIRST", "LAST"),
    )
    option("--min-buckets", type=int, default=MIN_BUCKETS)
    option(
        "--weight", type=_weight, action="append", default=[], metavar="BUCKET=WEIGHT"
    )
    option(
        "--single-file",
        action="store_true",
        help="write each CSV output as a file NAME.csv",
    )
    option(
        "--recognize-names",
        action="store_true",
        help="also match misspelt and official names",
    )
    option(
        "--keep-names",
        action="store_true",
        help="let a name without a code serve as its own",
    )

    repeated = argparse.ArgumentParser(add_help=False, parents=[with_areas])
    repeated.add_argument(
        "--every", help="such as '5 minutes'; default: catch up and stop"
    )

    parser = argparse.ArgumentParser("equipanel", description=__doc__)
    parser.add_argument("--cores", type=int, help="run locally on this many cores")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        added = commands.add_parser(name, help=action.__doc__, parents=parents)
        added.set_defaults(command=action)
        return added

    refresh = command(_refresh, staged)
    refresh.add_argument(
        "--restart", action="store_true", help="do not resume an earlier run"
    )
    refresh.add_argument(
        "--indicators-per-step", type=int, help="save progress this often"
    )
    for stage in (_harmonize, _index, _coverage, _export):
        command(stage, staged)
    load = command(_load, with_areas)
    load.add_argument("indicator", help="an id in the catalog")
    load.add_argument("file", help="a .csv, .xlsx or .zip file, or a glob of them")
    command(_rankings, located).add_argument(
        "--year", type=int, help="default: the latest"
    )
    command(_audit, cataloged)
    command(_trace, with_areas)
    command(_validate, cataloged)
    revisions = command(_revise, located)
    revisions.add_argument("revisions", help="Parquet table of revision messages")
    revisions.add_argument(
        "--whole-releases",
        action="store_true",
        help="replace indicators, not single figures",
    )
    command(_watch, repeated)
    follow = command(_follow, repeated)
    follow.add_argument(
        "table", choices=[*_OBSERVATION_STREAMS, *_REVISION_STREAMS, "breaches"]
    )
    follow.add_argument("feed", help="a folder in which Parquet files arrive")
    summaries = {
        name: each.__doc__.splitlines()[0] for name, each in discover_queries().items()
    }
    query = command(_query)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:27} {summary}" for name, summary in summaries.items()
    )
    query.add_argument(
        "name", choices=summaries, metavar="NAME", help="one of those below"
    )
    query.add_argument("tables_dir")
    query.add_argument(
        "--out", help="a new folder for the result as Parquet; default: print it"
    )
    return parser
