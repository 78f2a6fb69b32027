"""Build, load and query the marketplace warehouse. Results are printed as JSON lines.

STAGING is a staging area or a folder of plain Parquet tables. TABLES may also be a loaded
warehouse, given by its location or database name.
"""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sellerhouse.incremental import compaction
from sellerhouse.model.tables import MART, MART_INPUTS, STAGED_TABLES
from sellerhouse.operators.rows import row_counts
from sellerhouse.plans import build, refresh
from sellerhouse.registry import discover_queries
from sellerhouse.reports import fulfillment, sales, sellers
from sellerhouse.session import build_session
from sellerhouse.sources.extracts import FILE_FORMATS
from sellerhouse.sources.landing import read_landing_folder
from sellerhouse.sources.parquet import register_views
from sellerhouse.sources.snapshot import IncompleteSnapshot, Snapshot
from sellerhouse.warehouse import load
from sellerhouse.warehouse.catalog import Warehouse, find_warehouse, open_warehouse
from sellerhouse.warehouse.diff import compare_tables
from sellerhouse.warehouse.staged import read_staged_tables

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0, or 1 if it was refused or found nothing."""
    args = _build_parser().parse_args(argv)
    try:
        result = args.command(build_session(), args)
    except (ValueError, LookupError, IncompleteSnapshot, AnalysisException) as error:
        print(f"sellerhouse: {error}", file=sys.stderr)
        return 1
    if args.output:
        result.write.parquet(args.output)
    else:
        for row in result.toLocalIterator():
            print(
                json.dumps(row.asDict(recursive=True), default=str, ensure_ascii=False)
            )
    return 0


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build, audit and stage the star schema from the eight extracts."""
    return build.build_star(
        spark,
        args.source,
        args.target,
        resume=args.resume,
        file_format=args.format,
        file_names=dict(args.file),
        infer_types=args.infer_types,
    )


def _mart(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the seller mart to a staged star, and print the headline figures."""
    build.build_mart(spark, args.staging)
    return sales.headline_kpis(
        *read_staged_tables(spark, args.staging, MART_INPUTS).values()
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load all nine staged tables into the typed warehouse, and check the counts."""
    staged = read_staged_tables(spark, args.staging, STAGED_TABLES)
    warehouse = _get_warehouse(spark, args)
    if not args.quarantine:
        return load.load_valid_tables(warehouse, staged, args.append)
    load.load_valid_rows(warehouse, staged, args.quarantine, args.append)
    return load.reconcile_row_counts(
        warehouse.tables(staged), dict(row_counts(staged).collect())
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run everything from the files at LANDING/<feed>/*.csv to the loaded warehouse."""
    files = read_landing_folder(spark, args.landing)
    audits = refresh.refresh_from_landing(
        files, _get_warehouse(spark, args), args.target
    )
    return audits["reconciliation"]


def _top(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the best sellers by a measure."""
    return sellers.top_sellers(_open(spark, args, MART)[MART], args.limit, args.sort_by)


def _seller(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show one seller's KPIs."""
    detail = sellers.seller_detail(_open(spark, args, MART)[MART], args.seller_id)
    if detail.isEmpty():
        raise LookupError(f"the mart has no seller {args.seller_id!r}")
    return detail


def _fulfillment(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the on-time rate and mean delay, overall or for a seller state."""
    lines, known = _open(spark, args, "fact_order_items", "dim_seller").values()
    return fulfillment.fulfillment_summary(lines, known, args.state)


def _revenue(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show revenue per seller for the purchase dates FIRST to LAST."""
    first = date.fromisoformat(args.first)
    last = date.fromisoformat(args.last)
    [lines] = _open(spark, args, "fact_order_items").values()
    return sales.revenue_in_range(lines, first, last)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL on the tables."""
    register_views(_open(spark, args))
    return spark.sql(args.statement)


def _diff(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the keys whose rows differ between two loaded warehouses."""
    return compare_tables(
        *(open_warehouse(spark, name).tables() for name in (args.old, args.new))
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rewrite the fragmented months of a line fact that takes appends."""
    table = compaction.MonthlyLines(spark, args.folder)
    return compaction.compact_and_report(table, args.file_bytes)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a folder of input tables."""
    queries = discover_queries()
    if args.name not in queries:
        raise LookupError(f"there is no query {args.name!r}; see 'query --help'")
    query = queries[args.name]
    if args.target is None:
        return query(spark, args.source)
    if "target" not in inspect.signature(query).parameters:
        raise ValueError(
            f"{args.name} stores no tables; use --output to keep its result"
        )
    return query(spark, args.source, target=args.target)


def _open(
    spark: SparkSession, args: argparse.Namespace, *names: str
) -> dict[str, DataFrame]:
    """The named tables, or all. During a rebuild, reports go on reading the build before it."""
    if warehouse := find_warehouse(spark, args.tables):
        return warehouse.tables(names or STAGED_TABLES)
    snapshot = Snapshot(spark, args.tables)
    if snapshot.exists():
        return {name: snapshot.table(name) for name in names or snapshot.manifest()}
    return read_staged_tables(spark, args.tables, names)


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.database, args.location, args.buckets)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sellerhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *positionals: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        options.set_defaults(command=command)
        for name in positionals:
            options.add_argument(name, metavar=name.upper())
        options.add_argument(
            "--output", help="write the result to this new Parquet folder instead"
        )
        return options

    building = add(_build, "source", "target")
    building.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    building.add_argument(
        "--file",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "NAME"),
        help="read an extract from this file or folder within SOURCE",
    )
    building.add_argument(
        "--infer-types", action="store_true", help="type CSV columns by their values"
    )
    building.add_argument(
        "--resume", action="store_true", help="finish a build that stopped"
    )
    add(_mart, "staging")
    loading = add(_load, "staging", "location")
    loading.add_argument(
        "--append", action="store_true", help="keep the rows already loaded"
    )
    loading.add_argument(
        "--quarantine", help="put unfit rows here instead of refusing their table"
    )
    for options in (loading, add(_refresh, "landing", "target", "location")):
        options.add_argument("--database", default="marketplace")
        options.add_argument(
            "--buckets", type=int, help="buckets per fact in a new warehouse"
        )
    ranking = add(_top, "tables")
    ranking.add_argument("--limit", type=int, default=sellers.DEFAULT_LIMIT)
    ranking.add_argument("--sort-by", default=sellers.DEFAULT_MEASURE)
    add(_seller, "tables", "seller_id")
    add(_fulfillment, "tables").add_argument("--state")
    add(_revenue, "tables", "first", "last")
    add(_sql, "tables", "statement")
    add(_diff, "old", "new")
    add(_compact, "folder").add_argument(
        "--file-bytes", type=int, default=compaction.TARGET_FILE_BYTES
    )
    querying = add(_query, "name", "source")
    querying.add_argument(
        "--target", help="folder for the tables or models that the query stores"
    )
    querying.epilog = "queries:\n" + "\n".join(
        f"  {name:30} {inspect.getdoc(query).splitlines()[0]}"
        for name, query in discover_queries().items()
    )
    return parser
