"""Entry points that run any of the library's queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from visitmart import analytics, learning, plans, quality, streaming
from visitmart.jobs.parameters import Parameter, job

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required_params = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_queries() -> dict[str, Query]:
    """Return all public functions callable as ``(spark, data_dir) -> DataFrame``, keyed by name."""
    queries = {}
    for package in (plans, quality, analytics, streaming, learning):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            queries.update(
                inspect.getmembers(importlib.import_module(module.name), _is_query)
            )
    return queries


def _query(name: str) -> Query:
    queries = discover_queries()
    if name not in queries:
        raise ValueError(f"There is no query {name!r}; the job 'queries' lists them")
    return queries[name]


@job("queries")
def list_queries(spark: SparkSession) -> None:
    """List the queries that 'report' can run."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


@job(
    "report",
    Parameter("query", "name of the query, such as shop_sessions", convert=_query),
    Parameter("data_dir", "folder of the source tables"),
    Parameter(
        "output_dir",
        "new folder for the result as Parquet; without it the first rows are shown",
        None,
    ),
)
def report(
    spark: SparkSession, query: Query, data_dir: str, output_dir: str | None
) -> None:
    """Run one of the library's queries on a directory of source tables."""
    result = query(spark, data_dir)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(truncate=False)


JOBS = (list_queries, report)
