"""Run independent steps of a job concurrently, such as writing several views of one input."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from candlework.sources.tables import write_parquet


def run_concurrently[Result](
    spark: SparkSession, *steps: Callable[[], Result]
) -> list[Result]:
    """Run steps concurrently, so that one step's low-parallelism final stages do not leave the cluster idle.

    Returns the results in order. If a step fails, its exception is raised after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def write_views(
    spark: SparkSession, folder: str, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build the views concurrently, write each under its name in ``folder``, and return the stored tables."""

    def write_view(name: str) -> DataFrame:
        return write_parquet(builders[name](), f"{folder}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(spark, *(partial(write_view, name) for name in builders)),
            strict=True,
        )
    )
