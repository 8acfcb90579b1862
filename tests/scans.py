"""Helpers for measuring scanned rows, shuffles, Spark jobs and JVM calls."""

import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pytest
from py4j.java_gateway import GatewayClient
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group_id))


def count_jvm_calls(action: Callable[[], object]) -> int:
    """Run an action and count its Py4J calls to the JVM, excluding object release commands."""
    commands = []
    original_send = GatewayClient.send_command

    def record_and_send(client, command, *args, **kwargs):
        commands.append(command[0])
        return original_send(client, command, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(GatewayClient, "send_command", record_and_send)
        action()
    return len(commands) - commands.count("m")


class Exchange(NamedTuple):
    keys: str
    schema: str
    rows: int


def scanned_rows(rows: DataFrame) -> int:
    """Run a query and sum the output rows of its file scans, before any post-scan filter."""
    scans = _find_executed_plan_nodes(rows, "FileSourceScanExec")
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def collect_exchanges(rows: DataFrame) -> list[Exchange]:
    """Run a query and return the partitioning, schema and row count of each shuffle exchange."""
    return [
        Exchange(
            node.outputPartitioning().toString(),
            node.schema().json(),
            node.metrics().apply("shuffleRecordsWritten").value(),
        )
        for node in _find_executed_plan_nodes(rows, "ShuffleExchangeExec")
    ]


def collect_job_exchanges(job: Callable[[], DataFrame]) -> list[Exchange]:
    """Run a job and return the shuffle exchanges of its Parquet writes and its result."""
    exchanges = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer, *args, **kwargs):
        original_write(writer, *args, **kwargs)
        exchanges.extend(collect_exchanges(writer._df))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_record)
        result_df = job()
    return exchanges + collect_exchanges(result_df)


def _find_executed_plan_nodes(rows: DataFrame, target_class: str) -> Iterator:
    rows.collect()
    stack = [rows._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_class, children = node.getClass().getSimpleName(), node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if node_class == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_class.endswith("QueryStageExec"):
            stack.append(node.plan())
        elif node_class == target_class:
            yield node
