"""Inspect executed physical plans and their metrics through the session's SQL status store."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from cornerwise.session import configured


class PlanOperator(NamedTuple):
    """An operator in a final physical plan, with only its count metrics."""

    name: str
    description: str
    counts: dict[str, int]


def _items(scala_seq) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


@contextmanager
def recorded(spark: SparkSession, *names: str) -> Iterator[list[PlanOperator]]:
    """Capture the operators with the given names that run inside the block. The yielded list is populated on exit."""

    def list_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return _items(status_store.executionsList())

    status_store = spark._jsparkSession.sharedState().statusStore()
    operators = []
    last_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield operators
    for execution_id in (
        execution_id
        for execution in list_executions()
        if (execution_id := execution.executionId()) > last_id
    ):
        accumulator_values = dict(
            re.findall(
                r"\|(\d+) -> ([\d,]+)(?=\|)",
                status_store.executionMetrics(execution_id).mkString("|", "|", "|"),
            )
        )
        for node in _items(status_store.planGraph(execution_id).allNodes()):
            if node.name().strip() in names:
                raw_metrics = {
                    metric.name(): accumulator_values.get(str(metric.accumulatorId()))
                    for metric in _items(node.metrics())
                }
                counts = {
                    name: int(text.replace(",", ""))
                    for name, text in raw_metrics.items()
                    if text
                }
                operators.append(PlanOperator(node.name().strip(), node.desc(), counts))


def total(operators: list[PlanOperator], metric: str, substring: str = "") -> int:
    """Sum a metric over the operators whose description contains `substring`."""
    return sum(
        operator.counts.get(metric, 0)
        for operator in operators
        if substring in operator.description
    )
