"""Aggregates that need no scan of their own."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation


class ObservedMetrics:
    """Figures of tables, taken in passing by jobs that go over all their rows anyway.

    ``aggregates`` says what to take of a table, given its name and rows; it may be nothing.
    """

    def __init__(self, aggregates: Callable[[str, DataFrame], Sequence[Column]]):
        self._aggregates = aggregates
        self._observations: dict[str, Observation] = {}

    def watch(self, name: str, rows: DataFrame) -> DataFrame:
        """The same rows. The first job on them takes the figures, and must read every row."""
        if not (aggregates := self._aggregates(name, rows)):
            return rows
        self._observations[name] = Observation()
        return rows.observe(self._observations[name], *aggregates)

    def taken(self) -> dict[str, dict[str, Any]]:
        """The figures by table. This waits for a job on each watched table to end.

        Ahead of a shuffle, rows that are recomputed after a loss count again. And a table is left
        out if adaptive execution dropped its branch of the plan, as it does beside an empty one.
        """
        return {
            name: observation.get
            for name, observation in self._observations.items()
            if observation._jo.getRow().length()
        }
