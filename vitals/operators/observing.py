"""Collect DataFrame metrics during an existing action, without an extra pass over the data."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from vitals.functions.sql import struct


class ObservedMetrics:
    """Named SQL aggregates computed during the first action on `rows`.

    Observe in the action's final stage, after any shuffle: only there is a retried task counted exactly once.
    """

    def __init__(self, rows: DataFrame, aggregates: Mapping[str, str]) -> None:
        self._as_json = expr(
            f"to_json({struct(**aggregates)}, map('ignoreNullFields', 'false')) AS metrics"
        )
        self._observation = Observation() if aggregates else None
        self._unobserved = rows
        self.rows = (
            rows.observe(self._observation, self._as_json) if aggregates else rows
        )

    def metrics(self) -> dict:
        """Return the metrics decoded from JSON, so dates are strings. Blocks until the action has completed."""
        if self._observation is None:
            return {}
        # Spark may optimize away the observation along with a plan that it knows to be empty.
        result = (
            self._observation.get
            or self._unobserved.limit(0).agg(self._as_json).first()
        )
        return json.loads(result["metrics"])
