"""Multi-user training, sleep, food, glucose and habit analytics on Apache Spark."""

from vitals.period import Period

__all__ = ["Period"]
