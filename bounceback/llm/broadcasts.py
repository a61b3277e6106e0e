"""Broadcast size-bounded models to executors that may not have this package installed."""

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _CloudpickleWrapper:
    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_object(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object with its class, which a plain broadcast would pickle by reference."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
