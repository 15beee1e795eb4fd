"""Helpers for reading and temporarily overriding Spark session settings."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def get_size_setting_bytes(spark: SparkSession, name: str) -> int:
    """Return the value of a size setting, such as "128MB", in bytes."""
    number, unit = re.fullmatch(
        r"(\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


@contextmanager
def temporarily(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    """Apply ``settings`` within the block, and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
