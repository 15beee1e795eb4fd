"""Column expression helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(quoted_col(name).cast("string"), F.lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def running_totals(
    values: Column, zero: Column, add: Callable[[Column, Column], Column], chunk: int
) -> Column:
    """Return the prefix sums of ``values``, from ``zero`` through the full total.

    ``aggregate`` copies its accumulator at every step, so the sums are built ``chunk`` at a time.
    """

    def append_total(acc: Column, x: Column) -> Column:
        return F.array_append(acc, add(F.element_at(acc, -1), x))

    def scan(items: Column, start: Column) -> Column:
        return F.aggregate(items, F.array(start), append_total)

    def split_into_chunks(items: Column) -> Column:
        def get_chunk(start: Column) -> Column:
            end = F.least(start + chunk, F.size(items)) - 1
            return F.transform(F.sequence(start, end), lambda i: items[i])

        starts = F.sequence(F.lit(0), F.size(items), F.lit(chunk))
        return F.transform(
            F.filter(starts, lambda start: start < F.size(items)), get_chunk
        )

    def scan_chunks(chunks: Column) -> Column:
        chunk_prefix_sums = scan(
            F.transform(chunks, lambda items: F.aggregate(items, zero, add)), zero
        )
        offsets = F.slice(chunk_prefix_sums, 1, F.size(chunks))
        totals = F.zip_with(
            chunks,
            offsets,
            lambda items, offset: F.slice(scan(items, offset), 2, chunk),
        )
        return F.concat(F.array(zero), F.flatten(totals))

    return bind_once(bind_once(values, split_into_chunks), scan_chunks)


def runs(positions: Column, reach: int = 1) -> Column:
    """Group sorted positions into ``(first, last)`` runs, splitting at gaps larger than ``reach``."""

    def find_run_bounds(values: Column) -> Column:
        def is_boundary(position: Column, neighbour: Column) -> Column:
            return F.coalesce(F.abs(position - neighbour) > reach, F.lit(True))

        return F.zip_with(
            F.filter(
                values, lambda position, i: is_boundary(position, F.get(values, i - 1))
            ),
            F.filter(
                values, lambda position, i: is_boundary(position, F.get(values, i + 1))
            ),
            lambda first, last: F.struct(first.alias("first"), last.alias("last")),
        )

    return bind_once(positions, find_run_bounds)
