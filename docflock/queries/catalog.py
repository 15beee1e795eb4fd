"""Registry of the built-in queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from docflock.queries import (
    dumps,
    fits,
    post_clusters,
    seeds,
    sites,
    stored_centroids,
    sweeps,
    text,
    upkeep,
)


def collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_available_queries() -> dict[str, Callable]:
    return collect_public_functions(
        dumps, text, seeds, stored_centroids, fits, post_clusters, sweeps, sites, upkeep
    )
