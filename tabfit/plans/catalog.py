"""Look up the built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tabfit.plans.encoding import jobs as encoding
from tabfit.plans.evaluation import jobs as evaluation
from tabfit.plans.exploration import jobs as exploration
from tabfit.plans.feeds import jobs as feeds
from tabfit.plans.intake import jobs as intake
from tabfit.plans.selection import jobs as selection
from tabfit.plans.stored_models import jobs as stored_models
from tabfit.plans.training import jobs as training


def ready_made_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the ``jobs`` modules, keyed by name."""
    return {
        name: job
        for module in (
            intake,
            exploration,
            encoding,
            selection,
            training,
            stored_models,
            evaluation,
            feeds,
        )
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
