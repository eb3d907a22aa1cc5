"""Registry of the ``(spark, data_dir)`` query functions, for the CLI and notebooks."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reeltide.crawl import queries as crawl
from reeltide.films import queries as films
from reeltide.language import queries as language
from reeltide.models import queries as models
from reeltide.plans import queries as plans
from reeltide.reviews import queries as reviews
from reeltide.steps import collecting, labelling, summarising
from reeltide.streaming import queries as streaming

_QUERY_MODULES = (plans, crawl, reviews, language, films, models, streaming)
_STEPS = (collecting, labelling, summarising)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query and step modules, keyed by name."""
    return {
        name: function
        for module in (*_QUERY_MODULES, *_STEPS)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
