"""Registry of all jobs in the library, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from forecourt import (
    analytics,
    audits,
    loads,
    models,
    payouts,
    plans,
    report,
    streaming,
)

PACKAGES = (report, plans, payouts, loads, analytics, audits, streaming, models)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
