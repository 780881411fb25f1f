"""Aggregate sales per attendant and day, and evaluate them against the goals."""

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from forecourt.functions.amounts import (
    from_millilitres,
    litres,
    millilitres,
    money,
    sum_litres,
)
from forecourt.functions.flags import holds
from forecourt.rules import Goals
from forecourt.sales.lines import (
    fuel_lines,
    month_lines,
    raw_prize_lines,
    filter_registered,
)
from forecourt.sales.returns import with_net_amounts
from forecourt.sources.tables import SalesTables

DAY_KEYS = ("company_id", "attendant_id", "business_date")
GOAL_NAMES = ("count", "product", "total")


class Scorecard:
    """Column expressions for the daily measures and awards under a set of goals.

    ``measures`` returns the aggregates over sale lines; the other methods read their results.
    ``prefix`` is prepended to the measure names so one aggregation can compute several scorecards.
    """

    def __init__(self, goals: Goals, prefix: str = ""):
        self.goals = goals
        self._count = f"{prefix}qualifying_lines"
        self._total = f"{prefix}total_volume"
        self._tracked = {
            f"{prefix}volume_{label}": product_id
            for label, product_id in goals.tracked_products.items()
        }

    @property
    def schema(self) -> str:
        """The schema of the measure columns, as a DDL string."""
        volume_fields = [
            f"{name} decimal(18,3)" for name in (*self._tracked, self._total)
        ]
        return ", ".join([f"{self._count} bigint", *volume_fields])

    def measures(
        self, condition: Column | None = None, quantity: str = "net_quantity"
    ) -> list[Column]:
        """Return the qualifying line count and :meth:`volumes` for lines matching ``condition``."""
        qualifies = col(quantity) >= self.goals.min_line_quantity
        line_count = count_if(qualifies if condition is None else condition & qualifies)
        return [line_count.alias(self._count), *self.volumes(condition, quantity)]

    def volumes(
        self, condition: Column | None = None, quantity: str = "net_quantity"
    ) -> list[Column]:
        """Return aggregates for each tracked product's volume and the total volume.

        Lines for other products contribute 0 to a tracked volume, so it is null only if all
        lines are for that product and have a null quantity.
        """
        quantity_ml = millilitres(quantity)
        volumes = {
            name: when(col("product_id") == product_id, quantity_ml).otherwise(0)
            for name, product_id in self._tracked.items()
        }
        volumes[self._total] = quantity_ml
        if condition is not None:
            volumes = {
                name: when(condition, volume) for name, volume in volumes.items()
            }
        return [
            from_millilitres(F.sum(volume)).alias(name)
            for name, volume in volumes.items()
        ]

    def pooled_measures(self) -> list[Column]:
        """Return aggregates that roll up multiple rows of measures into one."""
        names = (*self._tracked, self._total)
        volumes = [
            from_millilitres(F.sum(millilitres(name))).alias(name) for name in names
        ]
        return [F.sum(self._count).alias(self._count), *volumes]

    def achieved(self) -> dict[str, Column]:
        """Return each goal's measure. The product goal uses the max tracked volume, not the sum."""
        max_volume = reduce(greatest, self._tracked, litres(lit(None)))
        return dict(zip(GOAL_NAMES, (col(self._count), max_volume, col(self._total))))

    def targets(self) -> dict[str, Column]:
        thresholds = (
            self.goals.count_goal,
            self.goals.product_goal,
            self.goals.total_goal,
        )
        return dict(zip(GOAL_NAMES, map(lit, thresholds)))

    def met(self) -> dict[str, Column]:
        """Return whether each goal is met; false if the measure or target is null."""
        targets = self.targets()
        return {
            goal: holds(value >= targets[goal])
            for goal, value in self.achieved().items()
        }

    def goals_met(self) -> Column:
        return reduce(add, (is_met.cast("bigint") for is_met in self.met().values()))

    def awards(self) -> dict[str, Column]:
        """Return a ``<goal>_award`` column for each goal: the prize if met, otherwise 0."""
        return {
            f"{goal}_award": money(when(is_met, self.goals.prize).otherwise(0))
            for goal, is_met in self.met().items()
        }


def explode_goals(**columns: Mapping[str, Column]) -> Column:
    """Return a generator expression that unpivots the given columns into one row per ``goal``."""
    structs = [
        struct(
            lit(goal).alias("goal"),
            *[by_goal[goal].alias(name) for name, by_goal in columns.items()],
        )
        for goal in GOAL_NAMES
    ]
    return inline(array(*structs))


def netted_prize_lines(tables: SalesTables) -> DataFrame:
    """Return the raw lines for prize-eligible products, with their net amounts."""
    return with_net_amounts(raw_prize_lines(tables), tables)


def netted_month_lines(tables: SalesTables) -> DataFrame:
    """Return the monthly report lines with net amounts, before ``filter_registered`` is applied."""
    return month_lines(tables, netted_prize_lines(tables))


def attendant_days(tables: SalesTables, scorecard: Scorecard) -> DataFrame:
    """Aggregate the measures per company, attendant and business date, net of returns."""
    daily_totals = (
        netted_month_lines(tables).groupBy(*DAY_KEYS).agg(*scorecard.measures())
    )
    return filter_registered(daily_totals, tables)


def attendant_fuel_lines(tables: SalesTables) -> DataFrame:
    """Return fuel lines with a non-null ``attendant_id``, whether registered or not."""
    return fuel_lines(tables).where(col("attendant_id").isNotNull())


def gross_day_volumes(tables: SalesTables) -> DataFrame:
    """Sum the fuel ``volume`` per company, attendant and business date, before returns."""
    grouped = attendant_fuel_lines(tables).groupBy(*DAY_KEYS)
    return grouped.agg(sum_litres("quantity").alias("volume"))
