"""Access to the point-of-sale source tables that every job reads."""

import os
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.functions.clock import in_months
from forecourt.operators.hierarchy import get_subtree
from forecourt.rules import STANDARD_CODES, Codes
from forecourt.sources.locations import Folder, Location
from forecourt.sources.schemas import SCHEMAS, find_schema_errors
from forecourt.sources.warehouse import (
    BookingFilter,
    Warehouse,
    get_partition_dependencies,
)


class SchemaError(ValueError):
    """Raised when the stored tables do not satisfy their declared schemas."""


def _table_property(name: str) -> cached_property:
    return cached_property(lambda tables: tables._open(name))


class SalesTables:
    """One installation's tables as lazily opened DataFrames. Unused tables need not exist."""

    receipt_lines = _table_property("receipt_lines")
    receipts = _table_property("receipts")
    till_sessions = _table_property("till_sessions")
    stock_movements = _table_property("stock_movements")
    record_links = _table_property("record_links")
    return_lines = _table_property("return_lines")
    people = _table_property("people")
    companies = _table_property("companies")
    goal_plans = _table_property("goal_plans")
    products = _table_property("products")
    categories = _table_property("categories")
    measure_units = _table_property("measure_units")

    def __init__(self, location: Location, codes: Codes = STANDARD_CODES):
        self.location = location
        self.codes = codes
        # Takes a table name and, for prunable tables only, an optional BookingFilter.
        self._open: Callable[..., DataFrame] = location.read
        self._prunable: set[str] = set()
        if isinstance(location, Warehouse):
            self._prunable = location.prunable_tables(codes.return_link_type)

    @cached_property
    def attendants(self) -> DataFrame:
        """``people`` with columns aliased to match sale lines: ``attendant_id``, ``attendant``."""
        return self.people.selectExpr(
            "person_id AS attendant_id", "person_name AS attendant"
        )

    @cached_property
    def fuel_products(self) -> DataFrame:
        """Products in the fuel category or any of its descendants."""
        fuel_categories = get_subtree(self.categories, self.codes.fuel_category_id)
        return self.products.join(fuel_categories, "category_id", "left_semi")

    @cached_property
    def return_links(self) -> DataFrame:
        """Links from ``line_id`` to ``return_line_id``, including duplicates and nulls."""
        links = self.record_links.where(col("link_type") == self.codes.return_link_type)
        return links.selectExpr("source_id AS line_id", "target_id AS return_line_id")

    @cached_property
    def return_link_count(self) -> int:
        """Number of return links, an upper bound on the number of lines with a return."""
        return self.return_links.count()

    def replace(self, **replacements: DataFrame) -> Self:
        """Return a copy with the named tables replaced by the given DataFrames."""
        return self._copy(replacements, lambda name, *_: replacements[name])

    def where(self, **conditions: Column) -> Self:
        """Return a copy with the named tables filtered by the given conditions."""

        def open_filtered(name: str, *booking_filter: BookingFilter) -> DataFrame:
            return self._rows(name, *booking_filter).where(conditions[name])

        return self._copy(conditions, open_filtered, only_fewer_rows=True)

    def transform(self, **transforms: Callable[[DataFrame], DataFrame]) -> Self:
        """Return a copy that applies each named table's transform on first access."""
        return self._copy(
            transforms, lambda name, *_: transforms[name](self._rows(name))
        )

    def pruned_to(self, booking_filter: BookingFilter) -> Self:
        """Return the tables with warehouse partitions pruned by ``booking_filter``.

        Matching lines keep all their stock movements, links and returns, regardless of date.
        Non-matching rows may remain, so jobs must still filter the till sessions themselves.
        """
        if not self._prunable:
            return self
        return self._copy(self._prunable, lambda name: self._rows(name, booking_filter))

    def in_sale_buckets(self, lines: DataFrame) -> DataFrame:
        """Repartition lines to match the warehouse's bucketing, so that a union preserves it."""
        if isinstance(self.location, Warehouse) and "sale_id" in lines.columns:
            return lines.repartition(self.location.layout.sale_buckets, "sale_id")
        return lines

    def booked_in(self, months: Sequence[date] | None) -> Self:
        """Return the tables with till sessions filtered to these dates' months. None keeps all."""
        if months is None:
            return self
        pruned = self.pruned_to(BookingFilter(periods=[(day, day) for day in months]))
        return pruned.where(till_sessions=in_months("business_date", months))

    def with_fixed_fuels(self) -> Self:
        """Return a copy with ``fuel_products`` resolved, so its copies share one tree traversal."""
        tables = self.replace()
        tables.fuel_products = self.fuel_products
        return tables

    def check_schemas(self) -> None:
        """Raise :class:`SchemaError` listing any missing tables or columns and type mismatches."""
        errors = [
            error
            for table in SCHEMAS
            for error in find_schema_errors(table, self.location.stored_schema(table))
        ]
        if errors:
            raise SchemaError("; ".join(errors))

    def _rows(self, name: str, *booking_filter: BookingFilter) -> DataFrame:
        """Open a table, reusing the already opened DataFrame unless a filter is given."""
        return (
            self._open(name, *booking_filter)
            if booking_filter or name not in vars(self)
            else vars(self)[name]
        )

    def _copy(
        self,
        overridden: Collection[str],
        open_overridden: Callable[..., DataFrame],
        only_fewer_rows: bool = False,
    ) -> Self:
        if unknown := [name for name in overridden if name not in SCHEMAS]:
            raise ValueError(f"no such table: {', '.join(unknown)}")

        def open_table(name: str, *booking_filter: BookingFilter) -> DataFrame:
            return (open_overridden if name in overridden else self._rows)(
                name, *booking_filter
            )

        tables = type(self)(self.location, self.codes)
        tables._open = open_table
        # Replacing a table can invalidate partition values derived from it, making pruning unsafe.
        replaced = set() if only_fewer_rows else set(overridden)
        tables._prunable = {
            name
            for name in self._prunable
            if not replaced & get_partition_dependencies(name)
        }
        if "fuel_products" in vars(self) and {"categories", "products"}.isdisjoint(
            overridden
        ):
            tables.fuel_products = self.fuel_products
        return tables


Source = str | os.PathLike | SalesTables


def open_tables(spark: SparkSession, source: Source) -> SalesTables:
    """Resolve a job's ``source`` argument to a :class:`SalesTables` instance."""
    if isinstance(source, SalesTables):
        return source
    return SalesTables(Folder(spark, os.fspath(source)))
