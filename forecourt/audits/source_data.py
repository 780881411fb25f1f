"""Data quality checks to run on the source tables before a report."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_and,
    col,
    count,
    count_if,
    isnull,
    lit,
    unix_date,
    when,
)
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StructField,
    TimestampNTZType,
)

from forecourt.functions.amounts import sum_or_zero
from forecourt.functions.clock import seconds_between, interval_since_epoch
from forecourt.operators.quantiles import cumulative_histogram, is_quantile
from forecourt.sales.lines import station_lines
from forecourt.sources.schemas import SCHEMAS
from forecourt.sources.tables import SalesTables, Source, open_tables

# Maps each foreign key column to the table it references.
FOREIGN_KEYS = {
    "receipt_lines.sale_id": "receipts",
    "receipt_lines.product_id": "products",
    "receipt_lines.attendant_id": "people",
    "receipt_lines.stock_movement_id": "stock_movements",
    "receipts.session_id": "till_sessions",
    "till_sessions.company_id": "companies",
    "products.category_id": "categories",
    "products.unit_id": "measure_units",
    "categories.parent_id": "categories",
    "goal_plans.company_id": "companies",
    "record_links.source_id": "receipt_lines",
    "record_links.target_id": "return_lines",
}

_SECONDS_PER_DAY = 86_400


def source_table_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact row, null and distinct counts for every column of every table.

    Schemas are validated first, raising ``SchemaError`` if a table or column is missing or has the
    wrong type. Each column is then read once, and all tables are unpivoted and aggregated together.
    """
    tables = open_tables(spark, source)
    tables.check_schemas()
    columns = [(table, field) for table, schema in SCHEMAS.items() for field in schema]
    integer_columns = defaultdict(dict)
    string_columns = defaultdict(dict)
    for index, (table, field) in enumerate(columns):
        as_integer = _cast_to_integer(field)
        if as_integer is None:
            string_columns[table][index] = col(field.name).cast("string")
        else:
            integer_columns[table][index] = as_integer.cast("bigint")

    def profile_columns(unpivoted: DataFrame) -> DataFrame:
        value_counts = unpivoted.groupBy("index", "value").count()
        return value_counts.groupBy("index").agg(
            F.sum("count").alias("row_count"),
            sum_or_zero(when(isnull("value"), col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
        )

    profiles = profile_columns(_unpivot_columns(tables, integer_columns)).union(
        profile_columns(_unpivot_columns(tables, string_columns))
    )
    return _attach_labels(
        profiles,
        table_name=[table for table, _ in columns],
        column_name=[field.name for _, field in columns],
    )


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphaned references for each foreign key.

    Only return links are checked in ``record_links``. Foreign and primary keys are matched in one
    aggregation instead of twelve joins, which also pre-aggregates hot keys before the shuffle.
    """
    tables = open_tables(spark, source)
    tables = tables.replace(
        record_links=tables.return_links.toDF("source_id", "target_id")
    )
    fk_columns = defaultdict(dict)
    pk_columns = defaultdict(dict)
    for index, (foreign_key, referenced_table) in enumerate(FOREIGN_KEYS.items()):
        table, column = foreign_key.split(".")
        fk_columns[table][index] = col(column)
        pk_columns[referenced_table][index] = col(SCHEMAS[referenced_table].names[0])

    is_orphan = col("value").isNotNull() & col("unknown")
    reference_counts = (
        _unpivot_columns(tables, fk_columns)
        .withColumn("refers", lit(True))
        .union(_unpivot_columns(tables, pk_columns).withColumn("refers", lit(False)))
        .groupBy("index", "value")
        .agg(count_if("refers").alias("uses"), bool_and("refers").alias("unknown"))
        .groupBy("index")
        .agg(
            F.sum("uses").alias("checked_rows"),
            sum_or_zero(when(isnull("value"), col("uses"))).alias("null_rows"),
            sum_or_zero(when(is_orphan, col("uses"))).alias("orphan_rows"),
            count_if(is_orphan).alias("missing_ids"),
        )
    )
    return _attach_labels(reference_counts, reference=list(FOREIGN_KEYS))


def late_arrival_profile(
    spark: SparkSession, source: Source, late_after_seconds: int = _SECONDS_PER_DAY
) -> DataFrame:
    """Profile the ingestion delay of each company's lines in seconds, with exact percentiles."""
    delay = col("delay")
    lines = station_lines(open_tables(spark, source))
    lines = lines.withColumn("delay", seconds_between(col("sold_at"), col("loaded_at")))

    def count_lines_if(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("rows_at")))

    histogram = cumulative_histogram(lines, ["company_id"], "delay")
    return histogram.groupBy("company_id").agg(
        F.sum("rows_at").alias("line_count"),
        count_lines_if(delay > late_after_seconds).alias("late_lines"),
        count_lines_if(delay < 0).alias("early_lines"),
        F.max(when(is_quantile(Fraction(1, 2)), delay)).alias("median_delay"),
        F.max(when(is_quantile(Fraction(99, 100)), delay)).alias("p99_delay"),
        F.max(delay).alias("max_delay"),
    )


def _cast_to_integer(field: StructField) -> Column | None:
    """Encode a column losslessly as integer values, or return None if its type is unsupported."""
    match field.dataType:
        case IntegralType():
            return col(field.name)
        case DecimalType(scale=scale):
            return col(field.name) * 10**scale
        case DateType():
            return unix_date(field.name)
        case TimestampNTZType():
            return interval_since_epoch(field.name).cast("decimal(19,6)") * 10**6
    return None


def _unpivot_columns(
    tables: SalesTables, columns_by_table: Mapping[str, Mapping[int, Column]]
) -> DataFrame:
    """Unpivot the given columns of each table to ``index`` and ``value`` rows, and union them."""
    unpivoted_tables = []
    for table, columns in columns_by_table.items():
        wide_table = getattr(tables, table).select(
            [columns[i].alias(str(i)) for i in columns]
        )
        unpivoted_tables.append(wide_table.unpivot([], None, "index", "value"))
    return reduce(DataFrame.union, unpivoted_tables).withColumn(
        "index", col("index").cast("int")
    )


def _attach_labels(counts: DataFrame, **labels: Sequence[str]) -> DataFrame:
    """Replace ``index`` with the labels at that position, filling missing counts with zero."""
    zipped = arrays_zip(
        *[lit(list(values)).alias(name) for name, values in labels.items()]
    )
    label_lookup = counts.sparkSession.tvf.posexplode(zipped).selectExpr(
        "pos AS index", "col.*"
    )
    return label_lookup.join(counts, "index", "left").drop("index").fillna(0)
