"""Partition the chain's source tables into one self-contained extract per company."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, inline, lit, struct

from forecourt.operators.hierarchy import build_lineages
from forecourt.operators.lookups import salted_join, split_by_bloom_filter
from forecourt.session import fixed_shuffle_width, session_settings
from forecourt.sources.extract import BUNDLE, OWNER_COLUMN, extract_versions
from forecourt.sources.schemas import SCHEMAS
from forecourt.sources.tables import SalesTables, Source, open_tables
from forecourt.storage.scratch import (
    Output,
    materialize,
    resolve_output_folder,
    workspace,
)
from forecourt.storage.versions import Draft

_LINES_TABLE = "receipt_lines"

# By default, Spark's partition discovery launches one listing task per directory.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def company_extract_publish(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish an extract of the source rows each company's report needs, and return a manifest.

    An extract contains the company, its sessions, receipts and lines, the rows those lines
    reference, the products' units and categories with all ancestors, and the lines' return links
    and returns. ``SalesTables(Extract(spark, output, company_id))`` produces the same report for
    that company as the full tables. All extracts are published atomically as a new version, which
    omits deleted companies. No file is shared between companies.

    The manifest has the row count and the first column's min and max for each company and table.
    """
    tables = open_tables(spark, source)
    versions = extract_versions(resolve_output_folder(spark, output))
    listing_settings = session_settings(
        spark, {_LISTING_PARALLELISM_KEY: str(fixed_shuffle_width(spark))}
    )
    with listing_settings, workspace(spark), versions.next_version() as draft:
        draft.tables.clear()
        upstream = _get_upstream_tables(tables)
        lines = _join_parent_owner(
            tables.receipt_lines, upstream["receipts"], "sale_id"
        )
        lines = _write_rebalanced(
            draft,
            _LINES_TABLE,
            lines.select(*SCHEMAS[_LINES_TABLE].names, OWNER_COLUMN),
        )
        bundle = _write_rebalanced(
            draft,
            BUNDLE,
            _bundle_tables(upstream | _get_referenced_tables(tables, lines)),
        )
    return _build_manifest(lines, bundle)


def _write_rebalanced(draft: Draft, name: str, df: DataFrame) -> DataFrame:
    """Rebalance and write, so small companies get one file and large ones span multiple tasks."""
    return draft.write(name, df.hint("rebalance", OWNER_COLUMN), [OWNER_COLUMN])


def _join_parent_owner(df: DataFrame, parents: DataFrame, join_key: str) -> DataFrame:
    return df.join(parents.select(join_key, OWNER_COLUMN), join_key)


def _get_upstream_tables(tables: SalesTables) -> dict[str, DataFrame]:
    """Return the tables linking companies to their lines, with each row tagged by owner."""
    companies = tables.companies.withColumn(OWNER_COLUMN, col("company_id"))
    sessions = salted_join(
        tables.till_sessions, companies, ["company_id"], "session_id"
    )
    sessions = materialize(
        sessions.select(*SCHEMAS["till_sessions"].names, OWNER_COLUMN)
    )
    receipts = _join_parent_owner(tables.receipts, sessions, "session_id")
    return {"companies": companies, "till_sessions": sessions, "receipts": receipts}


def _get_referenced_tables(
    tables: SalesTables, lines: DataFrame
) -> dict[str, DataFrame]:
    """Return the tables the stored lines reference, with each row once per referencing owner."""

    def get_referenced_rows(
        table: str, referencing_df: DataFrame, foreign_key: str
    ) -> DataFrame:
        primary_key = SCHEMAS[table].names[0]
        keys = referencing_df.select(
            col(foreign_key).alias(primary_key), OWNER_COLUMN
        ).distinct()
        return (
            getattr(tables, table)
            .join(keys, primary_key)
            .select(*SCHEMAS[table].names, OWNER_COLUMN)
        )

    products = materialize(get_referenced_rows("products", lines, "product_id"))
    ancestors = products.join(build_lineages(tables.categories), "category_id")
    ancestors = ancestors.withColumn("ancestor", explode("lineage"))

    links = tables.record_links.where(col("link_type") == tables.codes.return_link_type)
    candidate_lines, _ = split_by_bloom_filter(lines, tables.return_links, "line_id")
    links = links.join(candidate_lines, col("source_id") == col("line_id"))
    links = materialize(links.select(*SCHEMAS["record_links"].names, OWNER_COLUMN))
    return {
        "people": get_referenced_rows("people", lines, "attendant_id"),
        "stock_movements": get_referenced_rows(
            "stock_movements", lines, "stock_movement_id"
        ),
        "products": products,
        "measure_units": get_referenced_rows("measure_units", products, "unit_id"),
        "categories": get_referenced_rows("categories", ancestors, "ancestor"),
        "record_links": links,
        "return_lines": get_referenced_rows("return_lines", links, "target_id"),
    }


def _bundle_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the tables, packing each row into a struct column named after its table."""

    def pack_table(table: str) -> DataFrame:
        columns = {name: lit(None).cast(SCHEMAS[name]) for name in tables}
        columns[table] = struct(*SCHEMAS[table].names)
        return tables[table].select(
            OWNER_COLUMN, *[value.alias(name) for name, value in columns.items()]
        )

    return reduce(DataFrame.union, map(pack_table, tables))


def _build_manifest(lines: DataFrame, bundle: DataFrame) -> DataFrame:
    """Build the manifest, aggregating each table as a column so that empty tables are included."""
    table_names = bundle.drop(OWNER_COLUMN).columns
    ids = bundle.select(
        OWNER_COLUMN,
        *[col(name)[SCHEMAS[name].names[0]].alias(name) for name in table_names],
    )
    line_ids = lines.select(OWNER_COLUMN, col("line_id").alias(_LINES_TABLE))
    aggregations = {"row_count": count, "min_id": F.min, "max_id": F.max}
    entries = [
        struct(
            lit(table).alias("table_name"),
            *[agg_func(table).alias(name) for name, agg_func in aggregations.items()],
        )
        for table in (_LINES_TABLE, *table_names)
    ]
    return (
        ids.unionByName(line_ids, allowMissingColumns=True)
        .groupBy(col(OWNER_COLUMN).alias("company_id"))
        .agg(array(*entries).alias("entries"))
        .select("company_id", inline("entries"))
    )
