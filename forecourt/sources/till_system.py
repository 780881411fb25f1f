"""Reader for the till software's database, which uses Portuguese table and column names."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from forecourt.sources.locations import Database
from forecourt.sources.schemas import SCHEMAS

# Maps declared table names to source names. ``goal_plans`` has no equivalent and keeps its name.
TABLE_NAMES = {
    "receipt_lines": "item_venda_cf",
    "receipts": "venda_cf",
    "till_sessions": "movimento_venda_terminal",
    "stock_movements": "movimento_estoque",
    "record_links": "sis_referencia_registro",
    "return_lines": "item_nfe",
    "people": "pessoa",
    "companies": "sis_empresa",
    "products": "item",
    "categories": "categoria_item",
    "measure_units": "unidade_medida",
}

# Maps declared column names to source names. The source has no ``loaded_at`` or ``returned_at``.
COLUMN_NAMES = {
    "line_id": "id_item_venda_cf",
    "sale_id": "id_venda_cf",
    "product_id": "id_item",
    "attendant_id": "id_atendente",
    "stock_movement_id": "id_movimento_estoque",
    "sold_at": "data_venda",
    "line_cancelled": "cancelado",
    "quantity": "quantidade",
    "gross": "total_bruto",
    "discount_direct": "desconto",
    "discount_auto": "desconto_automatico",
    "discount_prorated": "desconto_rateado",
    "discount_adjustment_prorated": "desconto_ajuste_rateado",
    "discount_auto_prorated": "desconto_automatico_rateado",
    "discount_loyalty_prorated": "desconto_fidelidade_rateado",
    "surcharge_direct": "acrescimo",
    "surcharge_auto": "acrescimo_automatico",
    "surcharge_prorated": "acrescimo_rateado",
    "surcharge_adjustment_prorated": "acrescimo_ajuste_rateado",
    "surcharge_auto_prorated": "acrescimo_automatico_rateado",
    "session_id": "id_movimento_venda_terminal",
    "issued_at": "data_cupom",
    "sale_cancelled": "cancelada",
    "company_id": "id_empresa",
    "business_date": "data_movimento",
    "stock_value": "valor",
    "source_id": "id_chave_registro_a",
    "target_id": "id_chave_registro_b",
    "link_type": "tipo_referencia",
    "return_line_id": "id_item_nfe",
    "returned_quantity": "quantidade",
    "returned_amount": "total_produto",
    "person_id": "id_pessoa",
    "person_name": "nome",
    "company_name": "nome",
    "product_code": "codigo",
    "product_name": "denominacao",
    "category_id": "id_categoria_item",
    "unit_id": "id_unidade_medida",
    "parent_id": "id_categoria_item_pai",
    "category_name": "denominacao",
    "unit": "sigla",
}


@dataclass(frozen=True)
class TillDatabase(Database):
    """The till software's database, mirrored in the catalog or accessed via a JDBC catalog."""

    def _stored_name(self, table: str) -> str:
        return super()._stored_name(TABLE_NAMES.get(table, table))

    def _renamed(self, source_df: DataFrame, table: str) -> DataFrame:
        if table not in TABLE_NAMES:
            return source_df
        columns = []
        for field in SCHEMAS[table]:
            if field.name not in COLUMN_NAMES:
                columns.append(lit(None).cast(field.dataType).alias(field.name))
            elif COLUMN_NAMES[field.name] in source_df.columns:
                columns.append(col(COLUMN_NAMES[field.name]).alias(field.name))
        return source_df.select(columns)
