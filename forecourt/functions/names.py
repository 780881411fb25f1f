"""Normalization of personal names for matching."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, regexp_replace, trim


def normalize_name(name: Column | str) -> Column:
    """Strip accents from a name, lowercase it, and trim and collapse its whitespace."""

    # Spark has no Unicode normalization. The UDF is nested so it is pickled by value for executors.
    @pandas_udf("string")
    def unaccent_and_lowercase(names: pd.Series) -> pd.Series:
        def strip_accents(text: str) -> str:
            if text.isascii():
                return text
            decomposed = unicodedata.normalize("NFD", text)
            return "".join(
                c for c in decomposed if not unicodedata.category(c).startswith("M")
            )

        return names.map(lambda text: strip_accents(text).lower(), na_action="ignore")

    return trim(regexp_replace(unaccent_and_lowercase(name), r"\s+", " "))
