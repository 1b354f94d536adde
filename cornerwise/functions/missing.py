"""Normalize missing values to null. Scraped data also uses NaN and empty strings, which aggregates don't skip."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from cornerwise.schemas import quoted


def number_sql(name: str) -> str:
    """Return a SQL expression that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(double({quoted(name)}), NULL)"


def normalize_nulls(
    df: DataFrame, keep: Collection[str] = (), empty_texts: bool = True
) -> DataFrame:
    """Replace NaN and, if `empty_texts`, empty strings with null in all columns except `keep`."""

    def normalize_column(name: str, dtype: str) -> str:
        column = quoted(name)
        if name not in keep and dtype == "double":
            return f"{number_sql(name)} AS {column}"
        if name not in keep and dtype == "string" and empty_texts:
            return f"IF({column} = '', NULL, {column}) AS {column}"
        return column

    return df.selectExpr(*(normalize_column(name, dtype) for name, dtype in df.dtypes))
