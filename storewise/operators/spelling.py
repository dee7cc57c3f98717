"""Values of text columns that differ only in case or in white space around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from storewise.functions.expressions import col

#: White space as Unicode defines it, at either end of a text.
OUTER_SPACE = r"(?U)\A\s+|\s+\z"


def plain_value(c: str | Column) -> Column:
    """A text in lower case without white space around it; inner white space and accents stay."""
    return F.lower(F.regexp_replace(col(c), OUTER_SPACE, ""))


def spelling_map(df: DataFrame) -> DataFrame:
    """One row per text column and spelling of values that occur in several: the preferred spelling and the rows with this one.

    The spelling with the most rows is preferred, then the smallest. Nulls are
    left out; an empty text is a spelling. Rows are counted per exact spelling
    first, so only distinct ones are compared.
    """
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in texts])
    counted = df.select(F.inline(values)).where("spelling IS NOT NULL").groupBy("column_name", "spelling").agg(F.count("*").alias("n_rows"))
    same = Window.partitionBy("column_name", plain_value("spelling"))
    best = F.min(F.struct((-F.col("n_rows")).alias("order"), "spelling")).over(same)
    found = counted.withColumns({"preferred": best["spelling"], "_spellings": F.count("*").over(same)})
    return found.where("_spellings > 1").select("column_name", "spelling", "preferred", "n_rows")
