"""Star schema for BI tools: four dimension tables and the order facts that refer to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.joins import fits_broadcast
from orderlens.session import materialize
from orderlens.sources.catalog import replace_table

#: Dimension and its fact columns; the first one tells its members apart.
DIMENSIONS = {"date": ["order_date", "year", "month"], "category": ["category"], "region": ["region"], "segment": ["customer_segment"]}
MEASURES = ["price", "quantity", "total_value"]


def _with_dimension(facts: DataFrame, members: DataFrame, condition) -> DataFrame:
    # A dimension of unusual size is joined by a shuffle instead.
    return facts.join(F.broadcast(members) if fits_broadcast(members) else members, condition, "left")


def dimension_members(fact: DataFrame) -> dict[str, DataFrame]:
    """The distinct values of every dimension, from one pass over the fact."""
    columns = [c for about in DIMENSIONS.values() for c in about]
    found = materialize(fact.groupingSets(list(DIMENSIONS.values()), *columns).agg(F.grouping_id().alias("left_out")))
    # Spark numbers a grouping by the columns that it leaves out, one bit each.
    left_out = {name: int("".join("01"[c not in about] for c in columns), 2) for name, about in DIMENSIONS.items()}
    return {name: found.where(F.col("left_out") == left_out[name]).select(*about) for name, about in DIMENSIONS.items()}


def build_star_schema(fact: DataFrame) -> DataFrame:
    """Replace ``dim_date``, ``dim_category``, ``dim_region``, ``dim_segment`` and ``fact_orders``.

    A dimension has one row per distinct value as stored, null included, so spellings stay
    apart.  Keys are unique and never null; a rebuild may number them anew.  Returns the
    stored facts joined to their dimensions, one row per fact row.
    """
    fact = fact.withColumn("order_date", F.col("order_date").cast("string"))
    facts, dims = fact, {}
    for name, members in dimension_members(fact).items():
        column = DIMENSIONS[name][0]
        dims[name] = replace_table(members.select(F.monotonically_increasing_id().alias(f"{name}_key"), "*"), f"dim_{name}")
        keys = dims[name].select(f"{name}_key", F.col(column).alias(f"{name}_member"))
        facts = _with_dimension(facts, keys, F.col(column).eqNullSafe(F.col(f"{name}_member")))
    stored = replace_table(facts.select("order_id", *(f"{name}_key" for name in DIMENSIONS), *MEASURES), "fact_orders")
    for name, dim in dims.items():
        stored = _with_dimension(stored, dim.withColumnRenamed(f"{name}_key", f"{name}_member"), F.col(f"{name}_key") == F.col(f"{name}_member"))
    return stored.select("order_id", *(f"{name}_key" for name in DIMENSIONS), "order_date", "year", "month", "category", "region",
                         "customer_segment", *MEASURES)
