"""Inclusion dependencies: columns whose values all occur in another column."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMA = "from_table string, from_column string, to_table string, to_column string, n_values bigint, to_unique boolean"


def inclusion_dependencies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Pairs of columns of one type in ``tables`` of which the first draws all its values from the second.

    ``n_values`` counts the distinct values of the first column.  ``to_unique``
    tells whether each value of the second stands on one distinct row of its
    table, so that it could be the target of a foreign key.  NULLs don't count,
    and a column of NULLs is in no pair as the first.  Columns of arrays, maps
    and structs are left out.

    Every value is looked at once: it is grouped with the set of columns that
    hold it, and equal sets are counted.  The driver receives the distinct sets
    with their counts, and no two columns are joined.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [(t, f.name, f.dataType) for t, df in tables.items() for f in df.schema.fields]
    columns = [c for c in columns if not isinstance(c[2], (T.ArrayType, T.MapType, T.StructType))]
    by_type = defaultdict(lambda: defaultdict(list))
    for i, (t, name, kind) in enumerate(columns):
        by_type[kind.simpleString()][t].append((i, name))

    held = []
    for of_tables in by_type.values():
        parts = []
        for t, listed in of_tables.items():
            cells = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), F.col(f"`{name}`").alias("value")) for i, name in listed]))
            parts.append(tables[t].select(cells.alias("cell")).select("cell.*").where("value is not null").distinct())
        values = reduce(DataFrame.unionByName, parts).groupBy("value").agg(F.array_sort(F.collect_list("column")).alias("columns"))
        held.append(values.groupBy("columns").agg(F.count(F.lit(1)).alias("n")))
    single, both = Counter(), Counter()
    for row in reduce(DataFrame.unionByName, held).collect() if held else []:
        for a in row["columns"]:
            single[a] += row["n"]
            both.update({(a, b): row["n"] for b in row["columns"] if a != b})

    filled = {}
    for t, df in tables.items():
        names = [name for of, name, _ in columns if of == t]
        rows = df.distinct().agg(*[F.count(f"`{name}`").alias(f"n{i}") for i, name in enumerate(names)]).first() if names else []
        filled |= {(t, name): rows[i] for i, name in enumerate(names)}
    found = []
    for (a, b), n in sorted(both.items()):
        if n == single[a]:
            to = columns[b][:2]
            found.append((*columns[a][:2], *to, n, filled[to] == single[b]))
    # A column without values holds those of no other, so it is in no pair.
    return spark.createDataFrame(found, SCHEMA)
