"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from itertools import product

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu", "ne", "sha"],
    "ul": ["ul", "örd", "pf", "zwi", "ge", "lich"],
    "ру": ["ру", "ко", "жи", "ва", "сть", "ле"],
}
VOCABULARY = {
    lang: [
        "".join(parts)
        for length in (1, 2, 3)
        for parts in product(syllables, repeat=length)
    ]
    for lang, syllables in SYLLABLES.items()
}


def table(spark, ddl: str, rows, num_partitions: int = 3):
    schema = StructType.fromDDL(ddl)
    data = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(data, schema).coalesce(num_partitions)


def make_texts_df(spark, rows, num_partitions: int = 3):
    return table(spark, "doc_id long, text string", rows, num_partitions)


def with_conflicting_columns(df, *column_names: str):
    """Add dummy columns to ``df`` whose names collide with an operator's internal or output columns."""
    return df.withColumns({name: lit("clash") for name in column_names})


def words(draw: random.Random, count: int, lang: str = "ka") -> list[str]:
    return draw.choices(VOCABULARY[lang], k=count)


def prose(draw: random.Random, count: int, lang: str = "ka") -> str:
    """Generate ``count`` random words, grouped into sentences of eight."""
    tokens = words(draw, count, lang)
    return " ".join(
        f"{' '.join(tokens[start : start + 8]).capitalize()}."
        for start in range(0, count, 8)
    )


def collect_by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
