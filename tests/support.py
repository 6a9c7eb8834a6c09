"""Test helpers for building small graphs and collecting results."""

import re
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from triplemill import Graph, settings
from triplemill.namespaces import EXAMPLE_PREFIXES, expand
from triplemill.plans.specifications import with_relations
from triplemill.sources.tables import SCHEMAS

PREFIXES = {**EXAMPLE_PREFIXES, "": "http://test.example/"}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]|\\.)*"\S*|\S+')


def term(name):
    """Expand a prefixed name, or a literal with an optional prefixed datatype, to its stored form."""
    text, separator, datatype = name.rpartition('"^^')
    return (
        text + separator + expand(datatype, PREFIXES)
        if separator and '"' not in datatype
        else expand(name, PREFIXES)
    )


def parse_triples(text):
    """Parse triples from lines containing a subject, a predicate and one or more objects."""
    lines = (
        [term(token) for token in _TOKEN_PATTERN.findall(line)]
        for line in text.split("\n")
    )
    return [(line[0], line[1], value) for line in lines for value in line[2:]]


def create_arrow_table(rows, schema):
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(", "))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark, rows, schema="s string, p string, o string"):
    return spark.createDataFrame(create_arrow_table(rows, schema))


def create_graph(spark, text):
    return Graph(create_df(spark, parse_triples(text)), PREFIXES)


def write_tables(data_dir, **rows_by_table):
    """Write all input tables to ``data_dir`` as Parquet. Unspecified tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), schema),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def collect_tuples(table):
    """Collect the rows of a DataFrame or Arrow table as a list of tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(rows):
    return Counter(collect_tuples(rows) if hasattr(rows, "schema") else iter(rows))


def read_table_rows(data_dir, table_name, columns=None):
    return collect_tuples(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=columns)
    )


def read_asserted_triples(data_dir, table_name="triples"):
    return set(read_table_rows(data_dir, table_name, ["s", "p", "o"]))


def count_ignoring_blank_labels(rows):
    """Deduplicate rows, strip blank node labels, and return each resulting row with its count appended."""
    counts = Counter(
        tuple("_:" if value.startswith("_:") else value for value in row)
        for row in set(rows)
    )
    return Counter((*row, n) for row, n in counts.items())


def group_by_key(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def run_sql(data_dir, query, **overrides):
    """Run a DuckDB query over the tables in ``data_dir``, substituting any Arrow tables given in ``overrides``."""
    with duckdb.connect() as conn:
        conn.sql("SET timezone = 'UTC'")
        for name in SCHEMAS:
            conn.register(
                name,
                (
                    overrides[name]
                    if name in overrides
                    else pq.read_table(f"{data_dir}/{name}.parquet")
                ),
            )
        return conn.sql(query).to_arrow_table()


def query_shared_relations(data_dir, query):
    """Run a query over the relations shared by the SQL specifications and return its rows."""
    return collect_tuples(run_sql(data_dir, with_relations(query)))


def to_triple_table(triples):
    return create_arrow_table(triples, SCHEMAS["triples"])


def create_isolated_session(spark, options):
    """Create a separate Spark session so that ``options`` do not leak into other tests."""
    session = spark.newSession()
    for key, value in options.items():
        session.conf.set(key, value)
    return session


def create_large_input_session(spark):
    """Create a session that forces large-input code paths: no broadcasts, and every group is treated as skewed."""
    options = {
        settings.BROADCAST_BYTES: "-1",
        settings.TILE_ROWS: "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    return create_isolated_session(spark, options)


def run_concurrently(func, cases):
    """Run ``func`` on each case in a thread pool, as small Spark jobs mostly wait. Return completed futures by case."""
    with ThreadPoolExecutor(5) as pool:
        return {case: pool.submit(func, case) for case in cases}
