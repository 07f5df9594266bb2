"""Writers for report tables: CSV with JSON-encoded lists, and GraphML documents.

GraphML is one XML document. It is written as range-ordered part files whose concatenation
in file-name order is the document, so no task ever holds the whole graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

GRAPHML_NS = "http://graphml.graphdrawing.org/xmlns"
# Vertex attribute keys written to GraphML: (key id, attribute name, type).
NODE_KEYS: tuple[tuple[str, str], ...] = (("d0", "name"), ("d1", "genres"), ("d2", "label"), ("d3", "artist_name"))
ENTITIES = (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;"), ("\n", "&#10;"), ("\r", "&#13;"), ("\t", "&#9;"))
EDGE_KEYS: tuple[tuple[str, str], ...] = (("d4", "weight"),)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV folder with a header; list columns become JSON arrays; white space kept.

    ``mode="overwrite"`` replaces earlier output at ``path``.
    """
    cols = [F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name)
            for f in df.schema.fields]
    (df.select(*cols).write.mode(mode)
       .option("header", True).option("escape", '"').option("quoteAll", False)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_csv_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv`, all text, white space kept.

    An empty string is written in quotes and a null without; the null mark keeps them apart.
    """
    return (spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True)
            .option("nullValue", "\u0000").option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def _esc(c: F.Column) -> F.Column:
    """XML-escape text for element content and attribute values, line breaks included."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for char, entity in ENTITIES:
        out = F.replace(out, F.lit(char), F.lit(entity))
    # Characters XML 1.0 cannot carry at all are dropped.
    return F.regexp_replace(out, r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]", "")


def _unesc(c: F.Column) -> F.Column:
    for char, entity in ENTITIES:
        c = F.replace(c, F.lit(entity), F.lit(char))
    return F.replace(c, F.lit("&amp;"), F.lit("&"))


def graphml_lines(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Document lines with an ordering key ``(section, key)``.

    ``vertices(id, name, genres, label, artist_name)``; ``edges(source, target, weight)``.
    """
    spark = vertices.sparkSession
    head = [
        '<?xml version="1.0" encoding="UTF-8"?>',
        f'<graphml xmlns="{GRAPHML_NS}" xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance" '
        f'xsi:schemaLocation="{GRAPHML_NS} {GRAPHML_NS}/1.0/graphml.xsd">',
        *[f'<key id="{k}" for="node" attr.name="{n}" attr.type="string"/>' for k, n in NODE_KEYS],
        *[f'<key id="{k}" for="edge" attr.name="{n}" attr.type="long"/>' for k, n in EDGE_KEYS],
        '<graph edgedefault="undirected">',
    ]
    tail = ["</graph>", "</graphml>"]
    fixed = spark.createDataFrame(
        [(0, f"{i:06d}", line) for i, line in enumerate(head)] + [(3, f"{i:06d}", line) for i, line in enumerate(tail)],
        "section int, key string, line string",
    )
    data = [F.concat(F.lit(f'<data key="{k}">'), _esc(F.coalesce(F.col(n).cast("string"), F.lit(""))), F.lit("</data>"))
            for k, n in NODE_KEYS]
    nodes = vertices.select(
        F.lit(1).alias("section"), F.col("id").alias("key"),
        F.concat(F.lit('<node id="'), _esc(F.col("id")), F.lit('">'), *data, F.lit("</node>")).alias("line"),
    )
    ek, _ = EDGE_KEYS[0]
    edge_lines = edges.select(
        F.lit(2).alias("section"), F.concat_ws("\u0000", "source", "target").alias("key"),
        F.concat(F.lit('<edge source="'), _esc(F.col("source")), F.lit('" target="'), _esc(F.col("target")),
                 F.lit(f'"><data key="{ek}">'), F.col("weight").cast("string"), F.lit("</data></edge>")).alias("line"),
    )
    return fixed.unionByName(nodes).unionByName(edge_lines)


def write_graphml(vertices: DataFrame, edges: DataFrame, path: str, mode: str = "errorifexists",
                  parts: int | None = None) -> None:
    lines, order = graphml_lines(vertices, edges), ("section", "key")
    spread = lines.repartitionByRange(parts, *order) if parts else lines.repartitionByRange(*order)
    ordered = spread.sortWithinPartitions(*order)
    ordered.select("line").write.mode(mode).option("lineSep", "\n").text(path)


def read_graphml_elements(spark: SparkSession, path: str) -> DataFrame:
    """Node and edge elements of a GraphML folder written by :func:`write_graphml`.

    The writer puts each element on a line of its own, so lines are read independently.
    """
    lines = spark.read.text(path)

    def attribute(name: str) -> F.Column:
        return _unesc(F.regexp_extract("value", f' {name}="([^"]*)"', 1))

    def data(key: str) -> F.Column:
        return _unesc(F.regexp_extract("value", f'<data key="{key}">([^<]*)</data>', 1))

    none = F.lit(None).cast("string")
    nodes = lines.filter(F.col("value").startswith("<node ")).select(
        F.lit("node").alias("element"), attribute("id").alias("id"), none.alias("source"), none.alias("target"),
        *[data(k).alias(n) for k, n in NODE_KEYS], F.lit(None).cast("long").alias("weight"),
    )
    ek, _ = EDGE_KEYS[0]
    edges = lines.filter(F.col("value").startswith("<edge ")).select(
        F.lit("edge").alias("element"), none.alias("id"), attribute("source").alias("source"),
        attribute("target").alias("target"), *[none.alias(n) for _, n in NODE_KEYS],
        data(ek).cast("long").alias("weight"),
    )
    return nodes.unionByName(edges)
