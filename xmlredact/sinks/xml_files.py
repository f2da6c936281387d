"""Writing records as XML with Spark's built-in XML writer.

Records become ``<row_tag>`` elements under a ``<row_tag>s`` root.  Field names
follow the XML conventions of Spark's reader: ``_name`` is an attribute and
``_VALUE`` the text of an element that has attributes.  Names with ``:`` (such as
``_xsi:type``) need ``validateName=false``.  Empty outputs are completed with an
empty root element, so every written file is a well-formed document.
"""

from __future__ import annotations

from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xmlredact.operators.masking import quote
from xmlredact.sinks.joined import write_documents
from xmlredact.sources import fs as xfs

XSI_NAMESPACE = "http://www.w3.org/2001/XMLSchema-instance"

# Table-style names of attribute fields and their XML names.
TABLE_TO_XML_NAMES = {
    "kind": "_kind",
    "currency": "_currency",
    "xsi_type": "_xsi:type",
    "xmlns": "_xmlns",
    "xmlns_xsi": "_xmlns:xsi",
    "value": "_VALUE",
}


def _rename(dtype: T.DataType, names: dict[str, str]) -> T.DataType:
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_rename(dtype.elementType, names), dtype.containsNull)
    if isinstance(dtype, T.StructType):
        return T.StructType(
            [T.StructField(names.get(f.name, f.name), _rename(f.dataType, names), f.nullable) for f in dtype.fields]
        )
    return dtype


def with_xml_names(df: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """Rename fields at every depth (by a cast, no data movement) to XML conventions."""
    names = TABLE_TO_XML_NAMES if names is None else names
    return df.select(
        *[
            F.col(quote(f.name)).cast(_rename(f.dataType, names)).alias(names.get(f.name, f.name))
            for f in df.schema.fields
        ]
    )


def root_declaration(root_tag: str, attributes: dict[str, str] | None) -> str:
    attrs = "".join(f' {k}="{v}"' for k, v in (attributes or {}).items())
    return root_tag + attrs


def empty_document(root_tag: str, attributes: dict[str, str] | None = None) -> bytes:
    head = '<?xml version="1.0" encoding="UTF-8"?>\n'
    return (head + f"<{root_declaration(root_tag, attributes)}></{root_tag}>\n").encode("utf-8")


def _part_files(folder: str) -> list[pafs.FileInfo]:
    fs, p = xfs.resolve(folder)
    infos = fs.get_file_info(pafs.FileSelector(p, recursive=False))
    return [i for i in infos if i.type == pafs.FileType.File and i.base_name.startswith("part-")]


def write_xml(
    df: DataFrame,
    path: str,
    row_tag: str = "pnr",
    root_tag: str | None = None,
    root_attributes: dict[str, str] | None = None,
) -> None:
    """Write ``df`` as XML files in ``path``, replacing earlier output there."""
    root = root_tag or row_tag + "s"
    (
        df.write.mode("overwrite")
        .options(rowTag=row_tag, rootTag=root_declaration(root, root_attributes), validateName="false")
        .xml(path)
    )
    prefix = xfs.prefix_of(path)
    for info in _part_files(path):
        if info.size == 0:
            xfs.write_bytes_atomic(prefix + info.path, empty_document(root, root_attributes))


def record_xml(df: DataFrame, row_tag: str = "pnr", *keep: str) -> DataFrame:
    """One ``xml`` string per row: the record as a ``<row_tag>`` element; ``keep`` columns stay outside of it."""
    rec = F.struct(*[F.col(quote(c)) for c in df.columns if c not in keep])
    return df.select(*map(quote, keep), F.to_xml(rec, {"rowTag": row_tag, "validateName": "false"}).alias("xml"))


def document_frame(root: str, root_attributes: dict[str, str] | None = None) -> tuple[bytes, bytes]:
    """What stands before and after the records of a document."""
    head = f'<?xml version="1.0" encoding="UTF-8"?>\n<{root_declaration(root, root_attributes)}>\n'
    return head.encode("utf-8"), f"</{root}>\n".encode("utf-8")


def in_shards(df: DataFrame, row_tag: str, shards: int = 1, order_by: list | None = None, columns: list[str] | None = None) -> DataFrame:
    """``document``, a shard's number as text, and ``xml`` of every row, with many tasks for each shard.

    Rows stay in their partitions, which are dealt out to the shards.  With ``order_by`` they are
    first put in order over all partitions, and a shard gets neighbouring ones.
    """
    columns = columns or df.columns
    if not columns:  # records without fields: nothing to write
        return df.sparkSession.createDataFrame([], "document string, xml string")
    own = F.spark_partition_id()
    if order_by:
        tasks = max(shards, df.sparkSession.sparkContext.defaultParallelism)
        df = df.repartitionByRange(tasks, *order_by).sortWithinPartitions(*order_by)
        shard = F.floor(own * shards / tasks)
    else:
        df = df.repartition(shards) if shards > 1 and df.rdd.getNumPartitions() < shards else df
        shard = own % shards
    xml = record_xml(df.select(*[F.col(quote(c)) for c in columns]), row_tag)
    return xml.select(shard.cast("string").alias("document"), "xml")


def merge_xml(
    df: DataFrame,
    out_dir: str,
    row_tag: str = "pnr",
    file_name: str = "merged.xml",
    order_by: list | None = None,
    root_attributes: dict[str, str] | None = None,
    columns: list[str] | None = None,
) -> str:
    """Write all rows as one document ``out_dir/file_name`` and return its URI.

    ``columns`` (default: all) are written; other columns may serve ``order_by``.

    Tasks sort and render the records in parallel; one task joins their parts as bytes.  The
    file replaces an earlier one atomically; an empty input gives an empty root element.
    """
    records = in_shards(df, row_tag, order_by=order_by, columns=columns)
    write_documents(records, out_dir, *document_frame(row_tag + "s", root_attributes), plain=lambda _: file_name, always=["0"])
    return xfs.join(xfs.as_uri(out_dir), file_name)
