"""Small sets of masked records for test systems."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xmlredact.operators.examples import example_records, record_traits
from xmlredact.operators.masking import mask_fields
from xmlredact.plans.jobs import ROOT_ATTRIBUTES
from xmlredact.plans.staging import materialize
from xmlredact.sinks.xml_files import empty_document, merge_xml
from xmlredact.sources import fs as xfs
from xmlredact.sources.documents import check_documents
from xmlredact.sources.records import infer_schema, parse_records


def masked_examples(docs: DataFrame, output: str, staging: str, fields: str | Iterable[str], row_tag: str = "pnr") -> DataFrame:
    """Write few records of ``docs`` (``path``, ``xml``), masked, as ``output/merged.xml``.

    Any two structural traits that occur together in a record do so in one of them: that an element
    is absent, empty, filled or repeated.  Malformed documents are listed in ``quarantine`` below
    ``staging``.  Returns ``rank``, ``path``, ``position`` and ``new_pairs`` of the records taken.
    """
    traits = materialize(record_traits(docs, row_tag), xfs.join(staging, "traits"))
    traits.filter("position is null").select("path").write.mode("overwrite").json(xfs.join(staging, "quarantine"))
    spark = docs.sparkSession
    taken = spark.createDataFrame(example_records(traits), "rank int, path string, position int, new_pairs long")
    chosen = check_documents(docs.join(F.broadcast(taken.select("path").distinct()), "path", "left_semi").select("path", "xml"))
    chosen = materialize(chosen, xfs.join(staging, "documents"))
    schema = infer_schema(chosen, row_tag)
    if not schema.fields:
        xfs.write_bytes_atomic(xfs.join(xfs.as_uri(output), "merged.xml"), empty_document(row_tag + "s", ROOT_ATTRIBUTES))
    else:
        found = parse_records(chosen, row_tag, schema, checked=True).join(taken, ["path", "position"], "left_semi")
        merge_xml(mask_fields(found.select("record.*"), fields), output, row_tag, root_attributes=ROOT_ATTRIBUTES)
    return taken
