"""Hand out the masked records that somebody asked for, one archive for each desk."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xmlredact.operators.masking import mask_fields
from xmlredact.plans.staging import materialize
from xmlredact.sinks.joined import write_documents
from xmlredact.sinks.xml_files import XSI_NAMESPACE, document_frame, record_xml
from xmlredact.sources import fs as xfs
from xmlredact.sources.documents import check_documents
from xmlredact.sources.files import list_files
from xmlredact.sources.records import TEXT_SCHEMA, parse_records

#: Requested ids that are broadcast at most; more are joined through a shuffle.
BROADCAST_ROWS = 1_000_000
PREFIX = "desk_"


def archive_of(desk: Column) -> Column:
    """The archive of a desk; what may not stand in a file name is percent-encoded."""
    return F.concat(F.lit(PREFIX), F.url_encode(desk), F.lit(".zip"))


def deliver_records(
    docs: DataFrame, requests: DataFrame, dst: str, work: str, fields: str | Iterable[str], row_tag: str = "pnr", key: str = "PNRid"
) -> dict[str, int]:
    """Write ``dst/desk_<desk>.zip`` for each desk, with the masked records of all bookings it asked for.

    ``requests`` has a ``desk`` and an ``id``, repeats allowed.  A desk gets every record whose
    ``key`` text, read as a whole number, is an id that it asked for, once for each record.  Many
    tasks write each archive's only document together, so a desk may ask for any number of records.

    Malformed documents add no records and are listed in ``quarantine`` in ``work``, a folder for
    this run's intermediate data.  Archives of an earlier run are replaced; one whose desk gets no
    records any more is left with an empty document.  Returns the records of each archive.
    """
    checked = materialize(check_documents(docs), xfs.join(work, "documents"))
    checked.filter(~F.col("well_formed")).select("path").write.mode("overwrite").json(xfs.join(work, "quarantine"))
    records = parse_records(checked, row_tag, TEXT_SCHEMA, checked=True)

    # a record meets one row with all desks that want it, however many there are
    desks = requests.filter("id is not null").groupBy("id").agg(F.collect_set(archive_of(F.col("desk"))).alias("desks"))
    desks = F.broadcast(desks) if desks.count() <= BROADCAST_ROWS else desks
    wanted = records.withColumn("id", F.col(f"record.{key}").try_cast("long")).join(desks, "id")
    # this name holds a slash, which no XML name can, so neither fields nor masks meet it
    masked = mask_fields(wanted.select(F.explode("desks").alias("/desk"), "record.*"), fields)
    xml = record_xml(masked, row_tag, "/desk").withColumnRenamed("/desk", "document").sortWithinPartitions("document")

    xfs.make_dirs(xfs.as_uri(dst))
    earlier = list_files(docs.sparkSession, dst).filter(F.col("name").startswith(PREFIX) & F.col("name").endswith(".zip"))
    frame = document_frame(f"{row_tag}s", {"xmlns:xsi": XSI_NAMESPACE})
    return write_documents(xml, dst, *frame, archive=str, always=[r.name for r in earlier.select("name").collect()])
