"""Command line: mask a landing folder of ZIP archives.

    python -m xmlredact ROW_TAG FIELDS --landing DIR --output DIR --staging DIR [--shards N]

ROW_TAG is the record element (for example ``pnr``); FIELDS is the comma-separated
mask list.  The session comes from ``SparkSession.builder.getOrCreate()``, so
``spark-submit`` settings apply; a checkpoint directory is required for staging.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from xmlredact.plans.jobs import mask_archives


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="xmlredact", description="Mask fields of zipped XML records.")
    p.add_argument("row_tag", help="record element name, e.g. pnr")
    p.add_argument("fields", help="comma-separated dotted paths to mask")
    p.add_argument("--landing", required=True, help="folder of .zip archives")
    p.add_argument("--output", required=True, help="folder for merged_xml.zip")
    p.add_argument("--staging", required=True, help="folder for extracted (unmasked) data")
    p.add_argument("--shards", type=int, default=1, help="number of output archives")
    args = p.parse_args(argv)
    if not args.row_tag.strip() or not args.fields.strip():
        p.error("row tag and mask list must not be blank")
    spark = SparkSession.builder.appName("xmlredact").getOrCreate()
    result = mask_archives(spark, args.landing, args.output, args.staging, args.row_tag, args.fields, args.shards)
    print(json.dumps({"run_dir": result["run_dir"], "archives": [list(a) for a in result["archives"]]}))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
