"""Redact sensitive fields in large collections of zipped XML booking records.

The package is a set of Spark jobs and DataFrame operators:

* ``sources``   list landing folders, open ZIP archives inside tasks, read XML
                documents and parse their records with Spark's XML functions;
* ``functions`` column expressions: the character mask, key and file-name parsing;
* ``operators`` masking of nested fields at any depth and the booking reports;
* ``sinks``     XML, merged XML, ZIP and table writers that publish atomically;
* ``plans``     the end-to-end jobs (mask a folder, mask a landing folder of ZIPs,
                look records up by key, run a batch of masking requests);
* ``streaming`` the same jobs as Structured Streaming queries.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's code with each task, so Python workers need no installed copy.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
