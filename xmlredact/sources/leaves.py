"""Leaf values of XML records, as rows, for profiling documents without a schema.

Each well-formed document is walked once by expat inside a task; every leaf of
every record becomes a row ``(position, steps, value, attribute, repeated)``:

* ``steps`` are element names as written from the record down; an attribute is a
  step ``_name`` (prefix kept, e.g. ``_xsi:type``), the text of an element that has
  attributes is ``_VALUE``, and root namespace declarations are ``_xmlns...``;
* ``repeated`` is true when some element on the path has a same-named sibling.

Everything downstream (naming, typing, counting) is Spark aggregation.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame

from xmlredact.sources.batches import slices

#: Text whose leaves a Python worker holds at a time.
_TEXT_BYTES = 1 << 20

LEAF_FIELDS = [
    ("position", pa.int32()),
    ("steps", pa.list_(pa.string())),
    ("value", pa.string()),
    ("attribute", pa.bool_()),
    ("repeated", pa.bool_()),
]


class _Node:
    __slots__ = ("name", "attrs", "kids", "text")

    def __init__(self, name, attrs):
        self.name, self.attrs, self.kids, self.text = name, attrs, [], []


def _tree(text: str) -> _Node | None:
    stack: list[_Node] = []
    root: list[_Node] = []

    def start(name, attrs):
        node = _Node(name, attrs)
        (stack[-1].kids if stack else root).append(node)
        stack.append(node)

    def end(_name):
        stack.pop()

    def chars(data):
        if stack:
            stack[-1].text.append(data)

    p = expat.ParserCreate("utf-8")  # the text is decoded already, whatever it declares
    p.StartElementHandler, p.EndElementHandler, p.CharacterDataHandler = start, end, chars
    p.ordered_attributes = False
    try:
        p.Parse(text.encode("utf-8"), True)
    except expat.ExpatError:
        return None
    return root[0] if root else None


def _walk(node: _Node, prefix: tuple, rep: bool, out: list) -> None:
    for k, v in node.attrs.items():
        out.append((prefix + ("_" + k,), v, True, rep))
    if node.kids:
        seen = Counter(k.name.lower() for k in node.kids)
        for k in node.kids:
            _walk(k, prefix + (k.name,), rep or seen[k.name.lower()] > 1, out)
    elif prefix:
        text = "".join(node.text)
        out.append((prefix + ("_VALUE",) if node.attrs else prefix, text, False, rep))


def record_leaves(text: str | None, row_tag: str) -> list[tuple]:
    """``(position, steps, value, attribute, repeated)`` of every record leaf."""
    root = _tree(text) if text is not None else None
    if root is None:
        return []
    if root.name == row_tag:
        records = [root]
    elif root.name == row_tag + "s":
        records = [k for k in root.kids if k.name == row_tag]
    else:
        records = []
    out = []
    for pos, rec in enumerate(records, start=1):
        leaves: list = []
        _walk(rec, (), False, leaves)
        out.extend((pos, list(steps), value, attr, rep) for steps, value, attr, rep in leaves)
    return out


def document_leaves(docs: DataFrame, row_tag: str = "pnr", carry: tuple[str, ...] = ("path",)) -> DataFrame:
    """One row per record leaf of every well-formed document, with ``carry`` columns."""
    carry = tuple(carry)
    in_schema = docs.select(*carry).schema
    arrow_carry = [(c, pa.string()) for c in carry]
    out_schema = pa.schema(arrow_carry + LEAF_FIELDS)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in in_schema.fields)
    ddl += ", position int, steps array<string>, value string, attribute boolean, repeated boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a text's leaves take many times its own memory
        for batch in slices(batches, "xml", _TEXT_BYTES):
            cols = {n: [] for n in out_schema.names}
            carried = [batch.column(c).to_pylist() for c in carry]
            for i, text in enumerate(batch.column("xml").to_pylist()):
                for pos, steps, value, attr, rep in record_leaves(text, row_tag):
                    for c, vals in zip(carry, carried):
                        cols[c].append(vals[i])
                    cols["position"].append(pos)
                    cols["steps"].append(steps)
                    cols["value"].append(value)
                    cols["attribute"].append(attr)
                    cols["repeated"].append(rep)
            yield pa.RecordBatch.from_pydict(cols, schema=out_schema)

    return docs.select(*carry, "xml").mapInArrow(run, ddl)
