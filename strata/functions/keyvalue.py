"""Type-tagged key-value items: ``{"Item": {attr: {TAG: value}}}``.

Tags: ``S`` string, ``N`` number written as text, ``BOOL``, ``NULL``, ``L`` list, ``M`` map.
A line is valid when it parses as JSON (``try_parse_json``); its attributes are then read in
one ``from_json`` pass against a typed schema of the attributes the table uses, so a missing
attribute or a NULL tag simply yields NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tagged scalar inside a map or list element.
TAGGED_SCALAR = "struct<S:string,N:string,BOOL:boolean,NULL:boolean>"


@dataclass(frozen=True)
class Attr:
    """One attribute: its name, how it is tagged and what it becomes.

    ``kind``: ``text`` (S), ``number`` (N, cast to ``dtype``), ``bool`` (BOOL), ``time``
    (S holding ISO-8601 text, read as UTC), ``map`` (M of scalars as text), ``list`` (L of
    scalars as text) or ``records`` (L of M with the string ``fields``).
    """

    name: str
    kind: str
    dtype: str = "string"
    fields: tuple = ()


def _tag_schema(a: Attr) -> str:
    if a.kind in ("text", "time"):
        return "struct<S:string,NULL:boolean>"
    if a.kind == "number":
        return "struct<N:string,NULL:boolean>"
    if a.kind == "bool":
        return "struct<BOOL:boolean,NULL:boolean>"
    if a.kind == "map":
        return f"struct<M:map<string,{TAGGED_SCALAR}>,NULL:boolean>"
    if a.kind == "list":
        return f"struct<L:array<{TAGGED_SCALAR}>,NULL:boolean>"
    if a.kind == "records":
        inner = ",".join(f"`{f}`:struct<S:string>" for f, _ in a.fields)
        return f"struct<L:array<struct<M:struct<{inner}>>>,NULL:boolean>"
    raise ValueError(a.kind)


def item_schema(attrs: tuple[Attr, ...]) -> str:
    """DDL of ``{"Item": {...}}`` holding exactly these attributes."""
    return "struct<Item:struct<" + ",".join(f"`{a.name}`:{_tag_schema(a)}" for a in attrs) + ">>"


def tagged_text(t: Column) -> Column:
    """Inner value of a tagged scalar as text (numbers keep their digits as written)."""
    return F.coalesce(t["S"], t["N"], t["BOOL"].cast("string"))


def value(item: Column, a: Attr) -> Column:
    """The attribute's value from the parsed ``Item`` struct."""
    t = item[a.name]
    if a.kind == "text":
        return t["S"]
    if a.kind == "time":
        return F.try_to_timestamp(t["S"])
    if a.kind == "number":
        return t["N"].try_cast(a.dtype)
    if a.kind == "bool":
        return t["BOOL"]
    if a.kind == "map":
        return F.transform_values(t["M"], lambda _, x: tagged_text(x))
    if a.kind == "list":
        return F.transform(t["L"], tagged_text)
    if a.kind == "records":
        return F.transform(t["L"], lambda e: F.struct(*[e["M"][f]["S"].alias(alias) for f, alias in a.fields]))
    raise ValueError(a.kind)


def is_json(item: Column) -> Column:
    """True when the text is one valid JSON value and nothing else.

    Parsers stop after the first value; inside a list, text after it makes the whole invalid,
    and another value makes a second element.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), item, F.lit("]")))
    return F.try_variant_get(listed, "$[0]", "variant").isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
