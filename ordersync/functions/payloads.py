"""JSON payload columns: validation, field extraction and the nested order total.

Each payload is parsed once into a ``VARIANT`` and every field is read from the
binary value, instead of re-parsing the text once per path.  Everything is a
built-in expression, so the work stays in the JVM with no Python evaluation.

Extraction rules shared by all fields:

* paths are case-sensitive (``CityDetails`` is not ``cityDetails``);
* strings come back exactly as written, nested objects and arrays as JSON text, and
  numbers as JSON text (in the payload's own spelling from ``number_as_written``);
* NULL, empty, truncated or otherwise invalid text, a document whose top level
  is not an object, a missing path and JSON ``null`` all give NULL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marker appended after the payload before parsing.  The parser stops at the
# end of the first complete value, so text with trailing characters would
# otherwise pass; with the marker as a second array element, a document is
# valid only when the array holds exactly the payload and the marker.
_END_MARKER = "#end-of-payload#"

_JSON_SPACE_THEN_BRACE = r"^[ \t\r\n]*\{"
_DECIMAL_TEXT = r"^[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*$"
_NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json_object(text: Column | str) -> Column:
    """VARIANT of ``text`` when it is one complete JSON document with an object at the top, else NULL."""
    text = _col(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARKER}"]')))
    complete = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARKER)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    is_object = text.rlike(_JSON_SPACE_THEN_BRACE)
    return F.when(complete & is_object, F.try_variant_get(wrapped, "$[0]", "variant"))


def payload_problem(text: Column | str) -> Column:
    """Why a payload cannot be used: ``'null'``, ``'empty'``, ``'invalid'``, or NULL when it is valid."""
    text = _col(text)
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(F.trim(text, F.lit(" \t\r\n")) == F.lit(""), F.lit("empty"))
        .when(parse_json_object(text).isNull() & ~_is_object_with_repeated_keys(text), F.lit("invalid"))
    )


def _is_object_with_repeated_keys(text: Column) -> Column:
    """True for text that is valid JSON although ``parse_json_object`` refuses it for a repeated key."""
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_END_MARKER}"]'))
    parts = F.from_json(wrapped, "array<string>", {"allowSingleQuotes": "false"})
    complete = (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == F.lit(_END_MARKER))
    return F.coalesce(complete & text.rlike(_JSON_SPACE_THEN_BRACE), F.lit(False))


def json_text(doc: Column, path: str) -> Column:
    """Text of the value at ``path`` of a parsed document (see the module rules)."""
    return F.try_variant_get(doc, path, "string")


def number_as_written(value: Column, doc: Column, path: str, text: Column | str) -> Column:
    """A column of ``json_text`` with numbers spelled as the payload ``text`` spells them, such as ``7.0``, ``1e3`` or ``1.50``.

    A parsed number has lost its spelling. It is looked up in the text, among the numbers of
    members with the path's last name, as the one of equal value; whole numbers without a
    fraction or exponent need no search.
    """
    kind = F.schema_of_variant(F.try_variant_get(doc, path, "variant"))
    respelled = (kind == "DOUBLE") | (kind == "FLOAT") | kind.startswith("DECIMAL")
    name = path.rsplit(".", 1)[1]
    numbers = F.regexp_extract_all(_col(text), F.lit(rf'"{name}"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'), F.lit(1))
    spelled = F.get(F.filter(numbers, lambda n: n.cast("double") == value.cast("double")), F.lit(0))
    # Digits and signs sort before the colon, so most strings are passed on after one comparison.
    return F.when((value < ":") & respelled, F.coalesce(spelled, value)).otherwise(value)


def json_float(doc: Column, path: str) -> Column:
    """The value at ``path`` as a 32-bit float.

    A JSON number converts; so does a string holding a decimal number
    (``"249.5"``).  Other strings (``"NA"``), booleans, ``null`` and a missing
    path give NULL.
    """
    text = json_text(doc, path)
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("float"))


def json_subtree(doc: Column, path: str) -> Column:
    """The value at ``path`` as JSON text (objects and arrays included)."""
    value = F.try_variant_get(doc, path, "variant")
    return F.when(~F.is_variant_null(value), F.to_json(value))


def with_json_fields(
    df: DataFrame,
    json_col: str,
    fields: Mapping[str, str],
    float_fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append one string column per ``{name: path}`` (and float columns per ``float_fields``).

    The payload is parsed once into a helper column that is dropped again.
    """
    doc_col = "__payload_doc"
    doc = F.col(doc_col)
    cols = {name: json_text(doc, path) for name, path in fields.items()}
    for name, path in (float_fields or {}).items():
        cols[name] = json_float(doc, path)
    return df.withColumn(doc_col, parse_json_object(json_col)).withColumns(cols).drop(doc_col)


def _is_json_number(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return kind.isin(*_NUMERIC_VARIANT_TYPES) | kind.startswith("DECIMAL")


def _container_count(text: Column) -> Column:
    """Number of ``{`` and ``[`` characters: a bound on the nesting depth of the document."""
    return F.length(text) - F.length(F.translate(text, "{[", ""))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Higher-order functions are not shared as common subexpressions, so a
    value used twice would be computed twice; binding it as the lambda
    variable of a one-element ``transform`` computes it once.
    """
    return F.transform(F.array(value), body)[0]


def find_members(doc: Column, start_path: str, name: str, depth_bound: Column) -> Column:
    """All values of members called ``name`` at any depth below ``start_path``.

    The search walks the document breadth first: each round replaces the
    frontier of nodes with their children (object member values and array
    elements) and collects the values of members called ``name``.  A found
    value is itself searched, so a ``bill`` inside a ``bill`` is found too.
    ``depth_bound`` rounds are enough when it bounds the nesting depth;
    rounds after the frontier empties pass the result through.
    """
    start = F.try_variant_get(doc, start_path, "variant")
    no_nodes = F.array().cast("array<variant>")

    def classify(node: Column) -> Column:
        def by_kind(obj: Column) -> Column:
            arr = F.when(obj.isNull(), F.try_variant_get(node, "$", "array<variant>"))
            return F.struct(obj.alias("obj"), arr.alias("arr"))

        return _let(F.try_variant_get(node, "$", "map<string,variant>"), by_kind)

    def step(acc: Column, _round: Column) -> Column:
        def expand(nodes: Column) -> Column:
            children = F.flatten(
                F.transform(nodes, lambda n: F.coalesce(F.map_values(n["obj"]), n["arr"], no_nodes))
            )
            named = F.flatten(
                F.transform(
                    nodes,
                    lambda n: F.coalesce(F.map_values(F.map_filter(n["obj"], lambda k, v: k == F.lit(name))), no_nodes),
                )
            )
            return F.struct(children.alias("frontier"), F.concat(acc["found"], named).alias("found"))

        frontier = acc["frontier"]
        expanded = _let(F.transform(frontier, classify), expand)
        return F.when(F.size(frontier) == 0, acc).otherwise(expanded)

    init = F.struct(
        F.when(start.isNotNull(), F.array(start)).otherwise(no_nodes).alias("frontier"),
        no_nodes.alias("found"),
    )
    rounds = F.sequence(F.lit(1), F.greatest(depth_bound, F.lit(1)))
    return F.aggregate(rounds, init, step)["found"]


def summarize_bills(
    found: Column, price_key: str = "itemBasePrice", quantity_key: str = "quantity"
) -> Column:
    """Struct ``(bad_bills, good_total)`` over an array of found bill values.

    A found bill counts as *bad* when its price or quantity is present (as a
    direct member) but is not a JSON number: ``null``, a quoted number, text or
    a boolean.  ``good_total`` sums ``price * quantity`` over bills where both
    are numbers, each operand rounded to a 32-bit float and widened to double.
    A bill that is not an object, or lacks either member, adds nothing.
    """

    def member(bill: Column, key: str) -> Column:
        return F.try_variant_get(bill, f"$.{key}", "variant")

    def as_double(value: Column) -> Column:
        return F.try_variant_get(value, "$", "float").cast("double")

    def assess(bill: Column) -> Column:
        def verdict(pq: Column) -> Column:
            price, qty = pq["p"], pq["q"]
            bad = (price.isNotNull() & ~_is_json_number(price)) | (qty.isNotNull() & ~_is_json_number(qty))
            both = price.isNotNull() & qty.isNotNull() & ~bad
            product = F.when(both, as_double(price) * as_double(qty)).otherwise(F.lit(0.0))
            return F.struct(bad.alias("bad"), product.alias("product"))

        return _let(F.struct(member(bill, price_key).alias("p"), member(bill, quantity_key).alias("q")), verdict)

    def totals(verdicts: Column) -> Column:
        bad = F.size(F.filter(verdicts, lambda v: v["bad"])).cast("bigint")
        total = F.aggregate(verdicts, F.lit(0.0).cast("double"), lambda acc, v: acc + v["product"])
        return F.struct(bad.alias("bad_bills"), total.alias("good_total"))

    return _let(F.transform(found, assess), totals)


def bill_summary(
    doc: Column,
    depth_bound: Column,
    start_path: str = "$.bill.billedItems",
    node_key: str = "bill",
    price_key: str = "itemBasePrice",
    quantity_key: str = "quantity",
) -> Column:
    """``summarize_bills`` over the ``node_key`` members found below ``start_path`` of ``doc``."""
    return summarize_bills(find_members(doc, start_path, node_key, depth_bound), price_key, quantity_key)


def order_total(doc: Column, text: Column | str, **keys: str) -> Column:
    """``nested_line_item_total`` for a payload already parsed into ``doc``."""

    def total(summary: Column) -> Column:
        return F.when(summary["bad_bills"] > 0, F.lit(0.0)).otherwise(summary["good_total"])

    gmv = _let(bill_summary(doc, _container_count(_col(text)), **keys), total)
    return F.coalesce(gmv, F.lit(0.0))


def nested_line_item_total(text: Column | str, **keys: str) -> Column:
    """Order value from the billed items of a grocery payload; never NULL.

    Finds every ``bill`` member at any depth under ``$.bill.billedItems`` and
    sums price times quantity.  Any bill with a present but non-numeric price or
    quantity zeroes the whole order; NULL, invalid or empty input gives 0.0.
    """
    return order_total(parse_json_object(text), text, **keys)


def container_count(text: Column | str) -> Column:
    """Public form of the nesting-depth bound used by the bill search."""
    return _container_count(_col(text))
