"""Flatten query plan XML into arrays. Operators nest to arbitrary depth, which a ``from_xml`` schema cannot express."""

from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

_TABLE_FIELDS = "Database STRING, Schema STRING, Table STRING"

# Elements to extract, with their attributes. A field named after an element type holds the 1-based index of the
# nearest ancestor of that type within that type's array.
PLAN_ELEMENTS = {
    "RelOp": "RelOp INT, depth INT, PhysicalOp STRING, EstimateRows STRING, EstimatedTotalSubtreeCost STRING",
    "Object": f"RelOp INT, {_TABLE_FIELDS}, Index STRING",
    "Warnings": "NoJoinPredicate STRING",
    "PlanAffectingConvert": "ConvertIssue STRING",
    "MissingIndexGroup": "Impact STRING",
    "MissingIndex": f"MissingIndexGroup INT, {_TABLE_FIELDS}",
    "ColumnGroup": "Usage STRING",
    "Column": "MissingIndex INT, ColumnGroup INT, Name STRING",
}


def parse_plan_elements(xml_col: str) -> Column:
    """Return one array per ``PLAN_ELEMENTS`` tag in document order, or null if the XML is not a well-formed plan."""
    schema = StructType.fromDDL(
        ", ".join(
            f"{tag} ARRAY<STRUCT<{fields}>>" for tag, fields in PLAN_ELEMENTS.items()
        )
    )
    arrow_type = to_arrow_type(schema)

    def parse_plan(text: str | None) -> dict | None:
        elements = {tag: [] for tag in schema.names}
        root_tags = []
        stack = [dict.fromkeys(schema.names) | {"depth": 0}]

        def start_element(tag: str, attributes: dict) -> None:
            context = stack[-1]
            if len(stack) == 1:
                root_tags.append(tag)
            if tag in elements:
                elements[tag].append(attributes | context)
                context = context | {
                    tag: len(elements[tag]),
                    "depth": context["depth"] + (tag == "RelOp"),
                }
            stack.append(context)

        parser = expat.ParserCreate()
        parser.StartElementHandler, parser.EndElementHandler = (
            start_element,
            lambda _: stack.pop(),
        )
        try:
            parser.Parse(text or "", True)
        except expat.ExpatError:
            return None
        return elements if root_tags == ["ShowPlanXML"] else None

    @arrow_udf(schema)
    def parse_plans(plans: pa.Array) -> pa.Array:
        return pa.array([parse_plan(text) for text in plans.to_pylist()], arrow_type)

    return parse_plans(xml_col)
