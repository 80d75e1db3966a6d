"""Strict, single-pass parsing of a column of XML documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, from_xml

from fleetpulse.functions.text import literal

_PARSER_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}

# Match the prolog, which is only valid before the root element: byte-order mark, XML declaration and DOCTYPE.
_XML_MISC_PATTERN = r"(?:\s++|<!--(?:[^-]++|-(?!-))*+-->|<\?(?!xml\s)[^>]*+>)*+"
_DOCTYPE_PATTERN = r"""<!DOCTYPE\s(?:[^>\["']++|"[^"]*+"|'[^']*+'|\[[^\]]*+\])++>"""
_PROLOG_PATTERN = literal(
    rf"\A\uFEFF?(?:<\?xml\s[^>]*\?>)?(?:{_XML_MISC_PATTERN}{_DOCTYPE_PATTERN})?"
)


def parse_xml(
    df: DataFrame, xml_expr: str, root_tag: str, fields_ddl: str
) -> DataFrame:
    """Parse the SQL expression ``xml_expr``, adding ``is_well_formed`` and a ``document`` struct of ``fields_ddl``.

    ``document`` is null unless the XML is well-formed and its root element is ``root_tag``. Declare fields as
    strings and cast them afterwards; otherwise one unparseable number marks the whole document as malformed.
    """
    # from_xml ignores the root tag name and any trailing content, so wrap the document in an outer element to expose
    # both. The wrapper tag is derived from a hash of the input so that the input cannot close it.
    body = f"IF(startswith({xml_expr}, '<{root_tag}'), {xml_expr}, regexp_replace({xml_expr}, {_PROLOG_PATTERN}, ''))"
    wrapper_tag = f"'e' || hex(xxhash64({xml_expr}))"
    parsed_wrapper = from_xml(
        expr(f"'<' || {wrapper_tag} || '>' || {body} || '</' || {wrapper_tag} || '>'"),
        f"{root_tag} ARRAY<STRUCT<{fields_ddl}>>, xs_any ARRAY<STRING>, _VALUE STRING, _corrupt STRING",
        _PARSER_OPTIONS,
    )
    is_well_formed = f"""_xml._corrupt IS NULL AND _xml._VALUE IS NULL
        AND coalesce(array_size(_xml.{root_tag}), 0) + coalesce(array_size(_xml.xs_any), 0) = 1"""
    # explode blocks predicate pushdown, which would otherwise duplicate the from_xml call in downstream filters.
    parsed = df.withColumn("_xml", explode(array(parsed_wrapper)))
    return parsed.selectExpr(
        "* EXCEPT (_xml)",
        f"{is_well_formed} AS is_well_formed",
        f"IF({is_well_formed}, get(_xml.{root_tag}, 0), NULL) AS document",
    )
