"""Parse and validate JSON scoring request logs. A malformed payload is flagged invalid and never fails the job.

Parsing is row-wise and needs no shuffle, so it works on both batch and streaming DataFrames.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json

from cohortline.execution import repartition_if_small
from cohortline.functions.json_values import as_lenient_number, as_text, is_missing
from cohortline.functions.sql import literal
from cohortline.presets import (
    CURVE_REQUEST_NUMERIC_FIELDS,
    DEATH_REQUEST_NUMERIC_FIELDS,
    DEATH_REQUEST_STRING_FIELDS,
    NECROSIS_REQUEST_NUMERIC_FIELDS,
    PATIENT_ID,
    DEFAULT_PATIENT_ID,
)

REQUEST_ID = "request_id"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
    "maxNumLen": str(2**31 - 1),
}


def deduplicate_requests(log: DataFrame) -> DataFrame:
    """Deduplicate a stored log by request ID to remove redeliveries."""
    return repartition_if_small(log.dropDuplicates([REQUEST_ID]), REQUEST_ID)


def parse_risk_requests(log: DataFrame) -> DataFrame:
    """Replace ``payload`` with a ``valid`` flag and typed columns for the necrosis and death request fields.

    Model names starting with "rn" denote necrosis requests; all others denote death requests. Fields are optional,
    but a type mismatch invalidates the request. Fields of the other request type or of an invalid request are null.
    """
    is_necrosis = "startswith(model_name, 'rn')"
    is_death = "NOT startswith(model_name, 'rn')"
    numeric_fields = dict.fromkeys(
        NECROSIS_REQUEST_NUMERIC_FIELDS, is_necrosis
    ) | dict.fromkeys(DEATH_REQUEST_NUMERIC_FIELDS, is_death)
    string_fields = dict.fromkeys(DEATH_REQUEST_STRING_FIELDS, is_death)
    parsed = _with_parsed_body(
        log, dict.fromkeys(numeric_fields | string_fields, "VARIANT")
    ).selectExpr(
        "*",
        *_optional_field_exprs("_numbers", numeric_fields, as_lenient_number),
        *_optional_field_exprs("_texts", string_fields, as_text),
    )
    field_exprs = _array_element_exprs(
        "_numbers", numeric_fields
    ) | _array_element_exprs("_texts", string_fields)
    return _apply_validation(
        parsed, log.columns, "_numbers_fit AND _texts_fit", field_exprs
    )


def parse_curve_requests(log: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``valid``, ``patient_id``, numeric baseline fields and ``plans`` (free-form map array).

    The ID and plans take their defaults when omitted but, unlike the numeric fields, must not be explicitly null.
    """
    field_types = {
        **dict.fromkeys((PATIENT_ID, *CURVE_REQUEST_NUMERIC_FIELDS), "VARIANT"),
        "plans": "ARRAY<MAP<STRING, VARIANT>>",
    }
    parsed = _with_parsed_body(log, field_types).selectExpr(
        "*",
        *_optional_field_exprs(
            "_numbers",
            dict.fromkeys(CURVE_REQUEST_NUMERIC_FIELDS, "true"),
            as_lenient_number,
        ),
        f"IF(_body.{PATIENT_ID} IS NULL, {literal(DEFAULT_PATIENT_ID)}, {as_text(f'_body.{PATIENT_ID}')}) AS _patient",
        "nvl(_body.plans, IF(array_contains(json_object_keys(payload), 'plans'), NULL, array())) AS _plans",
    )
    valid_expr = "_numbers_fit AND _patient IS NOT NULL AND _plans IS NOT NULL AND forall(_plans, _plan -> _plan IS NOT NULL)"
    field_exprs = {
        "patient_id": "_patient",
        **_array_element_exprs("_numbers", CURVE_REQUEST_NUMERIC_FIELDS),
        "plans": "_plans",
    }
    return _apply_validation(parsed, log.columns, valid_expr, field_exprs)


def _with_parsed_body(log: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Parse the payload into a ``_body`` struct of ``field_types``, or null unless it is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is wrapped in an array
    and followed by a sentinel holding its hash, which is the second element only if nothing comes between them.
    """
    # JSON allows duplicate keys (last value wins). For nested objects, Spark only offers this session-wide setting.
    log.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    hash_expr = "string(xxhash64(payload))"
    wrapped_payload = (
        f"""'{{"parts": [' || payload || ', {{"_seal": "' || {hash_expr} || '"}}]}}'"""
    )
    fields_ddl = ", ".join(f"{name}: {dtype}" for name, dtype in field_types.items())
    schema = f"parts ARRAY<STRUCT<{fields_ddl}, _seal: STRING>>, damaged STRING"
    parsed = log.withColumn(
        "_parsed", from_json(F.expr(wrapped_payload), schema, _STRICT_JSON_OPTIONS)
    )
    is_well_formed = (
        f"_parsed.damaged IS NULL AND get(_parsed.parts, 1)._seal = {hash_expr}"
    )
    return parsed.selectExpr(
        "* EXCEPT (_parsed)",
        f"IF({is_well_formed}, get(_parsed.parts, 0), NULL) AS _body",
    )


def _optional_field_exprs(
    array_col: str, conditions: Mapping[str, str], cast_fn: Callable[[str], str]
) -> list[str]:
    """Build two expressions that cast and type-check optional fields, reading each only where its condition holds.

    ``array_col`` holds the ``cast_fn`` results, and ``<array_col>_fit`` is true if every supplied value could be cast.
    """
    raw_values = f"array({', '.join(f'IF({condition}, _body.{field}, NULL)' for field, condition in conditions.items())})"
    type_checks = f"zip_with({raw_values}, {array_col}, (_sent, _typed) -> _typed IS NOT NULL OR {is_missing('_sent')})"
    return [
        f"transform({raw_values}, _sent -> {cast_fn('_sent')}) AS {array_col}",
        f"array_min({type_checks}) AS {array_col}_fit",
    ]


def _array_element_exprs(array_col: str, names: Iterable[str]) -> dict[str, str]:
    return {name: f"{array_col}[{index}]" for index, name in enumerate(names)}


def _apply_validation(
    parsed: DataFrame,
    log_cols: Sequence[str],
    valid_expr: str,
    field_exprs: Mapping[str, str],
) -> DataFrame:
    """Select ``log_cols`` except the payload, a ``valid`` flag, and ``field_exprs`` (null for invalid rows)."""
    # The explode blocks predicate pushdown of later filters on validity, which would reparse the payload repeatedly.
    validated = parsed.selectExpr(
        "*", f"explode(array(_body IS NOT NULL AND {valid_expr})) AS valid"
    )
    masked_exprs = (
        f"IF(valid, {expr}, NULL) AS {name}" for name, expr in field_exprs.items()
    )
    return validated.selectExpr(
        *(name for name in log_cols if name != "payload"), "valid", *masked_exprs
    )
