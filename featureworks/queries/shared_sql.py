"""Pieces of DuckDB SQL from which the statements beside the queries are put together."""

from __future__ import annotations

from collections.abc import Sequence

TEXT_FEATURES = ("x1", "channel", "referrer", "is_member")
NUMERIC_FEATURES = ("spend_sum", "hours_sum", "transactions", "risk_summary", "flat")
EXAMPLE_COLUMNS = ("id", "y", *TEXT_FEATURES, *NUMERIC_FEATURES)


def expand_template(template: str, names: Sequence[str], separator: str = ", ") -> str:
    """``template`` once per name, with the name in place of ``$``."""
    return separator.join(template.replace("$", name) for name in names)


def finite(number: str) -> str:
    """The number, or null if it is NaN or infinite."""
    return f"(CASE WHEN isfinite({number}) THEN {number} END)"


def is_eval(*keys: str) -> str:
    """Whether the keys hash to the eval side."""
    digest = f"md5(concat_ws(':', '42', {', '.join(keys)}))"
    return f"(('0x' || {digest}[1:8])::BIGINT / 4294967296 >= 0.8)"


def average(total: str, count: str = "transactions") -> str:
    """A total divided by a count, null unless both are finite and the count is not zero."""
    return f"({finite(total)} / nullif({finite(count)}, 0))"


def unit_range(number: str, scale: str) -> str:
    """The number mapped to 0..1 by the statistics row ``scale``."""
    scaled = f"({number} - {scale}.min_value) / ({scale}.max_value - {scale}.min_value)"
    constant = f"{scale}.max_value = {scale}.min_value"
    return f"(CASE WHEN isfinite({number}) THEN if({constant}, 0.5, {scaled}) END)"


def z_score(number: str, scale: str) -> str:
    """The number standardised by the statistics row ``scale``."""
    scaled = f"({number} - {scale}.mean_value) / {scale}.std_value"
    constant = f"{scale}.max_value = {scale}.min_value"
    return f"(CASE WHEN isfinite({number}) THEN if({constant}, 0.0, {scaled}) END)"


def statistics_of(source: str, names: Sequence[str] = NUMERIC_FEATURES) -> str:
    """One row of scaling statistics per named column of ``source``."""
    one = f"""
    SELECT '$' AS feature, count(x) AS present, count(*) - count(x) AS missing,
           min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
           if(min(x) = max(x), 0.0, var_pop(x)) AS variance, stddev_pop(x) AS std_value
    FROM (SELECT {finite("$::DOUBLE")} AS x FROM {source})"""
    return f"({expand_template(one, names, ' UNION ALL ')})"


def token_vocabulary(source: str, names: Sequence[str] = TEXT_FEATURES) -> str:
    """The numbered tokens of the named columns of ``source``."""
    tokens = expand_template(
        f"SELECT '$' AS feature, $::VARCHAR AS token FROM {source}",
        names,
        " UNION ALL ",
    )
    return f"""(
    SELECT feature, token,
           row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, token DESC) - 1
               AS token_index,
           count(*) AS frequency
    FROM ({tokens}) WHERE token <> '' GROUP BY feature, token)"""


def newest(table: str) -> str:
    """The rows of an export table that belong to the newest export."""
    return f"(SELECT * FROM {table} WHERE export_name = (SELECT max(export_name) FROM {table}))"


def transformed(source: str, passed: str, statistics: str, vocabulary: str) -> str:
    """The default transform of example rows, called ``e``, after the columns ``passed``."""
    scaled = f"{unit_range('e.$', 's_$')} AS $_0_1, {z_score('e.$', 's_$')} AS $_z"
    find_token = (
        "LEFT JOIN tokens v_$ ON v_$.feature = '$' AND v_$.token = e.$::VARCHAR"
    )
    return f"""
    WITH scales AS MATERIALIZED {statistics}, tokens AS MATERIALIZED {vocabulary}
    SELECT {passed}, {expand_template("coalesce(v_$.token_index, -1) AS $", TEXT_FEATURES)},
           {expand_template(scaled, NUMERIC_FEATURES)},
           {average("spend_sum")} AS spend_avg, {average("hours_sum")} AS hours_avg
    FROM {source} e
    {expand_template(find_token, TEXT_FEATURES, " ")}
    {expand_template("JOIN scales s_$ ON s_$.feature = '$'", NUMERIC_FEATURES, " ")}"""


def model_inputs(source: str, exports: str) -> str:
    """Each row of ``source`` once per export, with its ``deep`` inputs and ``wide_weight``."""
    scaled = (
        f"coalesce({unit_range('e.$', 's_$')}, 0), coalesce({z_score('e.$', 's_$')}, 0)"
    )
    find_token = """LEFT JOIN export_vocab v_$
        ON v_$.export_name = x.export_name AND v_$.feature = '$' AND v_$.token = e.$::VARCHAR"""
    find_scale = (
        "JOIN export_stats s_$ ON s_$.export_name = x.export_name AND s_$.feature = '$'"
    )
    return f"""(
    SELECT e.*, x.export_name, {expand_template("v_$.token_index AS $_id", TEXT_FEATURES)},
           {expand_template("coalesce(v_$.weight::DOUBLE, 0)", TEXT_FEATURES, " + ")} AS wide_weight,
           [{expand_template(scaled, NUMERIC_FEATURES)},
            coalesce({average("spend_sum")}, 0), coalesce({average("hours_sum")}, 0)] AS deep
    FROM {source} e CROSS JOIN (SELECT DISTINCT export_name FROM {exports}) x
    {expand_template(find_token, TEXT_FEATURES, " ")}
    {expand_template(find_scale, NUMERIC_FEATURES, " ")})"""


def predictions(source: str, exports: str = newest("export_stats")) -> str:
    """Each row of ``source`` once per export, with its ``prediction``."""
    return f"""(
    WITH RECURSIVE inputs AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, * FROM {model_inputs(source, exports)}
    ), passes AS (
        SELECT row_no, export_name, 0 AS layer, deep AS outputs FROM inputs
        UNION ALL
        SELECT row_no, export_name, layer + 1,
               list(bias + list_dot_product(weights::DOUBLE[], rectified) ORDER BY unit)
        FROM (
            SELECT *, if(layer = 0, outputs, [greatest(x, 0) FOR x IN outputs]) AS rectified
            FROM passes
        ) JOIN export_layers USING (export_name, layer)
        GROUP BY row_no, export_name, layer
    )
    SELECT inputs.*, wide_weight + output AS prediction
    FROM inputs JOIN (
        SELECT row_no, arg_max(outputs[1], layer) AS output FROM passes GROUP BY row_no
    ) USING (row_no))"""


def sparse_rows(cells: str) -> str:
    """One sorted sparse row per key of ``cells``, whose columns are key, index and value."""
    return f"""
    SELECT k AS key_id, list(i ORDER BY i, v NULLS LAST) AS indices,
           list(v ORDER BY i, v NULLS LAST) AS "values"
    FROM (SELECT k, i, {finite("v")}::FLOAT AS v FROM ({cells}) AS cells(k, i, v))
    WHERE k IS NOT NULL AND i IS NOT NULL GROUP BY k"""


def dot(left: str, right: str) -> str:
    """The dot product of the ``features`` of two rows."""
    return f"list_dot_product({left}.features::DOUBLE[], {right}.features::DOUBLE[])"


def csv_fields(table: str) -> str:
    """The non-empty lines of an archive with their fields ``f``; null if badly quoted."""
    field = '"(?:[^"]|"")*"|[^",]*'
    return f"""(
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(?:(?:{field}),)+') THEN [
        if(x LIKE '"%', replace(x[2:-3], '""', '"'), x[:-2])
        FOR x IN regexp_extract_all(line || ',', '(?:{field}),')
    ] END AS f
    FROM {table} WHERE line <> '')"""


def is_number(field: str) -> str:
    """Whether a CSV field is a number that a 32-bit float can hold."""
    pattern = r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *"
    in_range = f"coalesce(isfinite(try_cast({field} AS FLOAT)), false)"
    return f"(regexp_full_match({field}, '{pattern}') AND {in_range})"


def is_integer(field: str) -> str:
    """Whether a CSV field is a 64-bit integer."""
    digits = f"regexp_full_match({field}, ' *[+-]?[0-9]+ *')"
    return f"({digits} AND try_cast({field} AS BIGINT) IS NOT NULL)"


def _truncate_to_bigint(field: str) -> str:
    return f"try_cast(trunc(try_cast({field} AS DECIMAL(38, 18))) AS BIGINT)"


RATING_LINES = f"""(
    SELECT file_name, line_no, line,
           {_truncate_to_bigint("f[1]")} AS user_id, {_truncate_to_bigint("f[2]")} AS movie_id,
           try_cast(f[3] AS DOUBLE) AS rating, {_truncate_to_bigint("f[4]")} AS rated_at,
           CASE WHEN f IS NULL OR len(f) <> 4 THEN 'fields'
                WHEN {expand_template(f"f[$] <> '' AND NOT {is_number('f[$]')}", "1234", " OR ")}
                  OR {expand_template(f"f[$] <> '' AND {_truncate_to_bigint('f[$]')} IS NULL", "124", " OR ")}
                THEN 'number'
                WHEN '' IN (f[1], f[2], f[3]) THEN 'gap' END AS reason
    FROM {csv_fields("rating_lines")} WHERE line_no <> 1)"""

EXAMPLE_LINES = f"""(
    SELECT file_name, try_cast(f[1] AS BIGINT) AS id, try_cast(f[2] AS DOUBLE) AS y,
           f[3] AS x1, f[4] AS channel, f[5] AS referrer, f[6] AS is_member,
           try_cast(f[7] AS DOUBLE) AS spend_sum, try_cast(f[8] AS DOUBLE) AS hours_sum,
           try_cast(f[9] AS DOUBLE) AS transactions, try_cast(f[10] AS DOUBLE) AS risk_summary,
           try_cast(f[11] AS DOUBLE) AS flat
    FROM {csv_fields("example_lines")}
    WHERE line_no <> 1 AND len(f) = 11 AND {is_integer("f[1]")}
      AND list_bool_and([x = '' OR {is_number("x")} FOR x IN f[2:2] || f[7:11]]))"""

_JSON_TYPES = {
    "VARCHAR": "'VARCHAR'",
    "BOOLEAN": "'BOOLEAN'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}
_INSTANCE_TYPES = {
    **dict.fromkeys(TEXT_FEATURES, "VARCHAR"),
    "is_member": "BOOLEAN",
    **dict.fromkeys(NUMERIC_FEATURES, "DOUBLE"),
}
_INSTANCE_VALUES = ", ".join(
    f"try_cast(j ->> '{name}' AS {kind}) AS {name}"
    for name, kind in _INSTANCE_TYPES.items()
)
_INSTANCE_TYPE_CHECKS = " AND ".join(
    f"coalesce(json_type(j, '{name}'), 'NULL') IN ('NULL', {_JSON_TYPES[kind]})"
    for name, kind in _INSTANCE_TYPES.items()
)

INSTANCES = f"""(
    SELECT file_name, line_no, try_cast(j ->> 'id' AS BIGINT) AS id, {_INSTANCE_VALUES}
    FROM (SELECT *, try_cast(line AS JSON) AS j FROM instance_lines)
    WHERE json_type(j) = 'OBJECT' AND json_type(j, 'id') IN ('BIGINT', 'UBIGINT')
      AND id IS NOT NULL AND {_INSTANCE_TYPE_CHECKS})"""

VALID_RATINGS = """(
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating))"""

VALID_LISTS = """(
    SELECT * FROM rating_lists
    WHERE len(indices) = len(vals) AND len([i FOR i IN indices IF i IS NULL]) = 0)"""

LIST_ENTRIES = f"""(
    SELECT user_id, unnest(indices) AS movie_id, unnest(vals) AS rating FROM {VALID_LISTS})"""

EVAL_EXAMPLES = f"(SELECT * FROM examples WHERE isfinite(y) AND {is_eval('id')})"
