"""Validate and normalize raw API replies against each feed's closed field contract.

Every reply body is parsed once into a VARIANT with ``try_parse_json``; the
variant keeps the difference between a missing key and a JSON null, and the
type of every value, which a typed ``from_json`` would erase. Each feed is
checked in its own branch, in three staged projections: the data objects as
maps, then every field converted once to its typed value, then the error texts
and the normalized payload, both read off the typed values. The expressions
are built as SQL text, so the whole check is a handful of JVM projections with
higher-order functions over the data elements and no Python at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.feeds import ENVELOPE_FIELDS, FEED_FIELDS, HISTORY_FEEDS
from marketlake.session import spread

# Accepted shapes of numbers given as text, integers as text, ISO 8601 times and URLs.
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
ISO_TIMESTAMP = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)
HTTP_URL = r"^https?://[^\s/?#@]+(:[0-9]+)?([/?#]\S*)?$"

NORMALIZED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def _lit(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _type(x: str) -> str:
    return f"schema_of_variant({x})"


def _text(x: str) -> str:
    return f"try_variant_get({x}, '$', 'string')"


def number_sql(x: str, t: str | None = None, s: str | None = None) -> str:
    """A JSON number or numeric text as DOUBLE; null when it is neither.

    ``t`` and ``s`` may name the already computed type name and text of ``x``.
    """
    t = t or _type(x)
    s = s or _text(x)
    return (
        f"CASE WHEN {t} IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'FLOAT', 'DOUBLE') "
        f"OR {t} LIKE 'DECIMAL%' THEN try_variant_get({x}, '$', 'double') "
        f"WHEN {t} = 'STRING' AND {s} RLIKE {_lit(NUMERIC_TEXT)} "
        f"THEN try_cast({s} AS DOUBLE) END"
    )


def integer_sql(x: str, t: str | None = None, s: str | None = None) -> str:
    """A JSON integer or integer text as BIGINT; null when it is neither."""
    t = t or _type(x)
    s = s or _text(x)
    return (
        f"CASE WHEN {t} IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT') "
        f"OR {t} RLIKE '^DECIMAL\\\\([0-9]+,0\\\\)$' "
        f"THEN try_variant_get({x}, '$', 'bigint') "
        f"WHEN {t} = 'STRING' AND {s} RLIKE {_lit(INTEGER_TEXT)} "
        f"THEN try_cast({s} AS BIGINT) END"
    )


def iso_sql(x: str, t: str | None = None, s: str | None = None) -> str:
    """ISO 8601 text as TIMESTAMP; null for any other value."""
    t = t or _type(x)
    s = s or _text(x)
    return (
        f"CASE WHEN {t} = 'STRING' AND {s} RLIKE {_lit(ISO_TIMESTAMP)} "
        f"THEN try_cast({s} AS TIMESTAMP) END"
    )


def _typed_sql(kind: str, x: str, t: str | None = None, s: str | None = None) -> str:
    t = t or _type(x)
    s = s or _text(x)
    if kind in ("num", "num_any", "num_null"):
        return number_sql(x, t, s)
    if kind in ("int_pos", "int_nonneg"):
        return integer_sql(x, t, s)
    if kind == "epoch_ms":
        return f"timestamp_millis({integer_sql(x, t, s)})"
    if kind == "iso":
        return iso_sql(x, t, s)
    if kind == "bool":
        return f"CASE WHEN {t} = 'BOOLEAN' THEN try_variant_get({x}, '$', 'boolean') END"
    return f"CASE WHEN {t} = 'STRING' THEN {s} END"


def _problem_sql(kind: str, raw: str, val: str) -> str:
    """SQL giving why a present, non-null value breaks its rule, or NULL."""
    if kind == "str":
        return f"CASE WHEN {val} IS NULL THEN 'not a string' END"
    if kind == "url":
        return (
            f"CASE WHEN {val} IS NULL THEN 'not a string' "
            f"WHEN NOT {val} RLIKE {_lit(HTTP_URL)} THEN 'not an absolute http(s) URL' END"
        )
    if kind == "bool":
        return f"CASE WHEN {val} IS NULL THEN 'not a boolean' END"
    if kind in ("num", "num_any", "num_null"):
        sign = "" if kind == "num_any" else f" WHEN {val} < 0 THEN 'negative'"
        return (
            f"CASE WHEN {val} IS NULL THEN 'not a number' "
            f"WHEN isnan({val}) OR abs({val}) = double('infinity') THEN 'not finite'{sign} END"
        )
    if kind == "int_pos":
        return (
            f"CASE WHEN {val} IS NULL THEN 'not an integer' WHEN {val} <= 0 THEN 'not positive' END"
        )
    if kind == "int_nonneg":
        return f"CASE WHEN {val} IS NULL THEN 'not an integer' WHEN {val} < 0 THEN 'negative' END"
    if kind == "epoch_ms":
        return f"CASE WHEN {val} IS NULL THEN 'not epoch milliseconds' END"
    if kind == "iso":
        return f"CASE WHEN {val} IS NULL THEN 'not an ISO 8601 timestamp' END"
    raise ValueError(f"unknown field kind {kind}")


def _raw_struct_sql(feed: str, m: str) -> str:
    """Per data object: its keys, and for each field the raw variant, its type name and text."""
    parts = [f"'keys', map_keys({m})"]
    for name, _ in FEED_FIELDS[feed]:
        raw = f"{m}[{_lit(name)}]"
        parts += [f"{_lit('r_' + name)}, {raw}", f"{_lit('t_' + name)}, {_type(raw)}",
                  f"{_lit('s_' + name)}, {_text(raw)}"]
    # A struct is never null, so a value that is no object must stay null by itself.
    return f"CASE WHEN {m} IS NOT NULL THEN named_struct({', '.join(parts)}) END"


def _landed_sql(kind: str, x: str, t: str, s: str) -> str:
    """The typed value of a field that was normalized before: times are text, and numbers never are."""
    if kind == "epoch_ms":
        return iso_sql(x, t, s)
    typed = _typed_sql(kind, x, t, s)
    return f"CASE WHEN {t} <> 'STRING' THEN {typed} END" if kind.startswith(("num", "int")) else typed


def _fields_struct_sql(feed: str, r: str, typed=_typed_sql) -> str:
    """Per data object: its keys, and for each field the raw variant and the typed value."""
    parts = [f"'keys', {r}.keys"]
    for name, kind in FEED_FIELDS[feed]:
        raw, t, s = f"{r}.r_{name}", f"{r}.t_{name}", f"{r}.s_{name}"
        parts.append(f"{_lit('r_' + name)}, {raw}")
        parts.append(f"{_lit('v_' + name)}, {typed(kind, raw, t, s)}")
    return f"CASE WHEN {r} IS NOT NULL THEN named_struct({', '.join(parts)}) END"


def _element_errors_sql(feed: str, s: str, where: str) -> str:
    """Error texts of one typed data object ``s``; ``where`` is SQL giving its path."""
    names = [n for n, _ in FEED_FIELDS[feed]]
    expected = "array(" + ", ".join(_lit(n) for n in names) + ")"
    per_field = []
    for name, kind in FEED_FIELDS[feed]:
        raw, val = f"{s}.r_{name}", f"{s}.v_{name}"
        null_case = "NULL" if kind == "num_null" else "'null'"
        problem = (
            f"CASE WHEN {raw} IS NULL THEN NULL WHEN is_variant_null({raw}) THEN {null_case} "
            f"ELSE {_problem_sql(kind, raw, val)} END"
        )
        per_field.append(f"concat({where}, {_lit('.' + name + ': ')}, {problem})")
    return (
        f"CASE WHEN {s} IS NULL THEN array(concat({where}, ': not an object')) ELSE concat("
        f"transform(array_except({expected}, {s}.keys), k -> concat({where}, '.', k, ': missing')), "
        f"transform(array_except({s}.keys, {expected}), "
        f"k -> concat({where}, '.', k, ': unexpected field')), "
        f"filter(array({', '.join(per_field)}), e -> e IS NOT NULL)) END"
    )


def _normalized_sql(feed: str, s: str) -> str:
    fields = sorted(n for n, _ in FEED_FIELDS[feed])
    return "named_struct(" + ", ".join(f"{_lit(n)}, {s}.v_{n}" for n in fields) + ")"


def _feed_sql(feed: str, landed: bool = False) -> dict[str, str]:
    """SQL of each validation stage for one feed, over that feed's own stage columns."""
    history = feed in HISTORY_FEEDS
    objs_col, raw_col, typed_col = f"_objs_{feed}", f"_raw_{feed}", f"_typed_{feed}"
    env_expected = "array(" + ", ".join(_lit(n) for n in ENVELOPE_FIELDS) + ")"
    if history:
        objs = (
            "transform(try_variant_get(_env['data'], '$', 'array<variant>'), "
            "e -> try_variant_get(e, '$', 'map<string,variant>'))"
        )
        data_shape = (
            f"CASE WHEN _env['data'] IS NOT NULL AND {objs_col} IS NULL "
            "THEN array('data: not an array') ELSE array() END"
        )
        where = "concat('data[', CAST(i AS STRING), ']')"
        data_out = f"transform({typed_col}, s -> {_normalized_sql(feed, 's')})"
    else:
        objs = (
            "CASE WHEN _env['data'] IS NOT NULL "
            "THEN array(try_variant_get(_env['data'], '$', 'map<string,variant>')) END"
        )
        data_shape = "array()"
        where = "'data'"
        data_out = _normalized_sql(feed, f"{typed_col}[0]")
    ts_problem = (
        "CASE WHEN _env['timestamp'] IS NOT NULL AND _ts IS NULL "
        "THEN 'timestamp: not epoch milliseconds or ISO 8601' END"
    )
    errors = (
        "CASE WHEN _env IS NULL THEN array('body: not a JSON object') ELSE concat("
        f"transform(array_except({env_expected}, map_keys(_env)), k -> concat(k, ': missing')), "
        f"transform(array_except(map_keys(_env), {env_expected}), "
        "k -> concat(k, ': unexpected field')), "
        f"filter(array({ts_problem}), e -> e IS NOT NULL), "
        f"CAST({data_shape} AS ARRAY<STRING>), "
        f"coalesce(flatten(transform({typed_col}, (s, i) -> {_element_errors_sql(feed, 's', where)})), "
        "CAST(array() AS ARRAY<STRING>))) END"
    )
    payload = (
        f"to_json(named_struct('data', {data_out}, 'timestamp', _ts), "
        f"map('ignoreNullFields', 'false', 'timestampFormat', {_lit(NORMALIZED_TIME_FORMAT)}))"
    )
    if feed == "asset_info":
        address_ms = integer_sql("_env['timestamp']")
    elif feed == "exchange_info":
        address_ms = integer_sql(
            "try_variant_get(_env['data'], '$', 'map<string,variant>')['updated']"
        )
    else:
        address_ms = None
    return {
        "objs": objs,
        "raw": f"transform({objs_col}, m -> {_raw_struct_sql(feed, 'm')})",
        "typed": f"transform({raw_col}, r -> {_fields_struct_sql(feed, 'r', _landed_sql if landed else _typed_sql)})",
        "errors": errors,
        "payload": payload,
        "address_ms": address_ms,
    }


def with_payload(replies: DataFrame, keep_missing: bool = False, landed: bool = False) -> DataFrame:
    """Replies with a body, plus validation, payload and landing inputs.

    Added columns: ``errors``, ``is_valid``, ``payload`` (the normalized JSON
    of a valid reply, the body character for character otherwise),
    ``envelope_time``, ``data_size`` (data elements of a valid reply) and
    ``address_ms`` (the epoch milliseconds that name a snapshot's object:
    the envelope timestamp for assets, ``data.updated`` for exchanges).

    The replies are read once: every stage is one projection in which each
    feed's rules sit behind ``CASE WHEN feed = ...``, so a row only evaluates
    its own feed's checks, and no per-feed branch re-reads the bodies. With
    ``keep_missing`` the attempts that got no body stay, with null validity. Bodies
    read back from a raw zone are ``landed``: valid ones are normalized already.
    """
    feeds = list(FEED_FIELDS)
    sql = {f: _feed_sql(f, landed) for f in feeds}

    def per_feed(stage: str, name: str):
        return [
            F.expr(f"CASE WHEN feed = {_lit(f)} THEN {sql[f][stage]} END").alias(f"_{name}_{f}")
            for f in feeds
        ]

    def by_feed(stage: str, otherwise: str) -> str:
        cases = " ".join(
            f"WHEN feed = {_lit(f)} THEN {sql[f][stage]}" for f in feeds if sql[f][stage]
        )
        return f"CASE {cases} ELSE {otherwise} END"

    ts = "_env['timestamp']"
    source = replies if keep_missing else replies.where(F.col("body").isNotNull())
    staged = (
        spread(source)
        .select(
            "*",
            F.expr("try_variant_get(try_parse_json(body), '$', 'map<string,variant>')").alias("_env"),
        )
        .select(
            "*",
            F.expr(f"coalesce(timestamp_millis({integer_sql(ts)}), {iso_sql(ts)})").alias("_ts"),
            *per_feed("objs", "objs"),
        )
        .select("*", *per_feed("raw", "raw"))
        .select("*", *per_feed("typed", "typed"))
        .select(
            "*",
            F.expr(
                "CASE WHEN body IS NULL THEN CAST(NULL AS ARRAY<STRING>) ELSE "
                + by_feed("errors", "array('unknown feed')") + " END"
            ).alias("errors"),
        )
        .withColumn("is_valid", F.when(F.col("body").isNotNull(), F.size("errors") == 0))
    )
    payload = "CASE " + " ".join(
        f"WHEN is_valid AND feed = {_lit(f)} THEN {sql[f]['payload']}" for f in feeds
    ) + " ELSE body END"
    objs_any = "coalesce(" + ", ".join(f"_objs_{f}" for f in feeds) + ")"
    temps = ["_env", "_ts"] + [f"_{k}_{f}" for k in ("objs", "raw", "typed") for f in feeds]
    return staged.select(
        *replies.columns,
        "errors",
        "is_valid",
        F.expr(payload).alias("payload"),
        F.col("_ts").alias("envelope_time"),
        F.expr(f"CASE WHEN is_valid THEN size({objs_any}) END").alias("data_size"),
        F.expr(by_feed("address_ms", "CAST(NULL AS BIGINT)")).alias("address_ms"),
    ).drop(*[t for t in temps if t in replies.columns])


def validate_envelopes(replies: DataFrame) -> DataFrame:
    """One row per reply with a body: validity and the reasons it fails."""
    return with_payload(replies).select("response_id", "feed", "entity_id", "is_valid", "errors")


def normalize_envelopes(replies: DataFrame) -> DataFrame:
    """One row per reply with a body: validity and the payload to land."""
    return with_payload(replies).select("response_id", "is_valid", "payload")
