"""Parse the price service's reply log, which has one row per scheme, run and attempt.

An attempt *succeeds* if it returns a complete JSON object within the timeout and without an error status. Each run
uses a scheme's first successful attempt, even if it contains no prices.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.feed.policy import FIRST_ERROR_STATUS, STANDARD_POLICY, RetryPolicy
from fundloom.functions.dates import parse_day_first
from fundloom.functions.generators import evaluate_once
from fundloom.functions.numbers import parse_number
from fundloom.functions.text import strip_text, words
from fundloom.operators.grouping import cross_join_dates, scalar_aggregate

META_SCHEMA = "struct<scheme_name: string>"
RECORD_SCHEMA = "struct<date: string, nav: string>"
PAYLOAD_FIELDS = f"meta: {META_SCHEMA}, data: array<{RECORD_SCHEMA}>"
PAYLOAD_SCHEMA = f"struct<{PAYLOAD_FIELDS}>"

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a date or name that is a number, object or array. Spark's two JSON parsers stringify these differently.
_NON_STRING_FIELD_PATTERN = r'"(?:date|scheme_name)"\s*:\s*[-\d{\[]'

RUN_KEY = ("scheme_code", "run_date")


def is_successful_attempt(policy: RetryPolicy = STANDARD_POLICY) -> Column:
    """Return whether a logged attempt received a non-error status within its timeout."""
    timeouts_ms = [
        F.when(F.col("attempt") == n, seconds * 1000)
        for n, seconds in enumerate(policy.timeouts, start=1)
    ]
    return (F.col("http_status") < FIRST_ERROR_STATUS) & (
        F.col("elapsed_ms") <= F.coalesce(*timeouts_ms)
    )


def parse_payload(body: Column) -> Column:
    """Parse the body as ``PAYLOAD_SCHEMA``, returning null unless it is exactly one complete JSON object.

    A schema mismatch nulls only the affected field. For duplicate keys, the last value is used.

    Spark's JSON parsers ignore anything after the first value, so the body is wrapped in an array with its own hash
    as a trailing sentinel. It cannot contain that hash, so the sentinel is second only if the body is a single value.
    """
    return F.transform(
        F.array(F.md5(body)),
        lambda sentinel: F.coalesce(
            _parse_strict(body, sentinel), _parse_permissive(body, sentinel)
        ),
    )[0]


def _parse_strict(body: Column, sentinel: Column) -> Column:
    """Parse the body directly into the schema in a single pass, returning null on any schema mismatch.

    Spark reports corrupt records only for objects. A body could inject a second list, so the sentinel is prepended too.
    """
    sentinel_json = F.concat(F.lit('{"seal":"'), sentinel, F.lit('"}'))
    envelope = F.concat(
        F.lit('{"list":['),
        sentinel_json,
        F.lit(","),
        body,
        F.lit(","),
        sentinel_json,
        F.lit("]}"),
    )
    schema = (
        f"struct<list: array<struct<{PAYLOAD_FIELDS}, seal: string>>, misfit: string>"
    )
    options = {**STRICT_JSON, "columnNameOfCorruptRecord": "misfit"}

    def unwrap_if_valid(parsed: Column) -> Column:
        leading, payload, trailing = (
            F.get(parsed["list"], index) for index in range(3)
        )
        is_valid = (
            parsed["misfit"].isNull()
            & (leading["seal"] == sentinel)
            & (trailing["seal"] == sentinel)
        )
        return F.when(is_valid, payload)

    valid_payload = F.transform(
        F.array(F.from_json(envelope, schema, options)), unwrap_if_valid
    )[0]
    return F.when(~body.rlike(_NON_STRING_FIELD_PATTERN), _drop_sentinel(valid_payload))


def _parse_permissive(body: Column, sentinel: Column) -> Column:
    envelope = F.concat(F.lit("["), body, F.lit(',{"seal":"'), sentinel, F.lit('"}]'))

    def unwrap_if_valid(elements: Column) -> Column:
        return F.get(
            F.get(
                F.filter(
                    F.array(elements), lambda pair: F.get(pair, 1)["seal"] == sentinel
                ),
                0,
            ),
            0,
        )

    parsed = F.try_variant_get(
        F.try_parse_json(envelope),
        "$",
        f"array<struct<{PAYLOAD_FIELDS}, seal: string>>",
    )
    # try_parse_json rejects duplicate keys. from_json accepts them, but is strict only about the fields it skips.
    is_object = unwrap_if_valid(
        F.from_json(envelope, "array<struct<seal: string>>", STRICT_JSON)
    ).isNotNull()
    return F.coalesce(
        _drop_sentinel(unwrap_if_valid(parsed)),
        F.when(is_object, _parse_by_field(body)),
    )


def _drop_sentinel(payload: Column) -> Column:
    return F.transform(F.array(payload), lambda parsed: parsed.dropFields("seal"))[0]


def _parse_by_field(body: Column) -> Column:
    meta = F.from_json(F.from_json(body, "meta string")["meta"], META_SCHEMA)
    data = F.transform(
        F.from_json(body, "data array<string>")["data"],
        lambda text: F.from_json(text, RECORD_SCHEMA),
    )
    return F.struct(meta.alias("meta"), data.alias("data"))


def filter_latest_run(replies_df: DataFrame) -> DataFrame:
    """Return the replies of the most recent run."""
    return replies_df.filter(
        F.col("run_date") == scalar_aggregate(replies_df, F.max("run_date"))
    )


def extract_payloads(
    requests_df: DataFrame, replies_df: DataFrame, policy: RetryPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the first successful ``attempt`` per requested scheme and run, with its ``scheme_name`` and ``data``.

    The attempt is null if none succeeded, and runs with only timeouts or errors have no row. Bodies are parsed after
    the shuffle that deduplicates the replies, and only up to the first success.
    """
    bodies = [
        F.max(F.when(F.col("attempt") == n, F.col("body"))) for n in policy.attempts
    ]
    initial = F.struct(
        F.lit(0).alias("attempt"), F.lit(None).cast(PAYLOAD_SCHEMA).alias("payload")
    )

    def parse_attempt(acc: Column, body: Column) -> Column:
        candidate = F.struct(
            (acc["attempt"] + 1).alias("attempt"), parse_payload(body).alias("payload")
        )
        return F.when(acc["payload"].isNull(), candidate).otherwise(acc)

    successful_df = replies_df.filter(is_successful_attempt(policy)).join(
        requests_df, "scheme_code", "left_semi"
    )
    runs_df = successful_df.groupBy(*RUN_KEY).agg(F.array(*bodies).alias("bodies"))
    parsed_df = runs_df.select(
        *RUN_KEY,
        evaluate_once(F.aggregate("bodies", initial, parse_attempt)).alias("last"),
    )
    return parsed_df.select(
        *RUN_KEY,
        F.when(F.col("last.payload").isNotNull(), F.col("last.attempt")).alias(
            "attempt"
        ),
        F.coalesce(strip_text(F.col("last.payload.meta.scheme_name")), F.lit("")).alias(
            "scheme_name"
        ),
        "last.payload.data",
    )


def fetch_status(
    requests_df: DataFrame, replies_df: DataFrame, policy: RetryPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the status (``ok``, ``empty`` or ``failed``), attempts and record count per requested scheme and run."""
    expected_df = cross_join_dates(
        requests_df.select("scheme_code"), replies_df, "run_date"
    )
    record_count = F.coalesce(F.array_size("data"), F.lit(0))
    return expected_df.join(
        extract_payloads(requests_df, replies_df, policy), list(RUN_KEY), "left"
    ).select(
        *RUN_KEY,
        F.when(F.col("attempt").isNull(), "failed")
        .when(record_count > 0, "ok")
        .otherwise("empty")
        .alias("status"),
        F.coalesce("attempt", F.lit(len(policy.attempts))).alias("attempts"),
        record_count.cast("bigint").alias("record_count"),
    )


def nav_records(payloads_df: DataFrame) -> DataFrame:
    """Explode ``data`` into rows with the raw ``date`` and a numeric ``nav``, keeping the other columns."""
    other_cols = [name for name in payloads_df.columns if name != "data"]
    return payloads_df.select(*other_cols, F.inline("data")).withColumn(
        "nav", parse_number(F.col("nav"))
    )


def filter_valid_prices(records_df: DataFrame) -> DataFrame:
    """Parse ``date`` and keep the records with a valid date and a positive NAV."""
    parsed_df = records_df.withColumn("date", parse_day_first(F.col("date")))
    return parsed_df.filter(F.col("date").isNotNull() & (F.col("nav") > 0))


def check_names(
    requests_df: DataFrame, replies_df: DataFrame, policy: RetryPolicy = STANDARD_POLICY
) -> DataFrame:
    """Check whether one run returned the expected scheme name for each code.

    Requesters use short names, so a name matches if all its words occur in the returned name, ignoring case and order.
    """
    fetched_df = extract_payloads(requests_df, replies_df, policy).filter(
        F.array_size("data") > 0
    )
    names_df = fetched_df.select(
        "scheme_code", F.col("scheme_name").alias("returned_name")
    )
    missing_words = F.array_except(
        words(F.col("expected_name")), words(F.col("returned_name"))
    )
    joined_df = requests_df.select("scheme_code", "expected_name").join(
        names_df, "scheme_code"
    )
    return joined_df.withColumn("name_matches", F.array_size(missing_words) == 0)
