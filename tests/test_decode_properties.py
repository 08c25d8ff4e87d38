"""Typed ingest against a plain-Python implementation of the same rules, on generated messages."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordertide.functions.decode import decode_order_messages
from ordertide.schema import ORDER_COLUMNS

TIME_TEXT = re.compile(r"\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})| \d{2}:\d{2}:\d{2}(\.\d{1,9})?)")
NUMBER_TEXT = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*")


def _reject_constant(name):
    raise ValueError(name)


def _amount(value):
    if value is None:
        return None, False
    text = value if isinstance(value, str) else json.dumps(value)
    if isinstance(value, bool) or not NUMBER_TEXT.fullmatch(text):
        return None, True
    try:
        rounded = Decimal(text.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, True
    return (rounded, False) if abs(rounded) < Decimal("100000000") else (None, True)


def _event_time(value):
    if value is None:
        return None, False
    if not isinstance(value, str) or not TIME_TEXT.fullmatch(value):
        return None, True
    text = value.replace(" ", "T", 1)
    text = text[:-1] + "+00:00" if text.endswith("Z") else text
    try:
        parsed = dt.datetime.fromisoformat(text)
    except ValueError:
        return None, True
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return parsed.replace(microsecond=parsed.microsecond // 1000 * 1000), False


def expected(message):
    """(status, six fields) by the ingest rules, written directly in Python."""
    if message is None or message.strip(" \t\n\r\f\v") == "":
        return "empty", None
    try:
        obj = json.loads(message, parse_constant=_reject_constant)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    text = {k: obj.get(k) for k in ("order_id", "customer_id", "product_id", "region")}
    text = {k: (v if isinstance(v, str) or v is None else json.dumps(v)) for k, v in text.items()}
    amount, amount_failed = _amount(obj.get("amount"))
    event_time, time_failed = _event_time(obj.get("event_time"))
    fields = (text["order_id"], text["customer_id"], text["product_id"], amount, text["region"], event_time)
    if all(f is None for f in fields) and (amount_failed or time_failed):
        return "no_fields", None
    return "ok", fields


text_values = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
times = st.one_of(
    st.builds(lambda d, f, z, sep: d.strftime(f"%Y-%m-%d{sep}%H:%M:%S") + f + z,
              st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 1, 1)),
              st.sampled_from(["", ".1", ".12", ".123", ".123456"]),
              st.sampled_from(["", "Z", "+01:00", "-05:30"]),
              st.sampled_from(["T", " "])),
    st.sampled_from(["yesterday", "2026-02-30 10:00:00", "2026-03-05", "", "12:00:00"]),
)
amounts = st.one_of(
    st.decimals(min_value=-200_000_000, max_value=200_000_000, places=3, allow_nan=False).map(float),
    st.integers(min_value=-10**9, max_value=10**9),
    st.decimals(min_value=-1000, max_value=1000, places=4, allow_nan=False).map(str),
    st.sampled_from(["n/a", "", "1e2", " 12.30 ", "+5", "abc", True, None]),
)
strings = st.one_of(text_values, st.none(), st.integers(min_value=-10**6, max_value=10**6), st.booleans())
objects = st.fixed_dictionaries(
    {},
    optional={"order_id": strings, "customer_id": strings, "product_id": strings, "region": strings,
              "amount": amounts, "event_time": st.one_of(times, st.none(), st.integers()), "note": text_values},
)


def _render(obj, layout):
    separators = ((",", ":"), (", ", ": "))[layout % 2]
    return json.dumps(obj, separators=separators, ensure_ascii=layout % 3 == 0)


def _damage(text, how, cut):
    if how == "truncate":
        return text[: max(1, min(cut, len(text) - 1))]
    if how == "single_quotes":
        return text.replace('"', "'") if '"' in text else "{'a': 1}"
    if how == "array":
        return "[" + text + "]"
    if how == "trailing":
        return text + " x"
    if how == "padded":
        return "\n " + text + " \t"
    return text


messages = st.one_of(
    st.builds(_damage, st.builds(_render, objects, st.integers(0, 5)),
              st.sampled_from(["none", "none", "padded", "truncate", "single_quotes", "array", "trailing"]),
              st.integers(1, 40)),
    st.sampled_from(["", "   ", "null", "42", '"text"', "true", "not json", "[]", "{}", None]),
)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(messages, min_size=1, max_size=40))
def test_decode_agrees_with_python_rules(spark, batch):
    # Generated messages, made up for the test.
    rows = [(i, m) for i, m in enumerate(batch)]
    decoded = {r.log_offset: r for r in
               decode_order_messages(spark.createDataFrame(rows, "log_offset long, msg_value string")).collect()}
    for i, message in enumerate(batch):
        status, fields = expected(message)
        row = decoded[i]
        assert row.ingest_status == status, message
        if fields is not None:
            assert tuple(row[c] for c in ORDER_COLUMNS) == fields, message
