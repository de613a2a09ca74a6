"""Turning raw text (log lines, queue messages, CSV lines) into typed rows.

Every parser returns the input with a ``reason`` column: NULL for a valid
row, otherwise a short text saying why it was rejected. Callers split the two
with :func:`valid_rows` and :func:`rejected_rows`, so bad input is
quarantined instead of failing the job. All parsing is built-in column
expressions (``split``, trimming, ``try_cast``, ``try_to_timestamp``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import int32_text, int64_text, seconds_ts, ws_trim

# Accepted event times: 2000-01-01 inclusive to 2100-01-01 exclusive, in epoch seconds.
MIN_EPOCH_S = 946684800
MAX_EPOCH_S = 4102444800

ACCESS_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"
ACCESS_TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).drop("reason")


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull())


def _first_reason(*checks: tuple[Column, str]) -> Column:
    """The message of the first failing check, or NULL when all pass."""
    out = None
    for ok, msg in checks:
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(msg)) if out is None else \
            out.when(~F.coalesce(ok, F.lit(False)), F.lit(msg))
    return out


def _item(arr: Column, i: int) -> Column:
    """0-based array element, NULL past the end (never an error under ANSI)."""
    return F.try_element_at(arr, F.lit(i + 1))


def _epoch_ok(epoch: Column) -> Column:
    return epoch.isNotNull() & (epoch >= F.lit(MIN_EPOCH_S)) & (epoch < F.lit(MAX_EPOCH_S))


def parse_access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Web server log lines: ``ip - user dd/MM/yyyy:HH:mm:ss zone METHOD url``.

    Fields are separated by every single space. Fields 0, 1, 3, 5 and 6 are
    ip, user, time, method and URL; field 3 must have exactly the numeric
    layout above and be a real UTC date-time (the session zone is UTC).
    Adds ``ip, user_id, ts, method, url, reason``.
    """
    f = F.split(F.col(line_col), " ")
    n = F.size(f)
    time_text = ws_trim(_item(f, 3))
    ts = F.when(n >= 7, F.try_to_timestamp(time_text, F.lit(ACCESS_TIME_FORMAT)))
    shape_ok = time_text.rlike(ACCESS_TIME_SHAPE)
    reason = _first_reason(
        (F.col(line_col).isNotNull(), "null line"),
        (n >= 7, "fewer than 7 fields"),
        (shape_ok, "time not in dd/MM/yyyy:HH:mm:ss"),
        (ts.isNotNull(), "time is not a real date-time"))
    return lines.select(
        "*",
        F.when(n >= 7, ws_trim(_item(f, 0))).alias("ip"),
        F.when(n >= 7, ws_trim(_item(f, 1))).alias("user_id"),
        F.when(shape_ok, ts).alias("ts"),
        F.when(n >= 7, ws_trim(_item(f, 5))).alias("method"),
        F.when(n >= 7, ws_trim(_item(f, 6))).alias("url"),
        reason.alias("reason"))


def parse_behavior_value(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """``user_id,item_id,category_id,behavior,epoch_s`` message values.

    Fields are trimmed; at least five are required and extra ones ignored.
    Adds ``user_id, item_id, category_id, behavior, epoch_s, ts, reason``.
    """
    f = F.split(F.col(value_col), ",")
    n = F.size(f)
    field = [ws_trim(_item(f, i)) for i in range(5)]
    user_id, item_id = int64_text(field[0]), int64_text(field[1])
    category_id, epoch_s = int32_text(field[2]), int64_text(field[4])
    reason = _first_reason(
        (F.col(value_col).isNotNull(), "null value"),
        (n >= 5, "fewer than 5 fields"),
        (user_id.isNotNull(), "user_id is not a 64-bit integer"),
        (item_id.isNotNull(), "item_id is not a 64-bit integer"),
        (category_id.isNotNull(), "category_id is not a 32-bit integer"),
        (epoch_s.isNotNull(), "epoch_s is not a 64-bit integer"),
        (_epoch_ok(epoch_s), "epoch_s out of range"))
    good = reason.isNull()
    return messages.select(
        "*",
        F.when(good, user_id).alias("user_id"), F.when(good, item_id).alias("item_id"),
        F.when(good, category_id).alias("category_id"), F.when(good, field[3]).alias("behavior"),
        F.when(good, epoch_s).alias("epoch_s"), F.when(good, seconds_ts(epoch_s)).alias("ts"),
        reason.alias("reason"))


# Field layouts of the landing CSV files, by kind (the folder of the file).
LANDING_LAYOUTS = {
    "ad_click": ["user_id", "ad_id", "province", "city", "epoch_s"],
    "login": ["user_id", "ip", "event_type", "epoch_s"],
    "order": ["order_id", "event_type", "tx_id", "epoch_s"],
    "receipt": ["tx_id", "pay_channel", "epoch_s"],
}
LANDING_INTEGERS = {"user_id", "ad_id", "order_id", "epoch_s"}
LANDING_COLUMNS = ["user_id", "ad_id", "province", "city", "ip", "event_type", "order_id",
                   "tx_id", "pay_channel"]
LANDING_TYPES = {"user_id": "bigint", "ad_id": "bigint", "order_id": "bigint"}


def parse_landing_line(lines: DataFrame) -> DataFrame:
    """CSV lines of the four landing kinds, typed by the kind's layout.

    ``kind`` is the part of ``file_name`` before the first '/'. Adds ``kind``,
    the union of all kinds' columns (NULL where the kind has none), ``ts`` and
    ``reason``. An empty ``tx_id`` becomes NULL.
    """
    kind = F.substring_index(F.col("file_name"), "/", 1)
    f = F.split(F.col("line"), ",")
    n = F.size(f)

    def field(kind_name: str, name: str) -> Column:
        return ws_trim(_item(f, LANDING_LAYOUTS[kind_name].index(name)))

    def per_kind(name: str, convert) -> Column:
        out = None
        for k, layout in LANDING_LAYOUTS.items():
            if name in layout:
                value = convert(field(k, name))
                out = F.when(kind == k, value) if out is None else out.when(kind == k, value)
        return out if out is not None else F.lit(None)

    values = {}
    for name in LANDING_COLUMNS + ["epoch_s"]:
        if name in LANDING_INTEGERS:
            values[name] = per_kind(name, int64_text)
        elif name == "tx_id":
            values[name] = per_kind(name, lambda c: F.when(c != "", c))
        else:
            values[name] = per_kind(name, lambda c: c)
    need = None
    for k, layout in LANDING_LAYOUTS.items():
        need = F.when(kind == k, F.lit(len(layout))) if need is None else need.when(kind == k, F.lit(len(layout)))

    def ints_ok() -> Column:
        out = None
        for k, layout in LANDING_LAYOUTS.items():
            ok = F.lit(True)
            for name in layout:
                if name in LANDING_INTEGERS and name != "epoch_s":
                    ok = ok & values[name].isNotNull()
            out = F.when(kind == k, ok) if out is None else out.when(kind == k, ok)
        return out

    reason = _first_reason(
        (kind.isin(*LANDING_LAYOUTS), "unknown file kind"),
        (F.col("line").isNotNull(), "null line"),
        (n >= need, "missing fields"),
        (ints_ok(), "id is not a 64-bit integer"),
        (values["epoch_s"].isNotNull(), "epoch_s is not a 64-bit integer"),
        (_epoch_ok(values["epoch_s"]), "epoch_s out of range"))
    good = reason.isNull()
    typed = [F.when(good, values[c]).cast(LANDING_TYPES.get(c, "string")).alias(c) for c in LANDING_COLUMNS]
    return lines.select("*", kind.alias("kind"), *typed,
                        F.when(good, seconds_ts(values["epoch_s"])).alias("ts"), reason.alias("reason"))
