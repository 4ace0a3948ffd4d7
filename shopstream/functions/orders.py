"""Order checks and masks applied before an order is stored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons an inserted order is rejected, in the order they are checked.
REJECT_REASONS = ("missing_id", "empty_consignee", "short_phone", "bad_amount", "bad_create_time")

AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
CREATE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+\z"
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def reject_reason(m: Column) -> Column:
    """First failing check of an order map, NULL when the order is valid.

    An amount too large for the order table is a bad one, so that it shows up in the quarantine.
    """
    tel = F.coalesce(m["consignee_tel"], F.lit(""))
    total = F.coalesce(m["total_amount"], F.lit(""))
    created = F.coalesce(m["create_time"], F.lit(""))
    valid_time = (created.rlike(CREATE_TIME_PATTERN)
                  & F.try_to_timestamp(created, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull())
    return (F.when(F.coalesce(m["id"], F.lit("")) == "", F.lit("missing_id"))
            .when(F.coalesce(m["consignee"], F.lit("")) == "", F.lit("empty_consignee"))
            .when(F.char_length(tel) < 11, F.lit("short_phone"))
            .when(~total.rlike(AMOUNT_PATTERN) | amount(total).isNull(), F.lit("bad_amount"))
            .when(~valid_time, F.lit("bad_create_time")))


def mask_name(name: Column) -> Column:
    """First character and two stars; masking twice changes nothing."""
    return F.concat(F.substring(name, 1, 1), F.lit("**"))


def mask_phone(tel: Column) -> Column:
    """Characters 1-3, four stars, characters 8-11; the rest is cut."""
    return F.concat(F.substring(tel, 1, 3), F.lit("****"), F.substring(tel, 8, 4))


def amount(text: Column) -> Column:
    """Money text as DECIMAL(16,2); NULL when it is not a number."""
    return text.try_cast("decimal(16,2)")


def number_or_null(text: Column, pattern: str, to_type: str) -> Column:
    """``text`` cast to ``to_type`` when it matches ``pattern``, else NULL."""
    return F.when(text.rlike(pattern), text.try_cast(to_type))
