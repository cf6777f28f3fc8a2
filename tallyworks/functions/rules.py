"""Business rules of the supply-chain reports, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.temporal import hours_between, shift_months
from tallyworks.functions.text import contains_ignore_case

# Interface status codes of transfer lines and their labels.
INTERFACE_STATUS_LABELS = {
    "INT_WSH": "Interfaced to Shipping",
    "AWT_WSH": "Awaiting interface to Shipping",
    "ERR_WSH": "Shipping interface error",
    "INT_OM": "Interfaced to Order Management",
    "AWT_OM": "Awaiting interface to Order Management",
    "ERR_OM": "Order Management interface error",
}

# Release status codes of delivery details and their labels.
RELEASE_STATUS_LABELS = {
    "R": "Ready to Release",
    "S": "Released to Warehouse",
    "Y": "Staged",
    "C": "Shipped",
    "B": "Backordered",
    "N": "Not Ready for Release",
    "D": "Cancelled",
    "X": "Not Applicable",
}

# Ageing buckets of approval time: (upper bound in hours, exclusive; label).
AGEING_BUCKETS = [
    (24, "0 Day"),
    (48, "1 Day"),
    (72, "2 Day"),
    (120, "3-5 Days"),
    (720, "5-30 Days"),
]
AGEING_OVERFLOW = "more than 30 Days"


def decode_codes(col: Column, mapping: dict[str, str]) -> Column:
    """Simple CASE on codes; an unknown code passes through unchanged."""
    out = None
    for code, label in mapping.items():
        out = (F.when(col == code, F.lit(label)) if out is None
               else out.when(col == code, F.lit(label)))
    return col if out is None else out.otherwise(col)


def lot_control_label(code: Column) -> Column:
    """Lot control code 2 is full lot control; anything else, NULL included, is none."""
    return F.when(code == 2, F.lit("Full Lot Control")).otherwise(F.lit("No Control"))


def interface_status_label(code: Column) -> Column:
    return decode_codes(code, INTERFACE_STATUS_LABELS)


def release_status_label(code: Column) -> Column:
    return decode_codes(code, RELEASE_STATUS_LABELS)


def fulfillment_status(req: Column, shp: Column, dlv: Column, rcv: Column, status: Column) -> Column:
    """Progress label of a transfer line from its requested, shipped, delivered and received quantities.

    NULL and zero differ: a NULL quantity fails every comparison it takes part in.
    """
    return (
        F.when((rcv == req) & (shp > 0) & (dlv > 0), F.lit("Shipped and Received"))
        .when((shp > 0) & dlv.isNull() & rcv.isNull(), F.lit("In Transit Shipped"))
        .when((shp > 0) & (dlv > 0) & rcv.isNull(), F.lit("In Transit Delivered"))
        .when((req > shp) & (shp == rcv), F.lit("Partially Shipped and Partially Received"))
        .when((shp > 0) & (rcv < req), F.lit("Shipped and Partially Received"))
        .when((status == "OPEN") & shp.isNull(), F.lit("Awaiting Fulfillment"))
        .otherwise(status)
    )


def printed_flag(status: Column) -> Column:
    """A pick slip counts as printed when its status mentions PRINT in any case, or is exactly Y."""
    printed = F.upper(status).contains("PRINT") | (status == "Y")
    return F.when(printed, F.lit("PRINTED")).otherwise(F.lit("NOT PRINTED"))


def stale_reservation(line_status: Column, order_type: Column, created: Column, as_of_day: Column) -> Column:
    """A manual reservation on a domestic order created over a month before ``as_of`` counts as cancelled.

    A NULL order type or creation time keeps the line status.
    """
    stale = (
        (line_status == "Manual Reservation Required")
        & ~contains_ignore_case(order_type, "SDA - Ekspor")
        & (F.to_date(created) < shift_months(as_of_day, -1))
    )
    return F.when(F.coalesce(stale, F.lit(False)), F.lit("Cancelled")).otherwise(line_status)


def approval_hours(assigned: Column, action: Column, as_of: Column) -> Column:
    """Hours from assignment to action, or to ``as_of`` while still pending."""
    return hours_between(assigned, F.coalesce(action, as_of))


def ageing_bucket(hours: Column) -> Column:
    """Ageing label of a duration in hours; NULL hours give empty text."""
    out = None
    for bound, label in AGEING_BUCKETS:
        cond = hours < bound
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.when(hours >= AGEING_BUCKETS[-1][0], F.lit(AGEING_OVERFLOW)).otherwise(F.lit(""))
