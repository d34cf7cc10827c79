"""Human-readable labels for coded values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Taximeter payment codes. Unrecognized codes and nulls map to "Other".
PAYMENT_LABELS = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}
OTHER_PAYMENT = "Other"
CARD_PAYMENT = 1

# Placeholder for a missing borough, zone or service area name.
UNKNOWN = "Unknown"


def payment_label(payment_type: str) -> Column:
    when_clauses = " ".join(
        f"WHEN {code} THEN '{label}'" for code, label in PAYMENT_LABELS.items()
    )
    return F.expr(f"CASE {payment_type} {when_clauses} ELSE '{OTHER_PAYMENT}' END")
