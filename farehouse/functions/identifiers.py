"""Run IDs and surrogate keys."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F


def run_id_for(run_name: str | None = None) -> str:
    """Return a deterministic UUIDv5 for `run_name` so restarts reuse the same ID. Unnamed runs get a random UUID."""
    return str(
        uuid.uuid4() if run_name is None else uuid.uuid5(uuid.NAMESPACE_OID, run_name)
    )


def run_id_column(run_name: str) -> Column:
    """Compute `run_id_for` as a column expression: a SHA-1 digest with the RFC 4122 version and variant bits set."""
    digest = f"sha1(concat(X'{uuid.NAMESPACE_OID.hex}', CAST({run_name} AS binary)))"
    variant = (
        f"translate(substr({digest}, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab')"
    )
    replacement = f"concat('$1-$2-5$3-', {variant}, '$4-$5')"
    return F.expr(
        f"regexp_replace({digest}, '^(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}}).*', {replacement})"
    )


def surrogate_key(start: int = 1) -> Column:
    """Generate unique IDs from `start` upward. Gaps are allowed because consecutive IDs would need a global sort."""
    return F.expr(f"{start}L + monotonically_increasing_id()")
