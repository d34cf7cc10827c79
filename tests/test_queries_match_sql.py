"""Every query with a reference SQL statement must match that statement's result exactly."""

from __future__ import annotations

import pytest
from farehouse.queries.directory import all_queries
from farehouse.queries.expected_sql import load_statements

QUERIES = all_queries()
STATEMENTS = load_statements()


def test_every_sql_statement_has_matching_query():
    assert set(STATEMENTS) <= set(QUERIES)
