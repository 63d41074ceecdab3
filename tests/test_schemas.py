"""Jobs return their declared records: column names, order and types."""

from __future__ import annotations

import pytest

from basketry.plans import camp, changes, robots, spending, store
from basketry.schemas import CAMP_TYPED, PURCHASE_COST, ROBOT_RECORD, USER_RECORD


def shape(schema):
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


@pytest.mark.parametrize(
    "job,record",
    [
        (spending.purchase_totals, PURCHASE_COST),
        (spending.top_purchasers, PURCHASE_COST),
        (spending.bottom_purchasers, PURCHASE_COST),
        (camp.project_cast, CAMP_TYPED),
        (robots.robot_record_conversions, ROBOT_RECORD),
        (store.scan_typed, USER_RECORD),
        (store.convert_roundtrip, USER_RECORD),
        (store.filter_in, USER_RECORD),
        (changes.apply_purchase_updates, USER_RECORD),
    ],
    ids=lambda x: getattr(x, "__name__", "record"),
)
def test_job_returns_declared_record(spark, tables, job, record):
    assert shape(job(spark, tables["sf0.001"]).schema) == shape(record)


def test_lookup_adds_the_segment_column(spark, tables):
    from basketry.schemas import CUSTOMER_LOOKUP

    got = shape(store.join_lookup(spark, tables["sf0.001"]).schema)
    assert got == shape(USER_RECORD) + [shape(CUSTOMER_LOOKUP)[-1]]
