"""Records of a topic with several partitions, from rows in the shape of a Kafka source."""

from __future__ import annotations

import datetime as dt

from ledgerline.plans import accounts
from ledgerline.sources.logs import kafka_records

SCHEMA = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"


def test_partitions_that_share_offsets_keep_all_transactions(spark):
    # Made-up transactions: two customers in two partitions, both starting at offset 0, one record delivered twice.
    def row(partition, offset, customer, amount):
        value = f'{{"amount": {amount}, "time": "2024-01-01T00:00:0{offset}Z"}}'
        return customer.encode(), value.encode(), "transactions", partition, offset, dt.datetime(2024, 1, 1)

    rows = [row(0, 0, "ann", 5), row(0, 1, "ann", 7), row(1, 0, "bob", 11), row(1, 0, "bob", 11)]
    log = kafka_records(spark.createDataFrame(rows, SCHEMA))
    balances = {r["key"]: r["balance"] for r in accounts.balances(accounts.transactions(log)).collect()}
    assert balances == {"ann": 12, "bob": 11}
