"""Matching returned units to the purchases they undo, latest purchase first."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATCHES = "return_seq long, purchase_seq long, customer_id long, product_id string, units long, days int"


def match_returns(lines: DataFrame) -> DataFrame:
    """One row per return line and purchase line that it takes units from; units without
    a purchase form a row without ``purchase_seq`` and ``days``.

    Lines go by time, then by file order.  Each customer's lines of a product are read as
    a stream: a task keeps only the purchases of the current product that still have units.
    Lines without a customer, product or quantity are left out."""
    used = (lines.filter("customer_id is not null and product_id is not null and quantity != 0")
            .select("customer_id", "product_id", F.unix_date(F.to_date("order_date")).alias("day"), "row_seq", "quantity", "order_date")
            .repartition("customer_id", "product_id")
            .sortWithinPartitions("customer_id", "product_id", "order_date", "row_seq")
            .drop("order_date"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, open_purchases = None, []   # the latest purchase is last: file position, day, units left
        for batch in batches:
            found = []
            for customer, product, day, seq, quantity in zip(*(c.to_pylist() for c in batch.columns)):
                if (customer, product) != key:
                    key, open_purchases = (customer, product), []
                if quantity > 0:
                    open_purchases.append([seq, day, quantity])
                    continue
                left = -quantity
                while left and open_purchases:
                    purchase = open_purchases[-1]
                    units = min(left, purchase[2])
                    found.append((seq, purchase[0], customer, product, units, day - purchase[1]))
                    left, purchase[2] = left - units, purchase[2] - units
                    if not purchase[2]:
                        open_purchases.pop()
                if left:
                    found.append((seq, None, customer, product, left, None))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int32()]
            columns = list(zip(*found)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             [field.split()[0] for field in MATCHES.split(", ")])

    return used.mapInArrow(match, MATCHES)
