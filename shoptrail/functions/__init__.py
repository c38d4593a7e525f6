"""Column-level building blocks: every function maps Columns to a Column and stays
inside Spark's code-generated expressions (no Python per row)."""

from shoptrail.functions.arrays import (argmax_index, cosine, dot, log_softmax, norm,
                                        sigmoid, softmax)
from shoptrail.functions.calendar import epoch_seconds, month_key, month_start
from shoptrail.functions.products import base_product, spend_band, spend_band_name

__all__ = [
    "argmax_index", "cosine", "dot", "log_softmax", "norm", "sigmoid", "softmax",
    "epoch_seconds", "month_key", "month_start", "base_product", "spend_band",
    "spend_band_name",
]
