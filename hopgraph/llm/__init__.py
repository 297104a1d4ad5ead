"""Operators that turn raw web text into training data.

Unless documented otherwise, an operator takes a DataFrame with `doc_id` and `text` and returns the same rows with
result columns added. These conventions apply throughout:

- Null text is treated as an empty string, and empty input produces empty output.
- Each input row produces one output row, and duplicate rows get identical results.
- When documents are ranked, `doc_id` sorts ascending with nulls last.
- Other columns pass through unchanged, except that a result column overwrites an input column of the same name.
- Very long texts are processed in full, under the same rules as short ones. They are never truncated, so task memory
  scales with text length: roughly 50 to 100 times the text size, plus a fixed overhead.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
