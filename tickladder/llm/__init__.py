"""Text preprocessing operators for language model training.

A document table has the columns `doc_id` and `text`. Unless an operator documents otherwise:

- it returns one row per input row, so duplicates are preserved and empty input gives empty output;
- null text is treated as an empty string, and `doc_id` may be null or non-unique;
- other columns pass through unless replaced by an output column of the same name;
- each text is processed in full, so memory usage is proportional to the longest text.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
