"""Operators that prepare a text corpus for training language models.

Operators read the columns `doc_id` (an integer), `text` and, where documented, `lang` and `source`.
Other columns are ignored, so their names cannot collide. Null text is treated as an empty string, and
empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
