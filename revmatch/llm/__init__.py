"""Operators that prepare a text corpus for training language models.

Unless an operator documents otherwise, edge cases are handled as follows:

- Every row is a document. IDs only label results, so null or duplicate IDs are passed through.
- Null text is treated as empty, and a null host or source forms its own group.
- Texts are never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect a result. When an operator returns its input columns, an output column
  replaces any input column of the same name.

Results read by multiple steps are written to the cluster's checkpoint directory, so losing an
executor only reruns tasks from the current step.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
