"""Text preprocessing for language models: cleaning, deduplicating, mixing, tokenising and archiving a corpus.

Nothing else in the library imports this package. Its operators follow these conventions:

- Ids are integers and texts are strings; both column names are configurable.
- Null texts are treated as empty. Texts are processed whole, so a task needs enough memory for its longest text.
- Other columns pass through unchanged. An output column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
