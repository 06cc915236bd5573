"""Operators that prepare a text corpus for language-model training.

They read ``doc_id`` and ``text`` and ignore all other columns. Unless documented otherwise:

* each input row produces exactly one output row, so empty input produces empty output;
* null text is treated as an empty string;
* ids may be duplicated or null, and null ids sort last;
* per-task memory is bounded by a few megabytes of text or the longest document, whichever is larger.

Task functions are pickled by value, so executors need this package's dependencies but not the
package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
