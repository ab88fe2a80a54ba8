"""tallyloom: Spark DataFrame jobs for source-code tokens, merged text lines,
scheduler license logs and sequence alignments.

Every operator is a plain function from DataFrame to DataFrame built from
Spark's column expressions, so Catalyst plans, prunes and pipelines the work
and nothing is collected to the driver.  The subpackages are:

* ``sources``   - typed table readers, text-line readers and the BAM reader
* ``functions`` - reusable column expressions (tokens, lines, license fields,
  SAM flags, number formatting)
* ``operators`` - DataFrame transformations built from those expressions
* ``sinks``     - sorted delimited-text writers
* ``plans``     - whole queries over a folder of tables and path-to-path jobs
* ``streaming`` - incremental versions of the counters with durable state
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run in Python workers (the Arrow line-offset function, the
# frequent-items summaries, the file readers) are shipped with the task by
# value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
