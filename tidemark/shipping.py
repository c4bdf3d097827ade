"""Ship executor-side Python code with the tasks that run it.

The Pandas-backed operators (per-key streaming state, caller folds) run
functions of this package inside Python workers. Registering their modules
for pickling by value sends the code with each task, so executors need no
installed copy of the package and workers started in any folder can run it.
Such functions must not refer to other package modules at call time.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
