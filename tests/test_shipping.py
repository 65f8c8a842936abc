"""Tests that Python task functions can be unpickled on executors without the package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from nameloom.functions import hashing
from nameloom.operators import (
    components,
    content,
    lookalikes,
    name_lists,
    normalization,
)

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = (
    "import pickle, sys; sys.modules['nameloom'] = None; pickle.load(sys.stdin.buffer)"
)


def test_task_functions_unpickle_without_package_installed():
    task_functions = [
        hashing._keccak_batch,
        hashing._fold_labels_batch,
        content._encode_batch,
        lookalikes._signature_batch,
        normalization._map_batch,
        components._propose_representatives,
        name_lists.NameLists,
    ]
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT],
        input=cloudpickle.dumps(task_functions),
        check=True,
    )
