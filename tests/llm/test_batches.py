from __future__ import annotations

import os
import subprocess
import sys

LEFT_AFTER_BATCHES = r"""
import re
import pandas as pd, pyarrow as pa
from deskflow.llm.batches import lean

def held():
    return sum(map(int, re.findall(r"Pss_Anon:\s+(\d+)", open("/proc/self/smaps_rollup").read()))) / 1024

def batches():
    for size in (1000, 1500, 2000):
        yield pa.array([f"{i} " * 300 for i in range(10 * size)]).to_pandas()

before = held()
for batch in lean(batches()):
    pa.array(batch).to_pandas()
    del batch
print(held() - before)
"""


def test_memory_of_batches_is_given_back():
    done = subprocess.run([sys.executable, "-c", LEFT_AFTER_BATCHES], capture_output=True, text=True, check=True,
                          env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert float(done.stdout) < 40
