"""Where jobs put the tables they must persist.

One-shot jobs write into a fresh run folder: inside ``out_dir`` when given,
otherwise below the shared folder named by ``spark.checkpoint.dir``. Their
overwrites therefore only ever replace folders made by the same run.
Incremental and streaming jobs keep state between runs, so they use a
persistent target (``out_dir`` itself when given).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from eventlens.session import work_path


def job_dir(spark: SparkSession, job: str, out_dir: str | None,
            persistent: bool = False) -> str:
    if out_dir:
        base = out_dir.rstrip("/")
        return base if persistent else f"{base}/run-{uuid.uuid4().hex[:12]}"
    return work_path(spark, job, fresh=True)
