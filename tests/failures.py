"""Fault injection for streaming jobs."""

import pytest
from pyspark.errors import StreamingQueryException


def fail_after_next_batch(job, topic) -> None:
    """Run a job and fail it after it writes its next batch but before Spark commits the batch."""
    original_process = job.process

    def process_and_fail(batch, batch_id):
        original_process(batch, batch_id)
        raise RuntimeError("failure made up for the test")

    job.process = process_and_fail
    with pytest.raises(StreamingQueryException, match="failure made up for the test"):
        job.catch_up(topic)
