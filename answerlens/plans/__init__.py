"""Join helpers and the batch jobs that write tables."""
