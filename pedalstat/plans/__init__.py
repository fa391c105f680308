"""End-to-end jobs: the batch jobs and the restartable incremental loads."""
