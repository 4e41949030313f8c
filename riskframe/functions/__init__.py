"""Row-level building blocks: SQL expression text and schema helpers. Nothing here runs a job."""
