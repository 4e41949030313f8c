"""Applicant feature definitions and end-to-end batch jobs."""
