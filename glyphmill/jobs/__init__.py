"""End-to-end batch jobs that take input and output paths and write their results to shared storage."""
