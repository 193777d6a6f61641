"""End-to-end export jobs, from source to published files. Each can be safely stopped and rerun."""
