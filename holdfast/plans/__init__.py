"""End-to-end batch jobs. Each takes its inputs and an output directory, and writes named tables.

Jobs that write reports or results overwrite their previous output. Jobs that append to a
history, such as the run log or the registry, take a `job_id` and can be resumed with the same ID.
"""
