"""Batch jobs that write their results to storage.

Each job writes named tables under its `output` directory and does not modify its inputs or anything else
in that directory. Jobs are idempotent: output depends only on the inputs, so an interrupted job can be
rerun, overwriting its own tables without applying any change twice. An existing directory with the same
name is never overwritten unless a job wrote it.
"""
